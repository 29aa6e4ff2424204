import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import samples
from tests.llm.samples import generate_text
from tripflow.definitions import load_sql_definition
from tripflow.llm import queries
from tripflow.llm.additive_model import BoostingParams, fit_additive_model
from tripflow.llm.corpus import get_consistent_labels, is_held_out, sample_labelled_docs
from tripflow.llm.isolation_forest import IsolationForest
from tripflow.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tripflow.llm.quality_rules import apply_quality_rules, find_min_error_threshold
from tripflow.llm.text_statistics import compute_text_counts
from tripflow.operators.frames import create_small_df

BASE_COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
EDGE_CASE_LABELS = [
    (1, 1),
    (1, 1),
    (None, 1),
    (2, None),
    (3, 0),
    (4, 0),
    (4, 1),
    (-6, 1),
    (7, 0),
    (404, 1),
]


def counted_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("aaé#😀   \n\n\r ", max_size=40), min_size=1, max_size=5))
def test_text_counts_match_reference_implementation(texts):
    counts = compute_text_counts(pa.array(texts))
    assert list(zip(*(counts[name].tolist() for name in BASE_COUNTS))) == list(
        map(counted_by_hand, texts)
    )


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    baseline, pairwise = (
        fit_additive_model(features[:3000], labels[:3000], BoostingParams(pairs=pairs))
        for pairs in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert (
        (pairwise.probability(features[3000:]) > 0.5) == labels[3000:]
    ).mean() > 0.95
    assert ((baseline.probability(features[3000:]) > 0.5) == labels[3000:]).mean() < 0.6


def test_additive_model_recovers_nonlinear_effect():
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, size=(20_000, 1))
    true_probs = 1 / (1 + np.exp(features[:, 0] ** 2 - 1))
    model = fit_additive_model(
        features,
        (rng.random(len(features)) < true_probs).astype(float),
        BoostingParams(rounds=600),
    )
    assert np.abs(model.probability(features) - true_probs).mean() < 0.03


def test_isolation_forest_scores_univariate_and_multivariate_outliers_highest():
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(2000, 1)) + rng.normal(scale=0.1, size=(2000, 2))
    forest = IsolationForest.fit(inliers, trees=100, rows_per_tree=256)
    outliers = np.array([[9.0, 9.0], [2.0, -2.0]])
    assert forest.anomaly_scores(outliers).min() > np.quantile(
        forest.anomaly_scores(inliers), 0.99
    )


def test_threshold_is_midpoint_of_min_error_interval(spark):
    def find_threshold(rows):
        return find_min_error_threshold(
            create_small_df(spark, rows, {"score": "double", "good": "boolean"})
        )

    assert (
        find_threshold(
            [
                (0.25, True),
                (0.25, False),
                (0.5, True),
                (0.75, False),
                (0.75, False),
                (0.8, True),
            ]
        )
        == 0.625
    )
    assert find_threshold([(0.3, True)]) == find_threshold([]) == math.inf


def test_sample_respects_limit_and_has_unique_ids(spark, odd_docs):
    consistent_labels_df = get_consistent_labels(
        samples.labels(spark, EDGE_CASE_LABELS), "quality"
    )
    sample_df = sample_labelled_docs(
        odd_docs, odd_docs["source"], consistent_labels_df, 10
    )
    assert_same_rows(
        sample_df, [(1, 1, "books"), (3, 0, "web"), (-6, 1, "books"), (7, 0, "web")]
    )
    assert (
        sample_labelled_docs(
            odd_docs, odd_docs["source"], consistent_labels_df, 3
        ).count()
        == 3
    )


def test_classifier_is_accurate_on_held_out_documents(spark, corpus):
    rows = (
        queries.quality_scores(spark, corpus.folder)
        .join(corpus.labels(), "doc_id")
        .filter("held_out")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.95
        )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    docs = [
        (n, generate_text(n) if n % 4 else generate_text(n).upper(), "web")
        for n in range(60)
    ]
    held_out_ids = {
        row.doc_id
        for row in samples.documents(spark, docs).filter(is_held_out()).collect()
    }
    results = []
    for flip in (False, True):
        labels = [
            (n, int(bool(n % 4) ^ (flip and n in held_out_ids)), 0) for n in range(60)
        ]
        results.append(
            queries.quality_scores(
                spark, samples.write_corpus(tmp_path_factory.mktemp("c"), docs, labels)
            )
        )
    assert_same_rows(*results)


def test_classifier_handles_edge_case_rows(spark, odd_docs):
    model = fit_quality_model(odd_docs, samples.labels(spark, EDGE_CASE_LABELS))
    scored_rows = (
        score_quality(odd_docs, model).select("doc_id", "score", "predicted").collect()
    )
    assert len(scored_rows) == len(samples.EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (2, 3, 4)}) == 1
    filtered_df = drop_low_quality(odd_docs, model).select("doc_id", "score")
    assert_same_rows(
        filtered_df, [(row.doc_id, "mine") for row in scored_rows if row.predicted]
    )


def test_classifier_handles_empty_labels_or_documents(spark, odd_docs, no_docs):
    model = fit_quality_model(odd_docs, samples.labels(spark, []))
    assert_same_rows(
        score_quality(odd_docs, model).select("score", "predicted").distinct(),
        [(0.5, 1)],
    )
    assert (
        score_quality(
            no_docs, fit_quality_model(no_docs, samples.labels(spark, EDGE_CASE_LABELS))
        ).collect()
        == []
    )


def test_rule_statistics_match_sql_definition(spark, corpus):
    result_df = queries.rule_verdicts(spark, corpus.folder)
    assert result_df.filter("base_failed AND kept").count() == 0
    assert_matches_sql(
        result_df.drop("kept", "anomaly_score"),
        load_sql_definition("fixed_rule_statistics"),
        corpus.folder,
    )


def test_anomaly_rule_is_accurate_on_held_out_documents(corpus):
    result_df = apply_quality_rules(
        corpus.documents(), corpus.labels().filter(~is_held_out())
    )
    rows = (
        result_df.filter("NOT base_failed")
        .join(corpus.labels().filter(is_held_out()), "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.kept == label for row in rows if row.quality == label]) > 0.95
        )


def test_rules_handle_edge_case_rows_and_empty_tables(spark, odd_docs, no_docs):
    result_df = apply_quality_rules(
        odd_docs, samples.labels(spark, EDGE_CASE_LABELS)
    ).select("doc_id", *BASE_COUNTS, "kept")
    expected_counts = [
        (doc_id, *counted_by_hand(text)) for doc_id, text, _ in samples.EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df, [(*row, row[1] >= 50) for row in expected_counts])
    assert (
        apply_quality_rules(odd_docs, samples.labels(spark, []))
        .filter("kept = base_failed")
        .count()
        == 0
    )
    assert (
        apply_quality_rules(no_docs, samples.labels(spark, EDGE_CASE_LABELS)).collect()
        == []
    )
