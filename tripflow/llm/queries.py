"""Queries that apply each corpus operator to an entire corpus directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.corpus import Corpus, is_held_out
from tripflow.llm.decontamination import find_overlaps, flag_contamination
from tripflow.llm.jaccard_join import JaccardJoin
from tripflow.llm.licenses import scan_licenses
from tripflow.llm.mixing import plan_mix
from tripflow.llm.personal_data import PII_TYPES, find_personal_data
from tripflow.llm.quality_classifier import fit_quality_model, score_quality
from tripflow.llm.quality_rules import apply_quality_rules
from tripflow.llm.token_counts import count_tokens
from tripflow.llm.toxicity import fit_severity_model, score_severity

CONTEXT_TOKENS = 1024
MIX_PARAMS = {"weights": (5, 2, 1), "share": 1.5, "max_epochs": 2}


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts_df = count_tokens(Corpus(spark, data_dir).documents(), tokenizer_file)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the terms of the most restrictive one."""
    licenses_df = scan_licenses(Corpus(spark, data_dir).documents())
    return licenses_df.select(
        "doc_id", "license", "terms", "licenses", "license_sentences"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix 1.5 times the size of the corpus."""
    return plan_mix(Corpus(spark, data_dir).documents(), **MIX_PARAMS).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report the matching benchmark items."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    return flag_contamination(docs, find_overlaps(docs, corpus.benchmark()))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's plain PII spans, plus all spans, including obfuscated ones."""
    spans_df = find_personal_data(Corpus(spark, data_dir).documents())
    return spans_df.withColumn(
        "plain", F.filter("spans", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(plain, span -> span.kind = '{pii_type}'))) AS n_{pii_type}"
            )
            for pii_type in PII_TYPES
        ),
        F.sha2(_format_spans(F.col("plain")), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("plain")).cast("bigint").alias("n_disguised"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at 80% Jaccard similarity over five-word shingles."""
    return JaccardJoin.of(Corpus(spark, data_dir).documents()).components(
        count_links=True
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels from training."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    model = fit_quality_model(docs, corpus.labels().filter(~is_held_out()))
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the fixed rules and the anomaly rule."""
    corpus = Corpus(spark, data_dir)
    results_df = apply_quality_rules(corpus.documents(), corpus.labels())
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and grade on the scale of the corpus's ``toxic`` labels."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    scored_df = score_severity(docs, fit_severity_model(docs, corpus.labels()))
    return scored_df.select("doc_id", "expected_severity", "grade", "toxic")
