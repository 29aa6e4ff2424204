import random
import re
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tests.llm import samples
from tests.llm.samples import replace_words, generate_text
from tripflow.llm import queries
from tripflow.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tripflow.operators.frames import create_small_df


def benchmark(spark, rows):
    return create_small_df(spark, rows, {"item_id": "bigint", "text": "string"})


def min_substitutions(doc: list[str], item: list[str]) -> int | None:
    ngram_size, max_distance = (13, 2) if len(item) >= 13 else (max(len(item), 8), 0)
    ngrams = [
        [words[i : i + ngram_size] for i in range(len(words) - ngram_size + 1)]
        for words in (doc, item)
    ]
    distances = [
        sum(map(str.__ne__, doc_ngram, item_ngram))
        for doc_ngram in ngrams[0]
        for item_ngram in ngrams[1]
    ]
    return min(
        (distance for distance in distances if distance <= max_distance), default=None
    )


def test_matches_up_to_two_substitutions_at_any_position_but_not_three(spark):
    item = generate_text(1, 13)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = samples.documents(
        spark, [replace_words(item, positions) for positions in edits]
    )
    overlaps = find_overlaps(docs, benchmark(spark, [(5, item)])).select(
        "doc_id", "substitutions"
    )
    assert_same_rows(
        overlaps,
        [
            (n, len(positions))
            for n, positions in enumerate(edits)
            if len(positions) <= 2
        ],
    )


@pytest.mark.parametrize("seeds_per_scan", [10**6, 150])
def test_overlaps_match_brute_force_ngram_comparison(spark, seeds_per_scan):
    rng = random.Random(1)
    docs = [rng.choices("ab", k=rng.randint(0, 40)) for _ in range(60)]
    items = [rng.choices("ab", k=length) for length in [*range(5, 20), *range(8, 26)]]
    expected = [
        (doc_id, item_id, count)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (count := min_substitutions(doc, item)) is not None
    ]
    docs_df = samples.documents(spark, map(" ".join, docs))
    items_df = benchmark(spark, enumerate(map(" ".join, items)))
    overlaps = find_overlaps(docs_df, items_df, seeds_per_scan=seeds_per_scan)
    assert_same_rows(overlaps.select("doc_id", "item_id", "substitutions"), expected)


def test_partial_match_ignores_case_and_punctuation_but_does_not_span_documents(spark):
    words = generate_text(1, 40).split()
    texts = [
        f"{generate_text(2)} {'!! '.join(words[10:25]).upper()} {generate_text(3)}",
        " ".join(words[:12]),
        " ".join(words[12:24]),
    ]
    docs = samples.documents(spark, texts).coalesce(1)
    items = benchmark(spark, [(7, " ".join(words))])
    overlaps = find_overlaps(docs, items, substitutions=0)
    assert_same_rows(
        overlaps.select("doc_id", "item_id", "first_word", "last_word"),
        [(0, 7, 100, 105)],
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, corpus):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = {
        item.item_id: normalize(item.text) for item in corpus.benchmark().collect()
    }
    texts = {doc.doc_id: normalize(doc.text) for doc in corpus.documents().collect()}
    matches = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    assert any(matches.values())
    expected = [
        (doc_id, bool(item_ids), item_ids) for doc_id, item_ids in matches.items()
    ]
    assert_same_rows(queries.benchmark_contamination(spark, corpus.folder), expected)


def test_handles_edge_case_rows(spark, odd_docs):
    suffix = " ".join(samples.LONG_TEXT.split()[-20:])
    items = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (None, generate_text(3)),
        (2, suffix),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    overlaps = find_overlaps(odd_docs, benchmark(spark, items))
    flags = flag_contamination(odd_docs, overlaps).collect()
    assert len(flags) == len(samples.EDGE_CASE_ROWS)
    expected = [(1, True, [1]), (1, True, [1]), (None, True, []), (-6, True, [2])]
    assert_same_rows([row for row in flags if row.contaminated], expected)
    clean_docs = drop_contaminated(odd_docs, overlaps)
    assert clean_docs.columns == odd_docs.columns
    assert_same_rows(
        clean_docs.select("doc_id"),
        [(doc_id,) for doc_id in (1, None, 2, 3, 4, 5, 7, 8)],
    )


def test_handles_empty_input(spark, no_docs):
    docs = samples.documents(spark, [generate_text(1)])
    assert_same_rows(
        flag_contamination(docs, find_overlaps(docs, benchmark(spark, []))),
        [(0, False, [])],
    )
    assert (
        drop_contaminated(
            no_docs, find_overlaps(no_docs, benchmark(spark, [(1, generate_text(1))]))
        ).collect()
        == []
    )
