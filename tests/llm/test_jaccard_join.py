import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import samples
from tests.llm.samples import replace_words, generate_text
from tripflow.definitions import load_sql_definition
from tripflow.llm import jaccard_join, queries, shingle_sets
from tripflow.llm.jaccard_join import JaccardJoin
from tripflow.llm.shingle_sets import SimilarityConfig, label_connected_components


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(min(len(words), max(len(words) - width + 1, 1)))
    )


def reference_component_labels(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_overlapping_texts() -> list[str | None]:
    """Build a near-duplicate cluster, a chain, exact duplicates, a shared passage and short near-threshold texts."""
    rng = random.Random(5)
    chain_words = generate_text(2, 300).split()
    return [
        *(
            replace_words(
                generate_text(1, 120),
                rng.sample(range(120), rng.randint(0, 4)),
                rng.choice("xyz"),
            )
            for _ in range(90)
        ),
        *(" ".join(chain_words[start : start + 94]) for start in range(0, 200, 10)),
        *[generate_text(3), generate_text(3).replace("ka", "KA").replace(" ", "\t ")]
        * 8,
        *(f"{generate_text(4, 60)} {generate_text(100 + n, n)}" for n in range(1, 30)),
        *(" ".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(120)),
        None,
        "É",
        "é",
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(shingle_words=2, percent=55, orders=2)],
)
def test_results_match_brute_force_pairwise_comparison(spark, similarity):
    texts = make_overlapping_texts()
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    edges = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b])
    }
    components = reference_component_labels(len(sets), edges)
    canonical = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]

    join = JaccardJoin.of(samples.documents(spark, texts), similarity, block_sets=12)
    expected = [
        (n, len(sets[n]), components[n], sum(n in edge for edge in edges))
        for n in range(len(sets))
    ]
    assert_same_rows(join.components(count_links=True), expected)
    assert_same_rows(join.membership(), enumerate(canonical))
    assert_same_rows(
        join.pairs(),
        [
            (a, b, score)
            for (a, b), score in edges.items()
            if (canonical[a], canonical[b]) == (a, b)
        ],
    )
    assert_same_rows(join.deduplicate(), [(n, texts[n], None) for n in set(components)])


def test_large_near_duplicate_cluster_is_split_and_needs_few_tiles_to_deduplicate(
    spark,
):
    docs = samples.documents(
        spark, [replace_words(generate_text(1, 400), [n]) for n in range(300)]
    )
    join = JaccardJoin.of(docs, block_sets=10)
    all_tiles = (
        jaccard_join._group_into_tiles(join.members, join.ranked, F.lit(False))
        .count()
        .collect()
    )
    assert max(tile["count"] for tile in all_tiles) < 50
    assert join._connecting_tiles().count().count() < len(all_tiles) / 5


def make_pairs_with_shared_heading() -> list[str]:
    """Build pairs bucketed only by a shared heading whose leader has too many unique words to be in that bucket."""
    heading = generate_text(1, 20)
    common_passage = generate_text(2, 166)
    bodies = [generate_text(10 + n, 180) for n in range(20)]
    return [
        *(
            f"{heading} {generate_text(100 + n, 12)} {body}"
            for n, body in enumerate(bodies * 2)
        ),
        f"{heading} {generate_text(3, 22)} {common_passage}",
        *(f"{' '.join(bodies)} {common_passage} {n}" for n in range(44)),
        *(f"{common_passage} {n}" for n in range(20)),
    ]


def test_large_bucket_without_its_leader_preserves_connected_components(spark):
    texts = make_pairs_with_shared_heading()
    pairs = combinations(enumerate(shingles(text, 5) for text in texts), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= 80 * len(left | right)
    ]
    components = reference_component_labels(len(texts), edges)

    join = JaccardJoin.of(samples.documents(spark, texts), block_sets=30)
    buckets = join.members.groupBy("bucket").agg(F.collect_list("node")).collect()
    assert any(len(nodes) > 30 and leader not in nodes for leader, nodes in buckets)
    assert_same_rows(
        join.components().select("doc_id", "component_id"), enumerate(components)
    )
    assert_same_rows(join.deduplicate(), [(n, texts[n], None) for n in set(components)])


def test_each_additional_shingle_ordering_prunes_candidates(monkeypatch):
    """In each tile, ten sets share only their rarest shingle, so all 45 pairs pass the first prefix filter."""
    original_overlaps = shingle_sets._overlaps
    pair_counts = []
    monkeypatch.setattr(
        shingle_sets,
        "_overlaps",
        lambda sets, pairs: pair_counts.append(len(pairs))
        or original_overlaps(sets, pairs),
    )
    common_fields = {
        "size": 10,
        "block": 0,
        "low_block": 0,
        "high_block": 0,
        "prefix_length": 3,
    }
    for rarest in range(-100, 0):
        rows = [
            {
                "shared": [rarest, *range(9 * n, 9 * n + 9)],
                "earlier": [n],
                **common_fields,
            }
            for n in range(10)
        ]
        shingle_sets.find_similar_pairs_in_tile(
            pa.Table.from_pylist(rows), SimilarityConfig()
        )
    *_, after_first, after_second, verified = np.reshape(pair_counts, (100, -1)).sum(
        axis=0
    )
    assert after_first == 4500 > 2 * after_second > 4 * verified


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_connected_components_within_tile_match_reference(edges):
    assert label_connected_components(
        20, np.array(edges, int).reshape(-1, 2)
    ).tolist() == reference_component_labels(20, edges)


def test_query_matches_sql_definition(spark, corpus):
    result = queries.near_duplicate_groups(spark, corpus.folder)
    assert_matches_sql(
        result, load_sql_definition("near_duplicate_groups"), corpus.folder
    )


def test_query_counts_links_to_exact_and_near_duplicates(spark, tmp_path):
    texts = [
        generate_text(1),
        generate_text(1),
        replace_words(generate_text(1), [50]),
        generate_text(2),
        None,
    ]
    corpus_dir = samples.write_corpus(
        tmp_path, [(n, text, "web") for n, text in enumerate(texts)]
    )
    groups = queries.near_duplicate_groups(spark, corpus_dir).select(
        "doc_id", "component_id", "n_links"
    )
    assert_same_rows(groups, [(0, 0, 2), (1, 0, 2), (2, 0, 2), (3, 3, 0), (4, 4, 0)])


def test_handles_edge_case_rows(odd_docs):
    join = JaccardJoin.of(odd_docs)
    expected = [
        (doc_id, len(shingles(text, 5)), doc_id, int(text == generate_text(1)))
        for doc_id, text, _ in samples.EDGE_CASE_ROWS
    ]
    assert_same_rows(join.components(count_links=True), expected)
    assert_same_rows(join.deduplicate(), odd_docs.distinct())


def test_handles_empty_input(no_docs):
    join = JaccardJoin.of(no_docs)
    assert join.components().collect() == join.pairs().collect() == []
