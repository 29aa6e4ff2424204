from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import samples
from tripflow.llm import queries
from tripflow.llm.mix_schedule import Schedule, capped_targets, permute_indices
from tripflow.llm.mixing import plan_mix, write_shards


def reference_capped_targets(sizes, weights):
    """Allocate 1.5x the total size by weight, redistributing the excess until no target exceeds 2x its source size."""
    capped = {}
    while True:
        uncapped = [source for source in range(len(sizes)) if source not in capped]
        rate = (1.5 * sum(sizes) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if rate * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            return [
                capped.get(source, rate * weight)
                for source, weight in enumerate(weights)
            ]
        capped |= over_cap


def collect_slots(schedule):
    return [
        row
        for group in range(schedule.groups())
        for shard in schedule.slots(group)
        for row in shard.to_pylist()
    ]


@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), min_size=1))
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    assert list(map(float, capped_targets(sizes, weights, 1.5, 2))) == pytest.approx(
        reference_capped_targets(sizes, weights)
    )


def test_zero_weight_source_gets_zero_target_even_if_budget_is_unmet():
    assert capped_targets([10, 90], [1, 0], 1, 2) == [20, 0]


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permutations_are_bijections(count):
    ones = np.ones(count, np.uint64)
    first, second = (
        permute_indices(np.arange(count), count * ones, key * ones) for key in (7, 99)
    )
    assert sorted(first) == sorted(second) == list(range(count))
    assert count < 16 or (first != second).mean() > 0.5


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.tuples(st.integers(0, 900), st.floats(0, 2)), max_size=5),
    st.integers(1, 6),
)
def test_schedule_meets_targets_and_oversamples_evenly(sources, blocks_per_shard):
    sizes = np.array([size for size, _ in sources], np.int64)
    targets = np.array([int(size * epochs) for size, epochs in sources], np.int64)
    slots = collect_slots(Schedule(sizes, targets, 7, blocks_per_shard, seed=3))
    assert len({(slot["shard"], slot["slot"]) for slot in slots}) == len(slots)
    for stream, (size, target) in enumerate(zip(sizes, targets)):
        sample_counts = np.zeros(size, int)
        for slot in slots:
            sample_counts[7 * slot["block"] :][: slot["block_words"]] += (
                slot["stream"] == stream
            )
        assert sample_counts.sum() == target and (
            size == 0 or np.ptp(sample_counts) <= 1
        )


def test_per_shard_source_counts_follow_multinomial_distribution():
    schedule = Schedule(
        np.array([50_000, 50_000]), np.array([30_000, 10_000]), 1, 200, seed=0
    )
    table = pa.Table.from_pylist(collect_slots(schedule))
    assert set(np.bincount(table["shard"])) == {200}
    counts = np.bincount(table["shard"], table["stream"].to_numpy())
    assert counts.mean() == 50 and counts.std() == pytest.approx(
        np.sqrt(200 * 0.25 * 0.75), rel=0.2
    )


def test_block_contents_match_reported_usage(spark):
    rows = [
        (
            n,
            "\t".join(f"{n}:{k}" for k in range(n * 7 % 45)),
            "hot" if n % 3 else f"s{n % 2}",
        )
        for n in range(60)
    ]
    docs = samples.documents(spark, rows)
    mix_params = {
        "weights": {"hot": 1, "s0": 1, "s1": 5},
        "share": 1.2,
        "block_words": 16,
        "shard_blocks": 5,
    }
    mix = plan_mix(docs, **mix_params)
    blocks = mix.blocks(docs).collect()
    word_counts = Counter()
    for block in blocks:
        words = [tuple(map(int, word.split(":"))) for word in block.text.split()]
        assert (
            len(words) == block.n_words
            and list(dict.fromkeys(doc_id for doc_id, _ in words)) == block.doc_ids
        )
        assert all(rows[doc_id][2] == block.source for doc_id in block.doc_ids)
        assert all(
            curr in ((prev[0], prev[1] + 1), (curr[0], 0))
            for prev, curr in zip(words, words[1:])
        )
        word_counts.update(doc_id for doc_id, _ in words)
    assert sum(block.n_words != 16 for block in blocks) <= 6
    assert_same_rows(
        mix.usage().select("doc_id", "taken"), [(n, word_counts[n]) for n in range(60)]
    )
    assert_same_rows(plan_mix(docs.repartition(5), **mix_params).blocks(docs), blocks)


def test_writes_one_file_per_shard_sorted_by_slot(spark, tmp_path):
    write_shards(
        spark.range(0, 30, 1, 4).selectExpr("id % 3 AS shard", "9 - id div 3 AS slot"),
        str(tmp_path / "mix"),
    )
    slots = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in tmp_path.glob("mix/shard=*/*.parquet")
    ]
    assert slots == [list(range(10))] * 3


def test_query_meets_every_source_target(spark, corpus):
    docs = corpus.documents().collect()
    sizes = {doc.doc_id: len(doc.text.encode().split()) for doc in docs}
    sources = sorted({doc.source for doc in docs})
    totals = [
        sum(sizes[doc.doc_id] for doc in docs if doc.source == source)
        for source in sources
    ]
    expected = dict(
        zip(
            sources,
            zip(
                totals,
                reference_capped_targets(
                    totals, [(5, 2, 1)[n % 3] for n in range(len(sources))]
                ),
            ),
        )
    )
    rows = queries.source_mix(spark, corpus.folder).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(doc.doc_id, sizes[doc.doc_id], *expected[doc.source]) for doc in docs],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    for source, (_, target) in expected.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) <= 0.5
        )


def test_handles_edge_case_rows(odd_docs):
    mix = plan_mix(odd_docs, [1], share=2)
    sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in set(samples.EDGE_CASE_ROWS)
    ]
    assert_same_rows(
        mix.usage().select("doc_id", "source", "size", "taken"),
        [(*row, 2 * row[2]) for row in sizes],
    )
    total_words = sum(
        len(block.text.encode().split()) for block in mix.blocks(odd_docs).collect()
    )
    assert total_words == 2 * sum(size for *_, size in sizes)


def test_handles_empty_input(no_docs):
    mix = plan_mix(no_docs, [1])
    assert mix.usage().collect() == mix.blocks(no_docs).collect() == []
