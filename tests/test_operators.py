"""Tests comparing the generic operators with Python reference implementations."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripflow.operators import graphs, quantiles, ranking
from tripflow.operators.frames import create_small_df
from tripflow.session import default_settings

VALUES_SCHEMA = {"group": "string", "value": "bigint"}


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small inputs stay spread across all shuffle partitions."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_row_numbers_are_consecutive_across_range_partitions(
    spark, chance, many_ranges
):
    values = [chance.choice([0, chance.randint(-500, 500)]) for _ in range(300)]
    df = create_small_df(
        spark, [(value,) for value in [None, *values]], {"value": "bigint"}
    )
    expected = [
        (value, row_number)
        for row_number, value in enumerate([*sorted(values), None], start=1)
    ]
    assert_same_rows(
        ranking.with_row_number(df, ranking.ascending_nulls_last(["value"])), expected
    )


def test_descending_rank_across_range_partitions(spark, chance, many_ranges):
    values = [
        chance.choice([None, 5, 5, chance.randint(-40, 40), -(2**63), 2**63 - 1])
        for _ in range(300)
    ]
    non_null_values = [value for value in values if value is not None]
    expected = [
        (value, 1 + sum(value is None or other > value for other in non_null_values))
        for value in values
    ]
    df = create_small_df(spark, [(value,) for value in values], {"value": "bigint"})
    assert_same_rows(ranking.with_descending_rank(df, "value", "rank"), expected)


def test_top_per_group_keeps_null_group_and_sorts_nulls_last(spark):
    df = create_small_df(
        spark,
        [("a", 3), ("a", None), ("a", 1), (None, None), (None, 2), ("b", None)],
        VALUES_SCHEMA,
    )
    top_df = ranking.top_per_group(
        df, ["group"], ranking.ascending_nulls_last(["value"]), 2
    )
    assert_same_rows(
        top_df,
        [("a", 1, 1), ("a", 3, 2), (None, 2, 1), (None, None, 2), ("b", None, 1)],
    )


def test_percentiles_match_reference_across_group_sizes(spark, chance):
    groups = {
        str(size): sorted(chance.randint(-5, 20) for _ in range(size))
        for size in [*range(1, 22), 100, 101]
    }
    groups[None] = [7] * 50
    df = create_small_df(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        VALUES_SCHEMA,
    )
    percentiles = {f"p{percent}": percent for percent in (1, 50, 90, 99, 100)}

    def compute_expected(percentile_fn):
        return [
            (
                name,
                len(values),
                *(percentile_fn(values, p) for p in percentiles.values()),
            )
            for name, values in groups.items()
        ]

    assert_same_rows(
        quantiles.discrete_percentiles(df, ["group"], "value", percentiles),
        compute_expected(
            lambda values, percent: values[math.ceil(len(values) * percent / 100) - 1]
        ),
    )
    assert_same_rows(
        quantiles.interpolated_percentiles(df, ["group"], "value", percentiles),
        compute_expected(lambda values, percent: float(np.percentile(values, percent))),
    )


def exact_page_rank(nodes, edges, damping=0.85):
    """Compute exact PageRank scores by solving the linear system for the fixed point."""
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return list(zip(nodes, scores.tolist()))


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [
            (0, 1, 5),
            (1, 0, 1),
            (1, 2, 3),
            (2, 2, 1),
            (3, 0, 2),
            (3, 4, 10**12),
            (5, 6, 1),
            (6, 5, 1),
        ],
    ],
    ids=["no edges", "a trap, a dead end, a cycle and a lone node"],
)
def test_page_rank_converges_to_exact_solution(spark, edges):
    nodes = list(range(8))
    scores_df = graphs.page_rank(
        create_small_df(spark, [(node,) for node in nodes], {"node": "bigint"}),
        create_small_df(
            spark, edges, dict.fromkeys(("src", "dst", "weight"), "bigint")
        ),
    )
    assert_same_rows(scores_df, exact_page_rank(nodes, edges))


def test_page_rank_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_PASSES", 1)
    nodes_df = spark.range(2).toDF("node")
    edges_df = spark.sql("SELECT 0L AS src, 1L AS dst, 1 AS weight")
    with pytest.raises(RuntimeError, match="still moves"):
        graphs.page_rank(nodes_df, edges_df, tolerance=0)


def test_shortest_paths_on_a_long_chain_with_shortcuts_and_ties(spark, chance):
    edge_lengths = {(node, node + 1): 2 for node in range(24)} | {
        (30, 31): 10**12,
        (31, 30): 1,
        (0, 2): 4,
        (3, 6): 7,
    }
    edge_lengths |= {
        (chance.randrange(12, 25), chance.randrange(12)): chance.randint(1, 30)
        for _ in range(8)
    }
    min_costs = {pair: (length, 1) for pair, length in edge_lengths.items()}
    for via, src, dst in product(range(32), repeat=3):
        if src != dst and (src, via) in min_costs and (via, dst) in min_costs:
            candidate_cost = tuple(
                map(sum, zip(min_costs[src, via], min_costs[via, dst]))
            )
            min_costs[src, dst] = min(
                candidate_cost, min_costs.get((src, dst), candidate_cost)
            )

    edges = [(*pair, length) for pair, length in edge_lengths.items()] + [(5, 5, 1)]
    paths_df = graphs.shortest_paths(
        create_small_df(spark, edges, dict.fromkeys(("src", "dst", "length"), "bigint"))
    )
    assert_same_rows(
        paths_df,
        [(*pair, *cost, edge_lengths.get(pair)) for pair, cost in min_costs.items()],
    )


def test_connected_components_of_a_chain_a_star_and_isolated_nodes(spark, chance):
    chain = [f"chain {number:03}" for number in range(150)]
    chance.shuffle(chain)
    spokes = [f"spoke {number}" for number in range(500)]
    edges = [*zip(chain, chain[1:]), *(("ü hub", spoke) for spoke in spokes * 2)]
    edges += [
        ("loop", "loop"),
        ("left", None),
        (None, "right"),
        (None, None),
        (chain[9], None),
    ]
    expected = [(node, "chain 000") for node in chain] + [
        (node, "spoke 0") for node in [*spokes, "ü hub"]
    ]
    expected += [(node, node) for node in ("loop", "left", "right")]
    components_df = graphs.connected_components(
        create_small_df(spark, edges, {"src": "string", "dst": "string"})
    )
    assert_same_rows(components_df, expected)


def test_connected_components_of_a_random_graph(spark, chance):
    edges = [(chance.randrange(400), chance.randrange(400)) for _ in range(260)]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    components_df = graphs.connected_components(
        create_small_df(spark, edges, {"src": "int", "dst": "int"})
    )
    assert_same_rows(components_df, labels.items())
    assert components_df.filter(F.col("node") == F.col("component")).count() == len(
        set(labels.values())
    )
