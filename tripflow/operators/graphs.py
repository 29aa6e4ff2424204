"""Graph algorithms implemented as joins and aggregations on an edge DataFrame (``src``, ``dst``).

Each pass is materialized to shared storage to truncate lineage, so losing an executor costs at most one
pass. Adjacency lists are never collected, so there is no limit on node degree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.frames import broadcast_if_small, join_aggregate, union_all
from tripflow.workspace import materialize, materialize_with_metrics

STEPS_PER_PASS = 8
MAX_PASSES = 100


def _build_transitions(
    nodes: DataFrame, num_nodes: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the random walk's transition probabilities (``chance``), teleporting via a virtual hub with a null ID.

    The hub needs two transitions per node, whereas direct teleportation needs one per pair of nodes. Its self-loop
    has probability 0.5, which prevents oscillation on a graph of dangling nodes. Every node has exactly
    one self-loop flagged as ``own``.
    """
    node = F.col("node")
    hub = F.lit(None).cast(nodes.schema["node"].dataType)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    teleport_prob = F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping)
    outgoing = [
        join_aggregate(edges, out_weights, "src").select(
            "src", "dst", damping * F.col("weight") / F.col("total")
        ),
        nodes.join(out_weights, node == F.col("src"), "left").select(
            node, hub, teleport_prob
        ),
        nodes.select(hub, node, F.lit(0.5 / num_nodes)),
    ]
    self_loops = [
        nodes.select(node, node, F.lit(0.0)),
        nodes.limit(1).select(hub, hub, F.lit(0.5)),
    ]
    return union_all(
        df.toDF("src", "dst", "chance").withColumn("own", F.lit(is_self_loop))
        for is_self_loop, dfs in ((False, outgoing), (True, self_loops))
        for df in dfs
    )


def _run_power_iterations(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass of power iteration. ``step_0`` holds each node's initial score and ``step_N`` its score after step N."""
    history = scores.withColumnRenamed("score", "step_0")
    for step in range(STEPS_PER_PASS):
        previous_scores = [
            F.expr(f"sum(IF(own, step_{i}, 0)) AS step_{i}") for i in range(step + 1)
        ]
        next_score = F.expr(f"sum(step_{step} * chance) AS step_{step + 1}")
        history = (
            transitions.join(history, F.expr("src <=> node"))
            .groupBy(F.expr("dst AS node"))
            .agg(*previous_scores, next_score)
        )
    return history


def _extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the combined score deltas, given their Gram matrix.

    This is reduced rank extrapolation. A small ridge term keeps it stable when the deltas are nearly collinear.
    """
    ridge = np.diag(1e-12 * gram_matrix.diagonal() + np.finfo(float).tiny)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(gram_matrix)))
    return weights / weights.sum()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Edges need a positive ``weight``; scores sum to 1.

    The random walk follows an edge with probability ``damping``. Otherwise, or at a dangling node, it teleports to
    a random node. Each pass runs several steps and extrapolates from them to seed the next, roughly halving
    the steps needed. Iteration stops when the L1 norm of a step's score change is below ``tolerance``.
    """
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.withColumn("score", F.lit(0.0))
    transitions = broadcast_if_small(
        materialize(_build_transitions(nodes, num_nodes, edges, damping), "moves")
    )

    steps = range(STEPS_PER_PASS)
    final_column = f"step_{STEPS_PER_PASS}"
    deltas = [f"(step_{step + 1} - step_{step})" for step in steps]
    metric_exprs = {
        f"dot_{i}_{j}": f"sum({deltas[i]} * {deltas[j]})"
        for i in steps
        for j in steps
        if i <= j
    }
    metric_exprs |= {
        "moved": f"sum(abs({deltas[-1]}))",
        "held": f"sum(IF(node IS NULL, 0, {final_column}))",
    }

    scores = nodes.withColumn("score", F.lit(1 / num_nodes))
    for _ in range(MAX_PASSES):
        history, metrics = materialize_with_metrics(
            _run_power_iterations(scores, transitions), "scores", **metric_exprs
        )
        if metrics["moved"] < tolerance:
            return history.dropna(subset="node").select(
                "node", (F.col(final_column) / metrics["held"]).alias("score")
            )
        gram_matrix = np.array(
            [[metrics[f"dot_{min(i, j)}_{max(i, j)}"] for j in steps] for i in steps]
        )
        extrapolated_score = sum(
            F.col(f"step_{step + 1}") * float(weight)
            for step, weight in enumerate(_extrapolation_weights(gram_matrix))
        )
        scores = history.select("node", extrapolated_score.alias("score"))
    raise RuntimeError(
        f"After {MAX_PASSES} passes, a step still moves the scores by {metrics['moved']:.3g}."
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` for each reachable pair of distinct nodes, breaking ties by fewest ``hops``.

    Edges need a positive ``length``, with at most one edge per pair. ``direct`` is that edge's length.
    Each pass doubles the hop limit. A shortest path of more than ``hop_limit`` hops starts with a shortest path of
    exactly ``hop_limit`` hops, so only that frontier is extended, and it shrinks quickly.
    """
    edges = materialize(edges.filter(F.col("src") != F.col("dst")), "edges")
    # Encode (length, hops) as cost = length * scale + hops. The minimum of a scalar can use hash
    # aggregation, whereas the minimum of a struct would require a sort.
    scale = 2 * edges.select("src").distinct().count() + 1
    paths = edges.selectExpr(
        "src",
        "dst",
        "length",
        "1 AS hops",
        "length AS direct",
        f"length * {scale}L + 1 AS cost",
    )
    hop_limit = 1
    while True:
        frontier = paths.filter(F.col("hops") == hop_limit).selectExpr(
            "src", "dst AS via", "cost AS head_cost"
        )
        suffixes = broadcast_if_small(paths.selectExpr("src AS via", "dst", "cost"))
        extended_paths = (
            frontier.join(suffixes, "via")
            .filter("src <> dst")
            .selectExpr("src", "dst", "head_cost + cost AS cost")
        )
        best_paths = (
            union_all([paths, extended_paths])
            .groupBy("src", "dst")
            .agg(F.min("cost").alias("cost"), F.min("direct").alias("direct"))
            .withColumns(
                {
                    "length": F.expr(f"cost div {scale}"),
                    "hops": F.pmod("cost", scale).cast("int"),
                }
            )
        )
        hop_limit *= 2
        paths, metrics = materialize_with_metrics(
            best_paths, "paths", longest="coalesce(max(hops), 0)"
        )
        if metrics["longest"] < hop_limit:
            return paths.select("src", "dst", "length", "hops", "direct")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = links.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined_df = join_aggregate(links, min_neighbours, "low", "left")
    return joined_df.select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    is_min_neighbour = F.col("low") == F.col("least")
    return join_aggregate(links, min_neighbours, "high").select(
        F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | ~is_min_neighbour).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``. An edge with a null endpoint only adds a node.

    Uses the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). The edge count never grows, and even long chains converge in a few passes.
    """
    pairs = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    pairs = materialize(pairs.dropna().distinct(), "pairs")
    links = pairs.filter(F.col("high") != F.col("low"))
    while True:
        stars = _small_star(_large_star(links))
        stars = stars.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
        stars, metrics = materialize_with_metrics(
            stars, "stars", moved="count_if(moved)"
        )
        links = stars.drop("moved")
        if metrics["moved"] == 0:
            break
    nodes = pairs.select(F.explode(F.array("high", "low")).alias("high")).distinct()
    return nodes.join(links, "high", "left").select(
        F.col("high").alias("node"), F.coalesce("low", "high").alias("component")
    )
