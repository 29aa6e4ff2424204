"""An exact self-join of documents on the Jaccard similarity of their word shingles, and near-duplicate removal.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further work.
2. With shingles ordered by hash, prune nodes whose prefix is mostly unshared, as they cannot match any other node.
3. With shingles ordered by ascending frequency, bucket the remaining nodes by their prefix shingles.
4. Split buckets into tiles of bounded size. Within a tile, a pair must share a prefix shingle under every ordering
   before its intersection is counted. Each tile emits a spanning forest and link counts instead of its pairs.

A link is a pair that meets the similarity threshold; the filters produce no false negatives. Shingles are compared
by 64-bit hashes and whole sets by 128-bit digests.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tripflow.llm.batches import to_list_array, map_texts
from tripflow.llm.corpus import ROW_KEY, join_on_row_key, row_hash
from tripflow.llm.shingle_sets import (
    SimilarityConfig,
    label_connected_components,
    find_similar_pairs_in_tile,
)
from tripflow.llm.sparse_join import bloom_filter_join
from tripflow.operators.frames import join_aggregate, unique_column_name
from tripflow.operators.graphs import connected_components
from tripflow.workspace import materialize

# Target number of shingles per block, and approximate maximum number of sets per block.
BLOCK_SHINGLES = 400_000
BLOCK_SETS = 800

# The prefix filter extends each prefix by this fraction of the minimum overlap, then requires that many matches.
PREFIX_EXTENSION_RATIO = 1 / 8


def _compute_digests(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    halves = np.frombuffer(
        b"".join(
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ),
        np.int64,
    )
    return {"digest": pa.array(halves[::2]), "digest_rest": pa.array(halves[1::2])}


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(np.concatenate(sets), [len(shingles) for shingles in sets])


def _prefix_filter_bounds(size: int, similarity: SimilarityConfig) -> tuple[int, int]:
    """Return a set's extended prefix length and the maximum number of prefix shingles that may be unshared.

    Prefixes of similar sets share ``n`` shingles when extended by ``n - 1`` (Wang, Li and Feng, "Can We Beat
    the Prefix Filtering?", 2012). The smallest possible matching set gives the lower bound on ``n``.
    """
    min_overlap = similarity.least_overlap(size)
    prefix_length = size - min_overlap + math.ceil(PREFIX_EXTENSION_RATIO * min_overlap)
    return prefix_length, prefix_length - math.ceil(
        PREFIX_EXTENSION_RATIO * similarity.least_overlap(min_overlap)
    )


def _compute_fingerprints(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key with its shingle set's digest, ``size`` and prefix filter bound (``own_limit``)."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(texts)
        sizes = [len(shingles) for shingles in sets]
        limits = [_prefix_filter_bounds(size, similarity)[1] for size in sizes]
        return pa.record_batch(
            {**_compute_digests(sets), "size": sizes, "own_limit": limits}
        ).to_struct_array()

    fingerprint = map_texts(
        fingerprint_batch,
        "struct<digest: bigint, digest_rest: bigint, size: bigint, own_limit: bigint>",
    )
    return docs.select("doc_id", row_hash(), fingerprint.alias("set")).select(
        *ROW_KEY, "set.*"
    )


def _count_unshared_shingles(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count, per ``digest``, the prefix shingles found in no other set's prefix (``own``).

    Hot shingles are aggregated map-side.
    """

    def extract_prefixes(texts: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(texts)
        prefix = _sets_to_list_array(
            [
                shingles[: _prefix_filter_bounds(len(shingles), similarity)[0]]
                for shingles in sets
            ]
        )
        return pa.record_batch(
            {"digest": _compute_digests(sets)["digest"], "prefix": prefix}
        ).to_struct_array()

    return (
        docs.select(
            map_texts(
                extract_prefixes, "struct<digest: bigint, prefix: array<bigint>>"
            ).alias("set")
        )
        .select("set.digest", F.explode("set.prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("last_digest"))
        .filter("digest = last_digest")
        .groupBy("digest")
        .agg(F.count("*").alias("own"))
    )


def _build_nodes(
    docs: DataFrame, fingerprints: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one ``node`` per distinct non-empty set, with its minimum id, example row hash and ``may_link`` flag."""
    sets = fingerprints.filter("size > 0").groupBy(
        "digest", "digest_rest", "size", "own_limit"
    )
    return (
        sets.agg(
            F.min("doc_id").alias("first_id"),
            F.min("row_hash").alias("example"),
            F.count("*").alias("copies"),
        )
        .join(_count_unshared_shingles(docs, similarity), "digest", "left")
        .withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "may_link": F.expr("coalesce(own, 0) <= own_limit"),
            }
        )
        .drop("own", "own_limit")
    )


def _rank_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes with enough ``shared`` shingles for a link, sorting those shingles by ascending frequency.

    ``centrality`` increases with a set's cosine similarity to the sum of all sets, so it is highest for the original
    in a cluster of near-duplicates.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(texts)
        return pa.record_batch(
            {
                "digest": _compute_digests(sets)["digest"],
                "shingles": _sets_to_list_array(sets),
            }
        ).to_struct_array()

    candidates = materialize(
        nodes.filter("may_link").select("node", "digest", "example"), "screened-sets"
    )
    texts = (
        bloom_filter_join(docs, candidates, {"example": row_hash()}, "inner")
        .drop("doc_id")
        .distinct()
    )
    sets = texts.withColumn(
        "set",
        map_texts(extract_shingles, "struct<digest: bigint, shingles: array<bigint>>"),
    )
    # Compare digests to exclude texts that only joined because of a row hash collision.
    postings = sets.select(
        "node",
        F.explode(F.expr("IF(set.digest = digest, set.shingles, NULL)")).alias(
            "shingle"
        ),
    )
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    shingles_by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    return (
        join_aggregate(postings, frequencies, "shingle")
        .repartition("node")
        .groupBy("node")
        .agg(shingles_by_frequency.alias("shared"), F.sum("count").alias("centrality"))
        .join(nodes.select("node", "first_id", "size", "copies"), "node")
        .withColumn("centrality", F.col("centrality") / F.sqrt("size"))
        .withColumn(
            "prefix_length",
            F.expr(f"size(shared) - (size * {similarity.percent} + 99) div 100 + 1"),
        )
        .filter("prefix_length > 0")
    )


def _assign_buckets(
    ranked: DataFrame, similarity: SimilarityConfig, block_sets: int
) -> DataFrame:
    """Return one row per ``node`` and ``bucket``, with the node's ``earlier`` buckets and its block ``load``.

    A prefix shingle's bucket key is its *leader*, the most central node with that shingle in its prefix.
    Near-duplicates share hundreds of shingles but only a few leaders, so they co-occur in a few buckets instead of
    hundreds. The positional filter assigns a node to a bucket only if enough shingles remain from that position to
    match the smallest node with the same prefix shingle.
    """
    load = F.least(
        F.greatest(F.size("shared") / BLOCK_SHINGLES, F.lit(1 / block_sets)), F.lit(1.0)
    )
    prefixes = (
        ranked.withColumns(
            {"load": load.cast("decimal(10, 9)"), "shared_size": F.size("shared")}
        )
        .select(
            "*",
            F.posexplode(F.expr("slice(shared, 1, int(prefix_length))")).alias(
                "rank", "shingle"
            ),
        )
        .drop("shared")
    )
    leader = F.max(F.struct("centrality", "node"))["node"].alias("bucket")
    buckets = prefixes.groupBy("shingle").agg(
        leader, F.min("size").alias("smallest"), F.count("*").alias("nodes")
    )
    max_overlap = (F.col("shared_size") - F.col("rank")).cast("bigint")
    return (
        join_aggregate(prefixes, buckets.filter("nodes > 1"), "shingle")
        .filter(
            100 * max_overlap
            >= similarity.percent * (F.col("size") + F.col("smallest") - max_overlap)
        )
        .groupBy("node", "load")
        .agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))
        .select("*", F.posexplode("buckets").alias("place", "bucket"))
        .select(
            "bucket",
            "node",
            "load",
            F.expr("slice(buckets, 1, place)").alias("earlier"),
        )
    )


def _group_into_tiles(
    members: DataFrame, ranked: DataFrame, is_passive: Column
) -> GroupedData:
    """Hash-partition each bucket's members into blocks, and group their sets by the block pairs to compare.

    Members matching ``is_passive`` go into separate blocks, which are only compared with active blocks.
    """
    members = members.withColumn("passive", is_passive)
    block_counts = members.groupBy("bucket").agg(
        F.expr("int(ceil(sum(IF(passive, 0, load))))").alias("active_blocks"),
        F.expr("int(ceil(sum(IF(passive, load, 0))))").alias("passive_blocks"),
    )
    block_expr = "IF(passive, active_blocks + pmod(hash(node), passive_blocks), pmod(hash(node), active_blocks))"
    partner_blocks_expr = (
        "sequence(0, active_blocks + IF(passive, 0, passive_blocks) - 1)"
    )
    return (
        join_aggregate(members, block_counts, "bucket")
        .join(ranked, "node")
        .withColumn("block", F.expr(block_expr))
        .withColumn("partner", F.explode(F.expr(partner_blocks_expr)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .select(
            "bucket", "low_block", "high_block", "block", "earlier", *ranked.columns
        )
        .groupBy("bucket", "low_block", "high_block")
    )


def _build_spanning_forests(
    tiles: GroupedData, similarity: SimilarityConfig
) -> DataFrame:
    """Return each linked ``node`` per tile, with its component ``root`` and linked document count (``links``)."""

    def summarise_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        pairs, _ = find_similar_pairs_in_tile(tile, similarity)
        link_counts = np.bincount(
            pairs.ravel(), tile["copies"].to_numpy()[pairs[:, ::-1].ravel()], len(tile)
        )
        roots = tile["node"].take(label_connected_components(len(tile), pairs))
        summary = {
            "bucket": tile["bucket"],
            "node": tile["node"],
            "root": roots,
            "links": link_counts.astype(np.int64),
        }
        return pa.table(summary).filter(link_counts > 0)

    return tiles.applyInArrow(
        summarise_tile, "bucket bigint, node bigint, root bigint, links bigint"
    )


@dataclass(frozen=True)
class JaccardJoin:
    """The materialized intermediate DataFrames from which the join's results are derived. Build it with :meth:`of`.

    Null or empty texts have no shingles and no links; long texts are not truncated. Every row counts as a document
    regardless of its id, so duplicate rows are linked to each other. Only ``doc_id`` and ``text`` are used for
    matching, and empty input gives empty output.
    """

    docs: DataFrame
    similarity: SimilarityConfig
    fingerprints: DataFrame
    nodes: DataFrame
    ranked: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_sets: int = BLOCK_SETS,
    ) -> JaccardJoin:
        texts = docs.select("doc_id", "text")
        fingerprints = materialize(
            _compute_fingerprints(texts, similarity), "fingerprints"
        )
        nodes = materialize(
            _build_nodes(texts, fingerprints, similarity), "distinct-sets"
        )
        ranked = materialize(
            _rank_shingle_sets(texts, nodes, similarity), "ranked-sets"
        )
        members = materialize(
            _assign_buckets(ranked, similarity, block_sets), "bucket-members"
        )
        return cls(docs, similarity, fingerprints, nodes, ranked, members)

    def _per_row(self, nodes: DataFrame) -> DataFrame:
        return self.fingerprints.join(
            nodes.hint("rebalance"), ["digest", "digest_rest", "size"], "left"
        )

    def membership(self) -> DataFrame:
        """Map each row's ``doc_id`` to ``representative_id``: the minimum id with the same non-empty set, or itself."""
        return self._per_row(self.nodes).select(
            "doc_id", F.coalesce("first_id", "doc_id").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return each linked pair of representatives once, as ``left_id``, ``right_id`` and ``jaccard`` similarity."""
        similarity = self.similarity

        def list_pairs(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("first_id")
            pairs, intersection_sizes = find_similar_pairs_in_tile(tile, similarity)
            left_ids, right_ids = (
                tile["first_id"].take(indices).cast(pa.int64())
                for indices in np.sort(pairs).T
            )
            union_sizes = (
                tile["size"].to_numpy()[pairs].sum(axis=1) - intersection_sizes
            )
            return pa.table(
                {
                    "left_id": left_ids,
                    "right_id": right_ids,
                    "jaccard": intersection_sizes / union_sizes,
                }
            )

        tiles = _group_into_tiles(self.members, self.ranked, F.lit(False))
        return tiles.applyInArrow(
            list_pairs, "left_id bigint, right_id bigint, jaccard double"
        )

    def _grouped_rows(self, tiles: GroupedData) -> DataFrame:
        """Return the fingerprints with their ``component``, its minimum id, and the link counts from the tiles."""
        forests = materialize(
            _build_spanning_forests(tiles, self.similarity), "forests"
        )
        components = connected_components(
            forests.selectExpr("node AS src", "root AS dst")
        )
        link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = self.nodes.join(components.join(link_counts, "node"), "node", "left")
        nodes = materialize(
            nodes.withColumn("component", F.coalesce("component", "node")),
            "grouped-sets",
        )
        component_ids = nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        return self._per_row(join_aggregate(nodes, component_ids, "component"))

    def components(self, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the minimum id in the connected component, or null if all its ids are null.
        ``count_links`` adds ``n_links``, the number of rows linked to each row. This evaluates every tile of a bucket,
        so runtime is quadratic in the size of the largest near-duplicate cluster.
        """
        tiles = (
            _group_into_tiles(self.members, self.ranked, F.lit(False))
            if count_links
            else self._connecting_tiles()
        )
        columns = [
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        ]
        if count_links:
            columns.append("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")
        return self._grouped_rows(tiles).selectExpr(*columns)

    def _connecting_tiles(self) -> GroupedData:
        """Return a reduced set of tiles that is sufficient to find the connected components.

        Members linked to a large bucket's leader are already connected, so they are not compared with each other.
        The positional filter can exclude a leader from its own bucket, in which case all members are compared.
        """
        has_leader = F.expr("bool_or(node = bucket)").alias("led")
        large_buckets = (
            self.members.groupBy("bucket")
            .agg(F.sum("load").alias("blocks"), has_leader)
            .filter("blocks > 1 AND led")
        )
        candidates = join_aggregate(self.members, large_buckets, "bucket", "left_semi")
        candidates = candidates.withColumn("earlier", F.array().cast("array<bigint>"))
        leader_links = _build_spanning_forests(
            _group_into_tiles(candidates, self.ranked, F.expr("node != bucket")),
            self.similarity,
        )
        linked_members = leader_links.filter("node != bucket").select(
            "bucket", "node", F.lit(True).alias("follows")
        )
        flagged_members = self.members.join(
            materialize(linked_members, "followers"), ["bucket", "node"], "left"
        )
        return _group_into_tiles(
            flagged_members, self.ranked, F.col("follows").isNotNull()
        )

    def deduplicate(self) -> DataFrame:
        """Return one row per component, plus all rows without words, with their columns unchanged.

        The row with the minimum id is kept, nulls last. Ties are broken by hashes of the text and the other columns.
        """
        rows = self._grouped_rows(self._connecting_tiles()).filter("size > 0")
        rows = materialize(rows.groupBy("component", *ROW_KEY).count(), "grouped-rows")
        sort_key = F.struct(F.col("doc_id").isNull(), *ROW_KEY)
        flagged_keys = join_aggregate(
            rows,
            rows.groupBy("component").agg(F.min(sort_key).alias("best")),
            "component",
        )
        flagged_keys = flagged_keys.select(
            *ROW_KEY, (sort_key == F.col("best")).alias("stays"), "count"
        )
        duplicate_keys = materialize(
            flagged_keys.filter("NOT stays OR count > 1").drop("count"), "duplicates"
        )

        unique_docs = join_on_row_key(
            self.docs, duplicate_keys.drop("stays"), "left_anti"
        )
        tied_keys = duplicate_keys.filter("stays").drop("stays")
        return (
            unique_docs
            if tied_keys.isEmpty()
            else unique_docs.union(
                _deduplicate_docs(join_on_row_key(self.docs, tied_keys, "left_semi"))
            )
        )


def _deduplicate_docs(docs: DataFrame) -> DataFrame:
    """Keep one row for each combination of id and text."""
    row_col = unique_column_name(docs, "row")
    min_hash_row = F.min_by(F.struct("*"), F.xxhash64(F.to_json(F.struct("*"))))
    return (
        docs.groupBy("doc_id", row_hash())
        .agg(min_hash_row.alias(row_col))
        .select(f"{row_col}.*")
    )
