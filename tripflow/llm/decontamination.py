"""Detect benchmark contamination in training documents, including passages with substituted words.

A document overlaps a benchmark item if they share a word 13-gram with at most 2 substitutions, ignoring case and
punctuation. Items of 8 to 12 words must match exactly. Shorter items are skipped because they match by chance.

Both sides are hashed with spaced seeds: masks that skip some positions, so that a substitution there does not change
the hash. Candidates are found by joining on the hash and verified by comparing the surrounding words. The masks give
no false negatives: with n-gram positions numbered modulo 4, two substitutions leave two residue classes intact, and
every pair of classes is covered by some shift of one of the first two masks. The third mask handles short items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import matrix_to_list_array, text_batch_slices, sanitise_text
from tripflow.llm.corpus import ROW_KEY, join_on_row_key, row_hash
from tripflow.llm.sparse_join import null_safe_join
from tripflow.llm.words import HashIndex, TokenizedBatch, hash_windows
from tripflow.operators.frames import (
    broadcast_if_small,
    union_all,
    with_column_no_pushdown,
)
from tripflow.workspace import materialize, materialize_with_metrics

NGRAM_SIZE = 13
MAX_SUBSTITUTIONS = 2
SPACED_MASKS = ("1100110011", "10101010101")
SHORT_ITEM_MASK = "11111111"

# An n-gram containing a seed starts at most this many words before the seed.
LEFT_CONTEXT_WORDS = NGRAM_SIZE - min(map(len, SPACED_MASKS))
CONTEXT_OFFSETS = np.arange(-LEFT_CONTEXT_WORDS, NGRAM_SIZE)
SEEDS_PER_BATCH = 50_000


def _encode_contexts(
    tokens: TokenizedBatch, hashes: np.ndarray, places: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Encode the words around each position in ``places`` as odd 32-bit codes, padding with 0 outside the text."""
    indices = places[:, None] + CONTEXT_OFFSETS
    in_bounds = (indices >= tokens.bounds[row_ids, None]) & (
        indices < tokens.bounds[row_ids + 1, None]
    )
    return np.where(
        in_bounds, hashes.take(indices, mode="clip").astype(np.int32) | 1, 0
    )


def _iter_seed_batches(
    batch: pa.RecordBatch, seed_index: HashIndex | None
) -> Iterator[pa.RecordBatch]:
    """Yield batches of document seeds found in ``seed_index``, or of all benchmark item seeds if it is None."""
    tokens = TokenizedBatch.normalised(batch["text"])
    hashes = tokens.hashes()
    row_ids = tokens.owners()
    remaining = tokens.remaining()
    for mask in (*SPACED_MASKS, SHORT_ITEM_MASK):
        seeds = hash_windows(
            hashes, (offset for offset, bit in enumerate(mask) if bit == "1")
        ).view(np.int64)
        if seed_index is not None:
            positions, _ = seed_index.find(seeds)
        else:
            positions = np.flatnonzero(
                (tokens.counts()[row_ids] < NGRAM_SIZE) == (mask == SHORT_ITEM_MASK)
            )
        positions = positions[remaining[positions] >= len(mask)]
        for start in range(0, len(positions), SEEDS_PER_BATCH):
            chunk = positions[start : start + SEEDS_PER_BATCH]
            yield (
                batch.drop_columns("text")
                .take(row_ids[chunk])
                .append_column("seed", pa.array(seeds[chunk]))
                .append_column(
                    "position", pa.array(chunk - tokens.bounds[row_ids[chunk]])
                )
                .append_column(
                    "context",
                    matrix_to_list_array(
                        _encode_contexts(tokens, hashes, chunk, row_ids[chunk])
                    ),
                )
            )


def _extract_seeds(texts: DataFrame, seed_index: HashIndex | None = None) -> DataFrame:
    """Return one row per ``seed`` with its start word ``position``, its ``context`` and the non-text input columns."""

    def extract_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_batch_slices(batch["text"]):
                yield from _iter_seed_batches(batch[row_slice], seed_index)

    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    return texts.mapInArrow(
        extract_partition_seeds,
        f"{key_schema}, seed bigint, position bigint, context array<int>",
    )


def _scan_document_seeds(
    docs: DataFrame, item_seeds: DataFrame, num_scans: int
) -> Iterator[DataFrame]:
    """Yield the document seeds that occur in any item, scanning once per hash bucket of the item seeds."""
    texts = docs.select("doc_id", row_hash(), sanitise_text().alias("text"))
    for bucket in range(num_scans):
        bucket_seeds = (
            item_seeds.select("seed")
            .filter(F.pmod("seed", num_scans) == bucket)
            .distinct()
            .toArrow()
        )
        yield _extract_seeds(texts, HashIndex(np.sort(bucket_seeds["seed"].to_numpy())))


def _bits(condition: str) -> Column:
    """Build a bitmask with bit ``i`` set if ``condition`` holds at context position ``i``."""
    return F.expr(
        " + ".join(
            f"IF({condition.format(i=i)}, {1 << i}, 0)"
            for i in range(len(CONTEXT_OFFSETS))
        )
    )


def _verify_hits(hits: DataFrame) -> DataFrame:
    """Add the minimum ``substitutions`` over the n-grams around each hit, or null if no n-gram fits both texts."""
    with_bitmasks = hits.withColumns(
        {
            "in_doc": _bits("context[{i}] != 0"),
            "in_item": _bits("item_context[{i}] != 0"),
            "differs": _bits("context[{i}] != item_context[{i}]"),
        }
    )
    masks = [(2**NGRAM_SIZE - 1) << shift for shift in range(LEFT_CONTEXT_WORDS + 1)]
    ngram_exprs = [
        f"IF(in_doc & in_item & {mask} = {mask}, bit_count(differs & {mask}), NULL)"
        for mask in masks
    ]
    short_expr = f"IF(in_item & 1 = 0 AND bit_count(in_item) < {NGRAM_SIZE} AND differs & in_item = 0, 0, NULL)"
    return with_column_no_pushdown(
        with_bitmasks,
        "substitutions",
        F.least(*map(F.expr, [*ngram_exprs, short_expr])),
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    substitutions: int = MAX_SUBSTITUTIONS,
    seeds_per_scan: int = 8_000_000,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``row_hash``) and matching ``benchmark`` item (``item_id``, ``text``).

    ``first_word`` and ``last_word`` are the start positions of the first and last verified seeds, and ``substitutions``
    is the minimum over all n-grams. Text is never shuffled: each task holds up to about ``seeds_per_scan`` item hashes
    and emits only matching seeds. A benchmark with more seeds (two per word) requires multiple scans.

    Null or empty texts and empty tables on either side produce no overlaps, and very long texts are not truncated. Null
    ids are treated like any other id, duplicate rows report their overlaps once, and other columns are ignored.
    """
    if not 0 <= substitutions <= MAX_SUBSTITUTIONS:
        raise ValueError(
            f"The seeds find every run with 0 to {MAX_SUBSTITUTIONS} substitutions, and no more."
        )
    item_seeds = _extract_seeds(
        benchmark.select("item_id", sanitise_text().alias("text"))
    )
    item_seeds = item_seeds.select(
        "seed", "item_id", F.col("context").alias("item_context")
    ).distinct()
    item_seeds, metrics = materialize_with_metrics(
        item_seeds, "benchmark-seeds", seeds="count(*)"
    )
    num_scans = max(1, math.ceil(metrics["seeds"] / seeds_per_scan))
    hits = union_all(_scan_document_seeds(docs, item_seeds, num_scans)).join(
        broadcast_if_small(item_seeds), "seed"
    )
    return (
        _verify_hits(hits)
        .filter(F.col("substitutions") <= substitutions)
        .groupBy(*ROW_KEY, "item_id")
        .agg(
            F.min("position").alias("first_word"),
            F.max("position").alias("last_word"),
            F.min("substitutions").alias("substitutions"),
        )
    )


def flag_contamination(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the sorted ``item_ids`` for every row, including duplicates."""
    items = overlaps.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids")
    )
    keys = docs.select("doc_id", row_hash())
    flagged = null_safe_join(
        keys,
        materialize(items, "contaminated"),
        {name: F.col(name) for name in ROW_KEY},
        "left",
    )
    contaminated = F.col("item_ids").isNotNull().alias("contaminated")
    return flagged.select(
        "doc_id", contaminated, F.coalesce("item_ids", F.array()).alias("item_ids")
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return the rows with no benchmark overlap, leaving their columns unchanged."""
    return join_on_row_key(
        docs,
        materialize(overlaps.select(*ROW_KEY).distinct(), "contaminated"),
        "left_anti",
    )
