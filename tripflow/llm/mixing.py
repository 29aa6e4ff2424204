"""Mix corpus sources according to target weights, producing shards of fixed-length training blocks.

Each source's documents are concatenated in pseudorandom order into a word stream, which is packed into blocks.
A :class:`Schedule` assigns a block to each slot of each shard, and blocks are joined to slots by index.
Planning shuffles only a few numbers per document, and no step moves an entire source into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.llm.batches import map_texts, text_batch_slices, sanitise_text
from tripflow.llm.corpus import ROW_KEY, row_hash
from tripflow.llm.mix_schedule import SLOT_COLUMNS, Schedule, capped_targets
from tripflow.llm.words import TokenizedBatch
from tripflow.operators.frames import broadcast_if_small, create_small_df
from tripflow.workspace import materialize

MAX_SOURCES = 100_000


def _split_text_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each text into one row per entry in ``pieces``, preserving the whitespace between words."""
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"]):
            words, segment_lists = (
                TokenizedBatch.of(batch["text"][row_slice]),
                batch["pieces"][row_slice],
            )
            segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
            first_word = (
                words.bounds[segment_lists.value_parent_indices().to_numpy()]
                + segments["first_word"].to_numpy()
            )
            spans = zip(
                words.starts[first_word],
                words.ends[first_word + segments["n_words"].to_numpy() - 1],
            )
            yield segments.append_column(
                "text",
                pa.array([words.data[start:end] for start, end in spans], pa.string()),
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``placed`` holds each document's ``stream`` and ``start`` offset; ``slots`` is the schedule."""

    placed: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return the segment index: ``n_words`` from a document's ``first_word`` map to ``offset`` in a shard slot."""
        block_size = self.block_words
        block_ids = F.expr(
            f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
        )
        doc_blocks_df = self.placed.filter("size > 0").withColumn(
            "block", F.explode(block_ids)
        )
        begin = f"greatest(start, block * {block_size})"
        end = f"least(start + size, block * {block_size} + block_words)"
        return (
            doc_blocks_df.join(self.slots, ["stream", "block"])
            .withColumn("offset", F.expr(f"{begin} - block * {block_size}"))
            .withColumns(
                {
                    "first_word": F.expr(f"{begin} - start"),
                    "n_words": F.expr(f"{end} - {begin}"),
                }
            )
            .filter("n_words > 0")
            .drop("block", "block_words")
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and words ``taken``, including repeats."""
        segments_df = self.pieces().select(*self.placed.columns, "n_words")
        return (
            segments_df.unionByName(self.placed.withColumn("n_words", F.lit(0)))
            .groupBy(*self.placed.columns)
            .agg(F.sum("n_words").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the training blocks from the same documents that were used to create the plan.

        Returns one row per ``shard`` and ``slot``, with its ``source``, ``doc_ids``, ``n_words`` and ``text``.
        Documents are separated by a blank line. Each text is shuffled twice: once in full and once as segments.
        """
        segment = F.struct(
            "shard", "slot", "offset", "source", "doc_id", "first_word", "n_words"
        )
        # A single join key with the same type on both sides lets the join reuse the deduplication shuffle.
        join_key = (
            F.struct(*ROW_KEY)
            .cast("struct<doc_id: bigint, row_hash: bigint>")
            .alias("key")
        )
        index_df = (
            self.pieces()
            .groupBy(join_key, "stream")
            .agg(F.collect_list(segment).alias("pieces"))
        )
        texts_df = docs.select(
            "doc_id", row_hash(), sanitise_text().alias("text")
        ).select(join_key, "text")
        joined_df = (
            texts_df.dropDuplicates(["key"])
            .join(index_df, "key")
            .select("text", "pieces")
        )
        segments_df = joined_df.mapInArrow(
            _split_text_segments, joined_df.select(F.inline("pieces"), "text").schema
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        return segments_df.groupBy("shard", "slot", "source").agg(
            sorted_segments["doc_id"].alias("doc_ids"),
            F.sum("n_words").alias("n_words"),
            F.array_join(sorted_segments["text"], "\n\n").alias("text"),
        )


def _with_stream_offsets(sizes_df: DataFrame, num_docs: int, seed: int) -> DataFrame:
    """Add ``start``, the word offset of each document within its stream.

    Documents are ordered by hash and bucketed into ranges by its leading bits. The running sums within and across
    ranges each cover about ``sqrt(num_docs)`` rows. The result does not depend on the bucketing.
    """
    range_bits = num_docs.bit_length() // 2 + 1
    bucketed_df = sizes_df.withColumn("order", F.xxhash64("row_hash", F.lit(seed)))
    bucketed_df = bucketed_df.withColumn(
        "range", F.shiftright("order", 64 - range_bits)
    )

    def sum_preceding_words(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("size")

    range_offset = sum_preceding_words(Window.partitionBy("stream").orderBy("range"))
    local_offset = sum_preceding_words(
        Window.partitionBy("stream", "range").orderBy("order", *ROW_KEY)
    )
    totals_df = bucketed_df.groupBy("stream", "range").agg(F.sum("size").alias("size"))
    offsets_df = totals_df.select("stream", "range", range_offset.alias("start"))
    return (
        bucketed_df.join(offsets_df, ["stream", "range"])
        .withColumn("start", F.col("start") + local_offset)
        .drop("order", "range")
    )


def _build_slots_df(spark: SparkSession, schedule: Schedule) -> DataFrame:
    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["id"].to_pylist():
                yield from schedule.slots(group)

    return spark.range(
        0, schedule.groups(), numPartitions=max(schedule.groups(), 1)
    ).mapInArrow(generate_slots, SLOT_COLUMNS)


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``docs``, which must have a ``source`` column.

    ``weights`` maps sources to weights; omitted sources get 0. A sequence is assigned round-robin to the sources,
    sorted by code point with nulls last. Each source meets its target to the nearest word, and no word is used more
    than ``ceil(max_epochs)`` times. The mix is deterministic for the same documents and seed, regardless of
    partitioning. Source totals are collected to the driver, so more than ``MAX_SOURCES`` sources raise ``ValueError``.

    Null is a valid source or ID. Null or empty text has size 0, and long texts span multiple blocks. Rows are
    deduplicated by ID, source and text. Other columns are ignored. Empty input produces an empty mix.
    """
    if min(block_words, shard_blocks) < 1 or min(share, max_epochs, seed) < 0:
        raise ValueError(
            "Blocks and shards cannot be empty, nor share, max_epochs and seed negative."
        )
    spark = docs.sparkSession
    word_count = map_texts(
        lambda texts: pa.array(TokenizedBatch.of(texts).counts()), "bigint"
    )
    sizes_df = docs.select(
        "doc_id", row_hash(), F.col("source").cast("string"), word_count.alias("size")
    )
    sizes_df = materialize(sizes_df.distinct(), "document-sizes")

    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("documents")
    )
    totals = (
        totals_df.orderBy(F.asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
        .to_pydict()
    )
    sources, sizes = totals["source"], totals["size"]
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources. Group them into those that get a weight."
        )
    source_weights = (
        weights if isinstance(weights, Mapping) else dict(zip(sources, cycle(weights)))
    )
    if any(weight < 0 for weight in source_weights.values()):
        raise ValueError("Weights cannot be negative.")
    targets = capped_targets(
        sizes, [source_weights.get(source, 0) for source in sources], share, max_epochs
    )

    schema = {
        "stream": "bigint",
        "name": "string",
        "source_size": "bigint",
        "target": "double",
    }
    streams_df = create_small_df(
        spark, zip(range(len(sources)), sources, sizes, map(float, targets)), schema
    )
    joined_df = sizes_df.join(
        broadcast_if_small(streams_df), F.expr("source <=> name")
    ).drop("name")
    offsets_df = materialize(
        _with_stream_offsets(joined_df, sum(totals["documents"]), seed),
        "packed-documents",
    )
    target_words = np.array([round(target) for target in targets], np.int64)
    schedule = Schedule(
        np.array(sizes, np.int64), target_words, block_words, shard_blocks, seed
    )
    return MixPlan(offsets_df, _build_slots_df(spark, schedule), block_words)


def write_shards(blocks_df: DataFrame, output_dir: str) -> None:
    """Write the blocks to a new directory as one Parquet file per shard, sorted by slot."""
    blocks_df.repartition("shard").sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy=["shard"]
    )
