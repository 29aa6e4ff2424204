"""Join texts to a table that matches only some of them, shuffling only the candidate matches.

A table that is too large to broadcast is summarised as a Bloom filter of bounded size. Rows rejected by the filter
cannot match and skip the shuffle. The remaining rows are shuffled and joined normally, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.frames import (
    broadcast_if_small,
    is_broadcastable,
    unique_column_name,
)

# The Bloom filter uses Spark's 4 kB bitmaps, up to 64 MB in total. All bits for a key are in the same bitmap.
POSITION_BITS = 15
BITMAP_BITS = 1 << POSITION_BITS
MAX_BITMAPS = 16_384
NUM_PROBES = 3

# The false positive rate is about 0.5% at BITS_PER_KEY. At MIN_BITS_PER_KEY it is about 50%, too high to be useful.
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 2


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Join with null-safe equality. ``join_keys`` maps column names in ``right_df`` to expressions on ``left_df``.

    The right-side key columns are dropped from the result.
    """
    aliases = {name: unique_column_name(left_df, f"other_{name}") for name in join_keys}
    conditions = [
        expr.eqNullSafe(F.col(aliases[name])) for name, expr in join_keys.items()
    ]
    return left_df.join(
        broadcast_if_small(right_df.withColumnsRenamed(aliases)), conditions, how
    ).drop(*aliases.values())


def _key_hash(columns: Iterable[Column]) -> Column:
    """Hash the key columns as strings so that equal integers of different widths get the same hash."""
    return F.xxhash64(*(column.cast("string") for column in columns))


def _bitmap_index(key_hash: Column, num_bitmaps: int) -> Column:
    return F.pmod(F.xxhash64(key_hash), F.lit(num_bitmaps))


def _bit_positions(key_hash: Column) -> list[Column]:
    return [
        F.pmod(F.shiftright(key_hash, probe * POSITION_BITS), F.lit(BITMAP_BITS))
        for probe in range(NUM_PROBES)
    ]


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap, (F.shiftright(position, 3) + 1).cast("int"), 1)),
        16,
        10,
    )
    return F.bit_get(byte.cast("int"), (position % 8).cast("int")) == 1


def split_by_bloom_filter(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Mapping[str, Column],
    num_bitmaps: int,
) -> tuple[DataFrame, DataFrame]:
    """Split ``left_df``, without shuffling it, into rows that may match ``right_df`` and rows that cannot."""
    hash_col, index_col, bitmap_col = (
        unique_column_name(left_df, name) for name in ("key", "number", "bitmap")
    )
    bloom_filter = (
        right_df.select(_key_hash(map(F.col, join_keys)).alias(hash_col))
        .withColumn(index_col, _bitmap_index(F.col(hash_col), num_bitmaps))
        .repartition(index_col)
        .select(
            index_col,
            F.explode(F.array(*_bit_positions(F.col(hash_col)))).alias("position"),
        )
        .groupBy(index_col)
        .agg(F.bitmap_construct_agg("position").alias(bitmap_col))
    )
    hashed_df = left_df.withColumn(hash_col, _key_hash(join_keys.values()))
    probed_df = hashed_df.join(
        F.broadcast(bloom_filter),
        _bitmap_index(F.col(hash_col), num_bitmaps) == F.col(index_col),
        "left",
    )
    may_match = reduce(
        and_,
        (
            _is_bit_set(F.col(bitmap_col), position)
            for position in _bit_positions(F.col(hash_col))
        ),
    ).eqNullSafe(True)
    return probed_df.filter(may_match).drop(
        hash_col, index_col, bitmap_col
    ), probed_df.filter(~may_match).drop(hash_col, index_col, bitmap_col)


def bloom_filter_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Return the same result as :func:`null_safe_join`, optimised for wide left rows and a materialised right side.

    ``how`` is ``inner``, ``left_semi``, ``left`` or ``left_anti``. The last two may scan ``left_df`` twice. Falls back
    to a full shuffle join if ``right_df`` exceeds the maximum Bloom filter capacity of about 270 million keys.
    """
    if how not in ("inner", "left_semi", "left", "left_anti"):
        raise ValueError(
            f"Only joins that are led by the rows can be sparse, not {how}."
        )
    if (
        is_broadcastable(right_df)
        or (num_keys := right_df.count()) * MIN_BITS_PER_KEY > MAX_BITMAPS * BITMAP_BITS
    ):
        return null_safe_join(left_df, right_df, join_keys, how)
    num_bitmaps = min(
        max(math.ceil(num_keys * BITS_PER_KEY / BITMAP_BITS), 1), MAX_BITMAPS
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        left_df, right_df, join_keys, num_bitmaps
    )
    joined_df = null_safe_join(candidates_df, right_df, join_keys, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )
