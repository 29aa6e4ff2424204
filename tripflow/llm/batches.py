"""Helpers for applying Python functions to text in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 512 * 1024

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 * BATCH_BYTES


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since the JVM and Python each buffer several batches."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(ARROW_BATCH_BYTES))


def batch_slices(
    sizes: Sequence[int] | np.ndarray, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``batch_bytes`` each. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        limit = end_offsets[start] - sizes[start] + batch_bytes
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop


def text_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of roughly equal byte size, so that memory usage does not depend on text lengths."""
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy())


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as the operators expect."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF.

    ``func`` receives non-empty arrays without nulls and must return one value per text.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_batch_slices(texts)]
        )

    return F.arrow_udf(apply_in_batches, return_type)(sanitise_text(column))


def to_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)
