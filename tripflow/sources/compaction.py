"""Small-file compaction for plain Parquet folders."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from tripflow.session import map_concurrently
from tripflow.sources.storage import Storage

ROWS_PER_FILE = 500_000

# Staging folder under the root, hidden from readers. Each swap gets a subfolder with the compacted files
# in ``new`` and, later, the original files in ``old``.
SWAP_FOLDER = "_compaction"


class FileCounts(NamedTuple):
    before: int
    after: int


def list_pending_swaps(storage: Storage, root: str) -> list[str]:
    """List swaps interrupted after moving the original files out but before moving the compacted files in."""
    swap_paths = (
        f"{root}/{SWAP_FOLDER}/{name}"
        for name in storage.names(f"{root}/{SWAP_FOLDER}")
    )
    return [
        path
        for path in swap_paths
        if storage.exists(f"{path}/new") and storage.exists(f"{path}/old")
    ]


def complete_pending_swaps(storage: Storage, root: str) -> None:
    """Move each pending swap's compacted files to the target folder, unless a load has since recreated it."""
    for swap_path in list_pending_swaps(storage, root):
        target_path = root + storage.first_line(f"{swap_path}/folder")
        storage.rename(
            f"{swap_path}/new",
            f"{swap_path}/outdated" if storage.exists(target_path) else target_path,
        )


def compact_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    rows_per_file: int,
    sidecar_files: Sequence[str] = (),
) -> list[FileCounts]:
    """Compact the given folders under ``root`` that have more files than ``rows_per_file`` requires.

    Data is written once to a staging folder, which is then swapped with the original. The single-line files named
    in ``sidecar_files`` are copied over. Nothing is deleted: the original files remain under ``SWAP_FOLDER`` until
    their owner expires them.
    """
    storage = Storage(spark)

    def compact_folder(folder: str) -> FileCounts:
        file_count = len(storage.names(folder))
        if file_count <= 1:
            return FileCounts(file_count, file_count)
        df = spark.read.parquet(folder, mergeSchema=True)
        target_file_count = max(1, math.ceil(df.count() / rows_per_file))
        if file_count > target_file_count:
            swap_path = f"{root}/{SWAP_FOLDER}/{uuid.uuid4().hex}"
            df.repartition(target_file_count).write.parquet(f"{swap_path}/new")
            for sidecar in sidecar_files:
                if storage.exists(f"{folder}/{sidecar}"):
                    storage.write_text(
                        f"{swap_path}/new/{sidecar}",
                        storage.first_line(f"{folder}/{sidecar}"),
                    )
            storage.write_text(f"{swap_path}/folder", folder.removeprefix(root))
            storage.rename(folder, f"{swap_path}/old")
            storage.rename(f"{swap_path}/new", folder)
        return FileCounts(file_count, len(storage.names(folder)))

    return map_concurrently(spark, compact_folder, folders)
