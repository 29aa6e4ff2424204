"""Atomic, copy-on-write table updates: write a new version alongside the old one, then commit it."""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.frames import create_small_df
from tripflow.schemas import Columns, to_ddl
from tripflow.sources.partitions import rebalance_by_partition, partition_folder
from tripflow.sources.storage import Storage

# Superseded files are retained for this many rewrites so readers that already listed them can finish.
GRACE_REWRITES = 24


@dataclass(frozen=True)
class VersionLog:
    """A log of numbered JSON records in a folder. Each is committed atomically, and the latest is current."""

    storage: Storage
    folder: str

    def path(self, version: int) -> str:
        return f"{self.folder}/{version}.json"

    def numbers(self) -> list[int]:
        return sorted(
            int(name[:-5])
            for name in self.storage.names(self.folder)
            if name.endswith(".json")
        )

    def read(self, version: int | None = None) -> dict | None:
        """Return the record for ``version``. By default, return the latest record, or None if the log is empty."""
        versions = self.numbers()[-1:] if version is None else [version]
        return (
            json.loads(self.storage.first_line(self.path(versions[0])))
            if versions
            else None
        )

    def append(self, record: dict) -> int:
        version = max(self.numbers(), default=0) + 1
        temp_path = f"{self.folder}/_{uuid.uuid4().hex}"
        self.storage.write_text(temp_path, json.dumps(record))
        self.storage.rename(temp_path, self.path(version))
        return version


class PartitionedTable:
    """A versioned Parquet table with partition-level rewrites. Supports only one writer at a time.

    Each rewrite writes its data once, to a new ``version=`` folder, then commits a manifest that maps each partition
    to its version, so readers see changes atomically. Superseded files written by this instance are deleted after a
    grace period; files from earlier runs are left untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Columns,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.columns = columns
        self.partition_by = list(partition_by)
        self._storage = Storage(spark)
        self._manifests = VersionLog(self._storage, f"{root}/_manifests")
        self._written: set[str] = set()
        self._replaced: deque[set[str]] = deque()

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Return an empty DataFrame if nothing has been written."""
        versions = self._manifest()["versions"]
        keys = (
            versions
            if partitions is None
            else filter(versions.__contains__, map(self._key, partitions))
        )
        folders = [f"{self.root}/version={versions[key]}{key}" for key in keys]
        if not folders:
            return create_small_df(self.spark, [], self.columns)
        reader = self.spark.read.schema(
            to_ddl({**self.columns, "version": "string"})
        ).option("basePath", self.root)
        return reader.parquet(*folders).select(*self.columns)

    def note(self) -> dict:
        """Return the commit metadata recorded by the latest rewrite."""
        return self._manifest()["note"]

    def rewrite(
        self,
        partitions: Sequence[Sequence],
        transform: Callable[[DataFrame], DataFrame],
        **note,
    ) -> None:
        """Rewrite the given partitions by applying ``transform``, which must not return rows for other partitions."""
        version = uuid.uuid4().hex
        versions = self._manifest()["versions"]
        folder = f"{self.root}/version={version}"
        df = transform(self.read(partitions)).select(*self.columns)
        (
            rebalance_by_partition(df, self.partition_by) if self.partition_by else df
        ).write.parquet(folder, None, self.partition_by)
        for key in map(self._key, partitions):
            versions.pop(key, None)
            if self._storage.exists(folder + key):
                versions[key] = version
                self._written.add(folder + key)
        manifest_path = self._manifests.path(
            self._manifests.append({"versions": versions, "note": note})
        )
        self._written |= {folder, manifest_path}
        active_paths = {
            f"{self.root}/version={ver}{suffix}"
            for key, ver in versions.items()
            for suffix in ("", key)
        }
        self._retire(self._written - active_paths - {manifest_path})

    def replace(self, df: DataFrame, **note) -> None:
        """Overwrite an unpartitioned table with ``df``."""
        self.rewrite([()], lambda _existing_df: df, **note)

    def _key(self, partition: Sequence) -> str:
        return partition_folder("", self.partition_by, partition)

    def _manifest(self) -> dict:
        manifest = self._manifests.read()
        if not manifest and any(
            not name.startswith("version=") for name in self._storage.names(self.root)
        ):
            raise ValueError(
                f"{self.root} holds data without a manifest. Use a new folder."
            )
        return manifest or {"versions": {}, "note": {}}

    def _retire(self, paths: set[str]) -> None:
        self._written -= paths
        self._replaced.append(paths)
        if len(self._replaced) > GRACE_REWRITES:
            for path in self._replaced.popleft():
                self._storage.remove(path)
