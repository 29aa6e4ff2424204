"""Versioned tables stored under one warehouse location and exposed through the Spark catalog."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tripflow.schemas import Columns, to_ddl
from tripflow.sources import compaction, partitions
from tripflow.sources.csv import READ_OPTIONS
from tripflow.sources.storage import Storage, resolve_named_folder
from tripflow.sources.versions import VersionLog
from tripflow.workspace import new_folder_path


def identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register the DataFrame as a session-scoped temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


@dataclass(frozen=True)
class TableDefinition:
    """Metadata for one version of a table or view. ``path`` is relative to the table folder unless ``external``."""

    format: Literal["parquet", "csv", "view"]
    columns: Columns = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    path: str = ""
    external: bool = False
    options: Mapping[str, str | bool] = field(default_factory=dict)


class StoredTables:
    """Reads the tables under a warehouse location from their stored definitions, without using the catalog."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._storage = Storage(spark)
        self.location = self._storage.absolute(location)

    def names(self) -> list[str]:
        return [
            name
            for name in self._storage.names(self.location)
            if name.isidentifier() and self.versions(name)
        ]

    def versions(self, table: str) -> list[int]:
        """Return the table's committed version numbers, oldest first. The last is the current version."""
        return self._log(table).numbers()

    def definition(
        self, table: str, version: int | None = None
    ) -> TableDefinition | None:
        record = self._log(table).read(version)
        return record and TableDefinition(**record)

    def folder(self, table: str) -> str:
        """Return the table's current data path, which may not exist yet."""
        return self._path(table, self.definition(table) or TableDefinition("parquet"))

    def read_version(self, table: str, version: int | None = None) -> DataFrame:
        """Read the given version of the table, defaulting to the current one."""
        table_def = self.definition(table, version)
        df = self.spark.read.load(
            self._path(table, table_def),
            table_def.format,
            to_ddl(table_def.columns),
            **table_def.options,
        )
        return df.select(*map(identifier, table_def.columns))

    def _log(self, table: str) -> VersionLog:
        return VersionLog(
            self._storage, f"{resolve_named_folder(self.location, table)}/_versions"
        )

    def _path(self, table: str, table_def: TableDefinition) -> str:
        return (
            table_def.path
            if table_def.external
            else resolve_named_folder(self.location, table) + table_def.path
        )


class Warehouse(StoredTables):
    """A catalog database that stores each table in a folder of the same name under one location.

    The version log in each table folder is the source of truth. If a session's catalog entry is missing or stale,
    as happens without a metastore, the table is re-registered on read.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        super().__init__(spark, location)
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {_literal(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, location: str | None = None) -> Warehouse:
        """Create a warehouse with a unique database name, by default in a new folder in the shared workspace."""
        return cls(
            spark,
            f"tripflow_{uuid.uuid4().hex}",
            location or new_folder_path(spark, "warehouse"),
        )

    def name(self, table: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{identifier(self.database)}.{identifier(table)}"

    def has(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(table))

    def has_files(self, table: str) -> bool:
        """Return whether the table's data folder is non-empty."""
        return bool(self._storage.names(self.folder(table)))

    def read(self, table: str) -> DataFrame:
        """Read the current version. Also supports Parquet files written to the table folder by other tools."""
        table_def = self.definition(table)
        if table_def is None and self.has(table):
            return self.spark.table(self.name(table))
        if table_def is None:
            return self.spark.read.parquet(self.folder(table))
        if not self.has(table) or self.spark.catalog.getTable(
            self.name(table)
        ).description != self._stamp(table):
            self._register(table, table_def)
        return self._table(table, table_def)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Write the DataFrame as a new table version and return it. Each file is sorted by ``order_by``.

        The new version becomes current only after the write completes, and earlier versions remain readable.
        ``finish`` is applied last, to derive columns that do not need to go through the shuffle and sort.
        """
        df = finish(partitions.rebalance_and_sort(df, partition_by, order_by))
        table_def = TableDefinition(
            "parquet", dict(df.dtypes), partition_by, f"/_versions/{uuid.uuid4().hex}"
        )
        df.write.parquet(self._path(table, table_def), partitionBy=list(partition_by))
        return self._define(table, table_def)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partition_values: Iterable[Sequence],
    ) -> None:
        """Overwrite the listed partitions of the current version, creating the table if needed."""
        partitions.replace_partitions(
            df,
            self._writable_folder(table, partition_by),
            partition_by,
            partition_values,
        )
        self._after_write(table, df, partition_by)

    def append(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Append the DataFrame as new files, creating the table if needed."""
        df.write.parquet(
            self._writable_folder(table, partition_by),
            mode="append",
            partitionBy=list(partition_by),
        )
        self._after_write(table, df, partition_by)

    def attach_parquet(self, table: str, path: str) -> DataFrame:
        """Register existing Parquet data as an external table, without copying it."""
        path = self._storage.entry(path).path
        columns = dict(self.spark.read.parquet(path).dtypes)
        partition_by = partitions.discover_partition_columns(self._storage, path)
        return self._define(
            table,
            TableDefinition("parquet", columns, partition_by, path, external=True),
        )

    def attach_csv(
        self, table: str, pattern: str, columns: Columns, **options: str
    ) -> DataFrame:
        """Register the CSV files matching a glob pattern as an external table, without copying them.

        Reads fail if a file's header does not match the names and order of ``columns``.
        """
        path = self._storage.absolute(pattern)
        return self._define(
            table,
            TableDefinition(
                "csv", columns, (), path, external=True, options=READ_OPTIONS | options
            ),
        )

    def record_view(self, name: str, **options: str | bool) -> None:
        """Record a view in the version log, with the options a later session needs to recreate it."""
        self._log(name).append(asdict(TableDefinition("view", options=options)))

    def refresh(self, table: str) -> None:
        """Invalidate the session's cached data and metadata for a table whose files have changed."""
        if self.has(table):
            self.spark.catalog.refreshTable(self.name(table))

    def drop(self, table: str) -> None:
        """Drop the catalog entry, keeping files and versions. Reject managed tables, whose files Spark would delete."""
        if not self.has(table):
            return
        if self.spark.catalog.getTable(self.name(table)).tableType == "MANAGED":
            raise ValueError(
                f"{table} is managed by the catalog, which would delete its files."
            )
        self.spark.sql(f"DROP TABLE {self.name(table)}")

    def _writable_folder(self, table: str, partition_by: Sequence[str]) -> str:
        table_def = self.definition(table)
        folder = self.folder(table)
        if (
            table_def.external
            if table_def
            else self.has(table) and not self._storage.exists(folder)
        ):
            raise ValueError(
                f"{table} lies outside {self.location}, where the warehouse writes nothing."
            )
        if compaction.list_pending_swaps(self._storage, folder):
            raise RuntimeError(
                f"A compaction of {table} stopped midway. Run it again first."
            )
        for name in self._storage.names(folder):
            if not name.startswith(f"{partition_by[0]}="):
                raise ValueError(
                    f"{table} is not split by {', '.join(partition_by)}: it holds {name}."
                )
        return folder

    def _after_write(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        if not self.versions(table):
            self._define(
                table, TableDefinition("parquet", dict(df.dtypes), partition_by)
            )
        elif self.has(table):
            self.spark.catalog.recoverPartitions(self.name(table))

    def _define(self, table: str, table_def: TableDefinition) -> DataFrame:
        self.drop(table)
        self._log(table).append(asdict(table_def))
        self._register(table, table_def)
        return self._table(table, table_def)

    def _stamp(self, table: str) -> str:
        return f"Version {self.versions(table)[-1]} in {self.location}"

    def _register(self, table: str, table_def: TableDefinition) -> None:
        options = {**table_def.options, "path": self._path(table, table_def)}
        options_sql = ", ".join(
            f"{_literal(key)} {_literal(value)}" for key, value in options.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(identifier, table_def.partition_by))})"
            if table_def.partition_by
            else ""
        )
        self.drop(table)
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({to_ddl(table_def.columns)}) USING {table_def.format} OPTIONS ({options_sql}) "
            f"{partition_clause} COMMENT {_literal(self._stamp(table))}"
        )
        if table_def.partition_by:
            self.spark.catalog.recoverPartitions(self.name(table))

    def _table(self, table: str, table_def: TableDefinition) -> DataFrame:
        return self.spark.table(self.name(table)).selectExpr(
            *map(identifier, table_def.columns)
        )
