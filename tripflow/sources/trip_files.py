"""Discover and read the monthly CSV files delivered to a landing zone.

Each month is delivered as ``<service>_tripdata_<yyyy>-<mm>.csv``, optionally gzipped (``.gz``). A delivery may
also be a folder with that name containing part files, each with its own header.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.text import split_header
from tripflow.operators.frames import broadcast_if_small, create_small_df
from tripflow.schemas import Columns, Service
from tripflow.session import map_concurrently
from tripflow.sources.storage import FileEntry, Storage, escape_glob
from tripflow.sources.trip_lines import has_status, parse_lines, with_layout

# Bounds on the target split size per task when parsing gzip files, in uncompressed bytes.
MIN_SPLIT_BYTES = 1024 * 1024
MAX_SPLIT_BYTES = 256 * 1024 * 1024

FILE_COLUMNS = {
    "uri": "string",
    "file_name": "string",
    "service": "string",
    "file_month": "date",
    "header_line": "string",
}


@dataclass(frozen=True)
class CsvFile:
    """An uncompressed or gzipped CSV file with a header."""

    entry: FileEntry
    header_line: str
    text_bytes: int

    def header(self) -> list[str]:
        """Return the header's column names in lowercase."""
        return split_header(self.header_line.removesuffix("\r").lower())

    def has_columns(self, names: Iterable[str]) -> bool:
        """Return whether the lowercased header has exactly these column names in this order."""
        pattern = ",".join(f'(?:{name}|"{name}")' for name in names) + "\r?"
        return re.fullmatch(pattern, self.header_line.lower()) is not None


@dataclass(frozen=True)
class TripFile(CsvFile):
    """A CSV file of one service's trips. ``name`` is the file name, or the parent folder's name for a part file."""

    name: str
    service: Service
    month: date | None


def find_unknown_columns(files: Iterable[TripFile]) -> list[str]:
    """Return the non-empty header names that are not in the service's schema."""
    return sorted(
        {
            name
            for file in files
            for name in file.header()
            if name and name not in file.service.columns
        }
    )


def missing_columns(files: Iterable[TripFile]) -> list[str]:
    """Return the columns in the service's schema that are missing from at least one file."""
    return sorted(
        {name for file in files for name in file.service.columns.keys() - file.header()}
    )


def month_start_dates(year: int, months: Iterable[int]) -> list[date]:
    """Return the first day of each given month in ``year``, sorted and deduplicated."""
    return [date(year, month, 1) for month in sorted(set(months))]


def _parse_file_month(name: str, service: Service) -> date | None:
    match = re.fullmatch(
        rf"(?:\w+=)?{service.table}_(\d{{4}})-(0[1-9]|1[0-2])(?:\.csv(?:\.gz)?)?", name
    )
    return date(int(match[1]), int(match[2]), 1) if match else None


def _list_part_files(storage: Storage, delivery: FileEntry) -> list[FileEntry]:
    return storage.list(delivery.path) if delivery.is_folder else [delivery]


def open_csv(spark: SparkSession, path: str) -> list[CsvFile]:
    """Read the header and estimate the uncompressed size of a CSV file, or of each part file in a folder."""
    storage = Storage(spark)
    part_files = _list_part_files(storage, storage.entry(path))
    return [
        CsvFile(part, storage.first_line(part.path), storage.text_size(part))
        for part in part_files
    ]


def _read_file_headers(
    spark: SparkSession, service: Service, deliveries: Iterable[FileEntry]
) -> list[TripFile]:
    storage = Storage(spark)

    def read_file_metadata(named_part: tuple[str, FileEntry]) -> TripFile:
        name, part = named_part
        month = _parse_file_month(name, service)
        return TripFile(
            part,
            storage.first_line(part.path),
            storage.text_size(part),
            name,
            service,
            month,
        )

    named_parts = [
        (delivery.name, part)
        for delivery in deliveries
        for part in _list_part_files(storage, delivery)
    ]
    return map_concurrently(spark, read_file_metadata, named_parts, threads=16)


def open_files(
    spark: SparkSession, service: Service, paths: Iterable[str]
) -> list[TripFile]:
    """Read metadata for the given files or folders of part files, without enforcing the naming convention."""
    return _read_file_headers(spark, service, map(Storage(spark).entry, paths))


@dataclass(frozen=True)
class Landing:
    """The folder where monthly files are delivered."""

    spark: SparkSession
    folder: str

    def deliveries(self, service: Service) -> dict[date, FileEntry]:
        """Return the files or folders delivered for the service, keyed by month."""
        entries_by_month: dict[date, FileEntry] = {}
        for entry in Storage(self.spark).list(self.folder):
            month = _parse_file_month(entry.name, service)
            if month and entries_by_month.setdefault(month, entry) != entry:
                raise ValueError(
                    f"{entries_by_month[month].name} and {entry.name} are deliveries of the same month."
                )
        return entries_by_month

    def months(self, service: Service) -> list[date]:
        return sorted(self.deliveries(service))

    def files(self, service: Service, months: Iterable[date]) -> list[TripFile]:
        """Return the files for the given months, raising ``FileNotFoundError`` if any month is missing."""
        entries_by_month = self.deliveries(service)
        requested_months = sorted(set(months))
        if missing_months := [
            f"{month:%Y-%m}"
            for month in requested_months
            if month not in entries_by_month
        ]:
            raise FileNotFoundError(
                f"{self.folder} has no {service.name} file for {', '.join(missing_months)}."
            )
        return _read_file_headers(
            self.spark, service, (entries_by_month[month] for month in requested_months)
        )


def _split_large_gzip_files(df: DataFrame, files: Sequence[CsvFile]) -> DataFrame:
    """Repartition lines across multiple tasks per file if any gzip file is too large for a single task.

    Spark splits uncompressed files automatically, but gzip is not splittable. Decompression is cheap compared
    to parsing, so a shuffle between the two pays off for large files. Each task still gets lines from only one file.
    """
    spark = df.sparkSession
    bytes_per_core = (
        sum(file.text_bytes for file in files) / spark.sparkContext.defaultParallelism
    )
    split_bytes = min(max(bytes_per_core, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
    if not any(
        file.entry.name.endswith(".gz") and file.text_bytes > 2 * split_bytes
        for file in files
    ):
        return df

    task_counts = [max(1, math.ceil(file.text_bytes / split_bytes)) for file in files]
    task_ranges = zip(
        (file.entry.uri for file in files),
        accumulate(task_counts, initial=0),
        task_counts,
    )
    task_ranges = create_small_df(
        spark, task_ranges, {"uri": "string", "first_task": "int", "tasks": "int"}
    )
    numbered_df = df.withColumn("number", F.monotonically_increasing_id()).join(
        broadcast_if_small(task_ranges), "uri"
    )
    partition_id = (F.col("first_task") + F.col("number") % F.col("tasks")).cast("int")
    return numbered_df.repartitionById(sum(task_counts), partition_id).select(
        *df.columns
    )


def read_text_lines(spark: SparkSession, files: Sequence[CsvFile]) -> DataFrame:
    """Read every line, including headers, as ``line_text`` along with its source file's ``uri``."""
    df = spark.read.text([escape_glob(file.entry.path) for file in files], lineSep="\n")
    return _split_large_gzip_files(
        df.selectExpr(
            "make_valid_utf8(value) AS line_text", "_metadata.file_path AS uri"
        ),
        files,
    )


def read_lines(
    spark: SparkSession, files: Sequence[TripFile], columns: Columns
) -> DataFrame:
    """Parse the files' lines into the given columns, adding ``file_name`` and ``file_month``.

    See :func:`tripflow.sources.trip_lines.parse_lines` for the parse status columns. A scan cannot distinguish a
    file's header from a later duplicate of it, so both are marked bad, with the file's URI in ``header_of``.
    :func:`drop_first_headers` removes the original header after filtering down to the small set of bad lines.
    """
    file_metadata = [
        (file.entry.uri, file.name, file.service.name, file.month, file.header_line)
        for file in files
    ]
    layouts_df = with_layout(
        create_small_df(spark, file_metadata, FILE_COLUMNS), columns
    )
    parsed_df = parse_lines(
        read_text_lines(spark, files).join(broadcast_if_small(layouts_df), "uri"),
        columns,
    )
    is_header = (F.col("line_text") == F.col("header_line")) & ~has_status("blank")
    status = F.when(is_header, "bad").otherwise(F.col("status"))
    return parsed_df.withColumns(
        {"header_of": F.when(is_header, F.col("uri")), "status": status}
    )


def drop_first_headers(bad_df: DataFrame) -> DataFrame:
    """Remove one occurrence of each file's header from the bad lines and drop the ``header_of`` column."""
    header_df = bad_df.filter(F.col("header_of").isNotNull())
    return (
        bad_df.filter(F.col("header_of").isNull())
        .union(header_df.exceptAll(header_df.distinct()))
        .drop("header_of")
    )


def read_trips(
    spark: SparkSession, files: Sequence[TripFile], service: Service
) -> DataFrame:
    """Read valid lines as typed rows with the service's columns and ``file_month``."""
    parsed_df = read_lines(spark, files, service.columns)
    return parsed_df.filter(has_status("good")).select(*service.columns, "file_month")
