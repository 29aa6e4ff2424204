"""Convert CSV files with unknown schemas to Parquet, inferring column types from their values."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.text import (
    cast_text,
    infer_type_flag,
    resolve_column_type,
    without_carriage_return,
)
from tripflow.operators.frames import broadcast_if_small, create_small_df
from tripflow.schemas import TIMESTAMP_TYPE, Columns
from tripflow.session import map_concurrently
from tripflow.sources.storage import Storage
from tripflow.sources.trip_files import CsvFile, open_csv, read_text_lines
from tripflow.sources.trip_lines import with_fields

log = logging.getLogger(__name__)

STORED_TYPES = {"empty": "string", "timestamp": TIMESTAMP_TYPE}


@dataclass(frozen=True)
class StoredCsv:
    """Result of a CSV conversion. ``columns`` is in ``header`` order; empty or duplicate names get a position suffix."""

    folder: str
    header: list[str]
    columns: Columns
    rows: int
    lines_left_out: int


def _read_data_fields(
    spark: SparkSession, files: Mapping[str, Sequence[CsvFile]]
) -> DataFrame:
    """Return each line's ``source`` and ``fields``. ``fields`` is null for blank, malformed and header lines."""
    file_metadata = [
        (path, part.entry.uri, part.header_line, part.header())
        for path in files
        for part in files[path]
    ]
    schema = {
        "source": "string",
        "uri": "string",
        "header_line": "string",
        "header": "array<string>",
    }
    lines = read_text_lines(spark, [part for parts in files.values() for part in parts])
    lines = with_fields(
        lines.join(
            broadcast_if_small(create_small_df(spark, file_metadata, schema)), "uri"
        )
    )
    is_header = without_carriage_return(F.col("line_text")) == without_carriage_return(
        F.col("header_line")
    )
    return lines.select(
        "source",
        F.when(~F.col("is_blank") & ~is_header, F.col("fields")).alias("fields"),
    )


def _profile_fields(lines: DataFrame) -> dict[tuple[str, int | None], tuple[int, str]]:
    """Return the line count and inferred type per source and field index. Non-data lines have index None."""
    fields = lines.select("source", F.posexplode_outer("fields").alias("index", "text"))
    stats = fields.groupBy("source", "index").agg(
        F.count("*"), resolve_column_type(F.bit_or(infer_type_flag(F.col("text"))))
    )
    return {
        (source, index): (count, inferred_type)
        for source, index, count, inferred_type in stats.collect()
    }


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    names: list[str] = []
    for position, original_name in enumerate(header, 1):
        name = original_name
        while not name or name in names or (name != original_name and name in header):
            name = f"{name}_{position}"
        names.append(name)
    return names


def _value(index: int, sql_type: str) -> Column:
    return cast_text(F.expr(f"nullif(fields[{index}], '')"), sql_type)


def store_as_parquet(
    spark: SparkSession,
    output_dirs: Mapping[str, str],
    overrides: Columns | None = None,
    infer_types: bool = True,
) -> list[StoredCsv]:
    """Convert plain or gzip CSV files to Parquet. ``output_dirs`` maps each input path to a new directory.

    Column types (bigint, double, timestamp or string) are inferred in a single full scan of all files. If
    ``infer_types`` is False, columns default to string. ``overrides`` sets types by column name; a value that cannot
    be cast to its override type fails the job. Blank lines, malformed lines and repeated headers are skipped and counted.
    """
    if existing_dirs := list(filter(Storage(spark).exists, output_dirs.values())):
        raise FileExistsError(", ".join(existing_dirs))
    files = dict(
        zip(
            output_dirs,
            map_concurrently(spark, lambda path: open_csv(spark, path), output_dirs),
        )
    )
    profile = _profile_fields(_read_data_fields(spark, files))
    type_overrides = {
        name.lower(): sql_type for name, sql_type in (overrides or {}).items()
    }

    def convert_file(source: str) -> StoredCsv:
        parts = files[source]
        if len({tuple(part.header()) for part in parts}) != 1:
            raise ValueError(f"The parts of {source} do not have one header.")
        header, columns = parts[0].header(), {}
        for index, name in enumerate(_deduplicate_column_names(header)):
            inferred_type = (
                profile[source, index][1]
                if infer_types and (source, index) in profile
                else "string"
            )
            columns[name] = type_overrides.get(
                name, STORED_TYPES.get(inferred_type, inferred_type)
            )
        # Drop non-data lines with explode, because a filter would make Spark split each line twice.
        df = _read_data_fields(spark, {source: parts}).selectExpr(
            "explode(array_compact(array(fields))) AS fields"
        )
        typed_columns = [
            _value(index, sql_type).alias(name)
            for index, (name, sql_type) in enumerate(columns.items())
        ]
        df.select(typed_columns).write.parquet(
            output_dirs[source], mode="errorifexists"
        )

        row_count, non_data_count = (
            profile.get((source, index), (0,))[0] for index in (0, None)
        )
        result = StoredCsv(
            output_dirs[source],
            header,
            columns,
            row_count,
            max(non_data_count - len(parts), 0),
        )
        log.info("%s", result)
        return result

    return map_concurrently(spark, convert_file, output_dirs)
