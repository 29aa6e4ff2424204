"""Audit source CSV files using an archive of their headers and lines.

``files`` follows :data:`tripflow.schemas.TRIP_FILES_SCHEMA` and ``lines`` follows
:data:`tripflow.schemas.TRIP_FILE_LINES_SCHEMA`. Each audit covers all services in a single scan of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.text import (
    infer_type_flag,
    resolve_column_type,
    without_carriage_return,
)
from tripflow.functions.times import trunc_to_month
from tripflow.operators.frames import broadcast_if_small, repartition_to_cores
from tripflow.schemas import SERVICES
from tripflow.sources.trip_lines import (
    has_status,
    parse_lines,
    with_fields,
    with_header,
    with_layout,
)

# String columns always parse, so only non-string columns can cause a line to be rejected.
TYPED_COLUMNS = {
    name: sql_type
    for service in SERVICES.values()
    for name, sql_type in service.columns.items()
    if sql_type != "string"
}


def _filter_known_services(files: DataFrame) -> DataFrame:
    return files.filter(F.col("service").isin(*SERVICES))


def _parsed(files: DataFrame, lines: DataFrame) -> DataFrame:
    layouts = with_layout(_filter_known_services(files), TYPED_COLUMNS)
    return parse_lines(
        lines.join(broadcast_if_small(layouts), "file_id"), TYPED_COLUMNS
    )


def audit_file_loads(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's valid, rejected, blank and duplicate lines, and its trips outside the file month."""
    distinct_lines = lines.groupBy("file_id", "line_text").agg(
        F.count("*").alias("copies")
    )
    copies = F.col("copies")
    is_valid = has_status("good")
    pickup = F.coalesce(*dict.fromkeys(service.pickup for service in SERVICES.values()))
    metrics = {
        "line_count": copies,
        "good_lines": F.when(is_valid, copies),
        "bad_lines": F.when(has_status("bad"), copies),
        "blank_lines": F.when(has_status("blank"), copies),
        "repeated_lines": F.when(is_valid, copies - 1),
        "rows_outside_month": F.when(
            is_valid & (trunc_to_month(pickup) != F.col("file_month")), copies
        ),
    }
    totals = (
        _parsed(files, distinct_lines)
        .groupBy("file_id")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    )
    audited_files = _filter_known_services(files).select(
        "file_id", "service", "file_month"
    )
    return audited_files.join(totals, "file_id", "left").fillna(0, list(metrics))


def find_rejected_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the raw text of each rejected line, with its file name and rejection reason."""
    rejected_lines = _parsed(files, repartition_to_cores(lines)).filter(
        has_status("bad")
    )
    return rejected_lines.select(
        "line_id", "file_name", "reason", "column_name", "line_text"
    )


def detect_schema_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, and flag columns whose type differs across months.

    Malformed lines, blank lines and repeated headers are ignored.
    """
    files = with_header(files)
    split_lines = with_fields(
        repartition_to_cores(lines).join(broadcast_if_small(files), "file_id")
    )
    is_header = without_carriage_return(F.col("line_text")) == without_carriage_return(
        F.col("header_line")
    )
    data_fields = F.when(~F.col("is_blank") & ~is_header, F.col("fields"))
    field_stats = (
        split_lines.select("file_id", F.posexplode(data_fields).alias("index", "text"))
        .groupBy("file_id", "index")
        .agg(
            F.count_if(F.col("text") == "").alias("null_count"),
            F.bit_or(infer_type_flag(F.col("text"))).alias("looks"),
        )
    )

    columns = files.select(
        "file_id", "service", F.posexplode_outer("header").alias("index", "column_name")
    )
    columns = columns.join(field_stats, ["file_id", "index"], "left").fillna(
        0, ["null_count", "looks"]
    )
    columns = columns.withColumn("inferred_type", resolve_column_type(F.col("looks")))
    column_window = Window.partitionBy("service", "column_name")
    distinct_types = F.collect_set(F.nullif("inferred_type", F.lit("empty"))).over(
        column_window
    )
    return columns.select(
        "file_id",
        (F.col("index") + 1).alias("position"),
        "column_name",
        "null_count",
        "inferred_type",
        (F.size(distinct_types) > 1).alias("drifts"),
    )
