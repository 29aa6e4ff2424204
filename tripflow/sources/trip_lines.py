"""Parse trip file lines into typed rows, using the header of each line's source file.

A line is *blank* if it is empty or all spaces. It is *good* if it is properly quoted, has as many
fields as its header and every non-empty field parses as its column's type. Any other line is
*bad*. Headers are joined to the lines as data, so files with different layouts share one scan and one
compiled plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.text import (
    lower_case,
    parse_value,
    split_csv,
    without_carriage_return,
)
from tripflow.operators.frames import with_column_no_pushdown
from tripflow.schemas import SERVICES, Columns


def with_header(files_df: DataFrame) -> DataFrame:
    """Parse ``header_line`` into a lowercase ``header`` array, splitting on every comma if quoting is malformed."""
    files_df = files_df.withColumn(
        "header", lower_case(without_carriage_return(F.col("header_line")))
    )
    return files_df.withColumn(
        "header", F.coalesce(split_csv(F.col("header")), F.split("header", ","))
    )


def with_layout(files_df: DataFrame, columns: Columns) -> DataFrame:
    """Add each column's position in the file header. Requires the ``service`` and ``header_line`` columns.

    ``header`` holds the header's column names. ``positions`` is 1-based, with 0 for a column that is missing
    from the header or is not defined with that type in the service's schema.
    """

    def build_position_expr(name: str, sql_type: str) -> str:
        service_names = ", ".join(
            f"'{svc.name}'"
            for svc in SERVICES.values()
            if svc.columns.get(name) == sql_type
        )
        return f"IF(service IN ({service_names}), CAST(array_position(header, '{name}') AS INT), 0)"

    position_exprs = ", ".join(
        build_position_expr(name, sql_type) for name, sql_type in columns.items()
    )
    return with_header(files_df).withColumn(
        "positions", F.expr(f"array({position_exprs})")
    )


def with_fields(df: DataFrame) -> DataFrame:
    """Add ``is_blank`` and ``fields``, which is null on malformed quoting or a field count mismatch with ``header``."""
    df = df.withColumn("_line", without_carriage_return(F.col("line_text")))
    df = df.withColumns(
        {"is_blank": F.ltrim("_line") == "", "fields": split_csv(F.col("_line"))}
    )
    field_count_matches = F.array_size("fields") == F.array_size("header")
    return df.withColumn("fields", F.when(field_count_matches, F.col("fields"))).drop(
        "_line"
    )


def field_text(index: int) -> Column:
    """Return the raw text of the parsed column at ``index``, or null if it is empty or missing."""
    return F.expr(f"get(texts, {index})")


def field_named(name: str) -> Column:
    """Return the raw text of the first field with this header name, or null if it is empty or missing."""
    return F.nullif(
        F.get("fields", F.array_position("header", name).cast("int") - 1), F.lit("")
    )


def parse_lines(df: DataFrame, columns: Columns) -> DataFrame:
    """Parse lines into typed columns. The lines must already be joined with their file layouts.

    Also adds ``status`` (good, bad or blank) and, for bad lines, the ``reason`` (layout or value) and
    the ``column_name`` of the leftmost field that failed to parse.
    """
    # Reorder fields and find parse errors with higher-order array functions instead of per-column expressions.
    # This keeps the generated code under the JVM's JIT compilation limit of 8,000 bytes per method.
    ordered_fields = F.expr(
        "transform(positions, position -> nullif(get(fields, position - 1), ''))"
    )
    df = with_fields(df).withColumn("texts", ordered_fields)
    df = df.withColumns({name: field_text(index) for index, name in enumerate(columns)})
    df = df.withColumns(
        {name: parse_value(F.col(name), sql_type) for name, sql_type in columns.items()}
    )

    null_checks = ", ".join(f"{name} IS NULL" for name in columns)
    error_position = "IF(is_null AND get(fields, position - 1) <> '', position, NULL)"
    error_positions = f"zip_with(positions, array({null_checks}), (position, is_null) -> {error_position})"
    df = df.withColumn(
        "column_name", F.expr(f"get(header, array_min({error_positions}) - 1)")
    )
    df = df.withColumn(
        "reason",
        F.when(F.col("fields").isNull(), "layout").when(
            F.col("column_name").isNotNull(), "value"
        ),
    )
    status = (
        F.when(F.col("is_blank"), "blank")
        .when(F.col("reason").isNull(), "good")
        .otherwise("bad")
    )
    return with_column_no_pushdown(df, "status", status)


def has_status(status: str) -> Column:
    """Return a predicate matching parsed lines with the given status (good, bad or blank)."""
    return F.col("status") == status
