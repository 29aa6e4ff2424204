"""Read and write well-formed CSV files, such as lookups and exports, with Spark's built-in CSV data source.

Raw trip files are not well-formed; use :mod:`tripflow.sources.trip_files` to read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.text import cast_text
from tripflow.schemas import ZONE_LOOKUP_SCHEMA, Columns, to_ddl
from tripflow.session import default_settings

# Assume one record per line so uncompressed files stay splittable. Pass multiLine="true" if fields span lines.
READ_OPTIONS = {"header": "true", "escape": '"', "enforceSchema": "false"}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_csv(
    spark: SparkSession, path: str, columns: Columns, **options: str
) -> DataFrame:
    """Read a CSV file with an explicit schema, failing on a header mismatch or a malformed record."""
    return (
        spark.read.schema(to_ddl(columns))
        .options(**READ_OPTIONS | {"mode": "FAILFAST"} | options)
        .csv(path)
    )


def explore_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = True,
    type_overrides: Columns | None = None,
    **options: str,
) -> DataFrame:
    """Read a CSV file of unknown schema with inferred types or as strings, then apply ``type_overrides``.

    Schema inference reads the file twice and can vary from month to month, so loads use explicit schemas.
    """
    with default_settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        df = spark.read.options(**READ_OPTIONS | options).csv(
            path, inferSchema=infer_types
        )
    return df.withColumns(
        {
            name: cast_text(F.col(name), sql_type)
            for name, sql_type in (type_overrides or {}).items()
        }
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup with a numeric key, preserving ``NA`` and ``""`` as strings rather than nulls."""
    # Spark reads "" as null unless nullValue is set to something else.
    return read_csv(spark, path, ZONE_LOOKUP_SCHEMA, nullValue="\0", multiLine="true")
