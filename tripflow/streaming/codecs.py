"""Encoders and decoders for the two ride message formats. All support batch and streaming DataFrames.

A *delimited ride* contains the fields of :data:`tripflow.schemas.DELIMITED_RIDE_SCHEMA` separated by a comma
and a space. A *JSON ride* is an object with the fields of :data:`tripflow.schemas.JSON_RIDE_SCHEMA`, where
timestamps are single-element string arrays and amounts are strings. Decoders return nulls for unparseable
values, so a malformed message cannot fail a streaming query.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.text import parse_value
from tripflow.operators.frames import with_column_no_pushdown
from tripflow.schemas import (
    AMOUNT_TYPE,
    DELIMITED_RIDE_SCHEMA,
    JSON_RIDE_SCHEMA,
    TIMESTAMP_TYPE,
    YELLOW,
    Columns,
    Service,
    to_ddl,
)

SEPARATOR = ", "

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Parse numeric fields as strings. Parse string and timestamp fields as variants to preserve their JSON type.
JSON_PARSE_TYPES = {
    name: "variant" if sql_type in ("string", TIMESTAMP_TYPE) else "string"
    for name, sql_type in JSON_RIDE_SCHEMA.items()
}

# UNQUOTED_NUMBER_PATTERN captures a numeric field's key and colon, then its unquoted value. It is only needed
# when an unquoted number has a fraction or an exponent, which UNQUOTED_DECIMAL_PATTERN checks cheaply.
UNQUOTED_DECIMAL_PATTERN = r":\s*+-?[0-9]++[.eE]"
_NUMERIC_NAMES = "|".join(
    name for name, parse_type in JSON_PARSE_TYPES.items() if parse_type == "string"
)
UNQUOTED_NUMBER_PATTERN = rf'("(?:{_NUMERIC_NAMES})"\s*+:\s*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)'


def _message_columns(key: Column, value: Column) -> list[Column]:
    return [
        key.cast("string").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    ]


def encode_delimited(
    df: DataFrame,
    columns: Iterable[str],
    key: str | None = None,
    passthrough_columns: Iterable[str] = (),
) -> DataFrame:
    """Encode each row as a message, keeping ``passthrough_columns``. Nulls become empty fields to preserve positions."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    return df.select(
        *_message_columns(
            F.col(key) if key else F.lit(None), F.concat_ws(SEPARATOR, *fields)
        ),
        *passthrough_columns,
    )


def decode_delimited(
    messages: DataFrame, columns: Columns = DELIMITED_RIDE_SCHEMA
) -> DataFrame:
    """Add ``columns``, parsed by position from ``msg_value``. Extra fields are ignored."""
    with_fields = with_column_no_pushdown(
        messages, "_fields", F.split(F.col("msg_value").cast("string"), SEPARATOR)
    )
    parsed_columns = {
        name: parse_value(F.get("_fields", position), sql_type)
        for position, (name, sql_type) in enumerate(columns.items())
    }
    return with_fields.withColumns(parsed_columns).drop("_fields")


def with_float_amounts(rides: DataFrame) -> DataFrame:
    """Cast the decimal amounts of delimited rides to float, to match the schema that consumers declare."""
    return rides.withColumns(
        {
            name: F.col(name).cast("float")
            for name, sql_type in DELIMITED_RIDE_SCHEMA.items()
            if sql_type == AMOUNT_TYPE
        }
    )


def trips_as_rides(trips: DataFrame, service: Service) -> DataFrame:
    """Conform a service's trips to the JSON ride schema, filling missing columns with nulls."""
    time_column_map = {YELLOW.pickup: service.pickup, YELLOW.dropoff: service.dropoff}
    source_columns = [time_column_map.get(name, name) for name in YELLOW.columns]
    return trips.selectExpr(
        *(
            f"CAST({source if source in service.columns else 'NULL'} AS {sql_type}) AS {name}"
            for source, (name, sql_type) in zip(
                source_columns, JSON_RIDE_SCHEMA.items()
            )
        )
    )


def encode_json(rides: DataFrame) -> DataFrame:
    """Encode each ride as a JSON message keyed by pickup location, including null fields."""
    expr_templates = {
        TIMESTAMP_TYPE: "IF({0} IS NULL, NULL, array(CAST({0} AS STRING)))",
        AMOUNT_TYPE: "CAST({0} AS STRING)",
    }
    fields = [
        F.expr(expr_templates.get(sql_type, "{0}").format(name)).alias(name)
        for name, sql_type in JSON_RIDE_SCHEMA.items()
    ]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return rides.select(*_message_columns(F.col("pu_location_id"), value))


def _hash_sentinel() -> Column:
    """Return the hash of ``msg_value`` as a sentinel, since in practice a payload cannot contain its own hash."""
    return F.xxhash64("msg_value").cast("string")


def _parsed(fields: Columns) -> Column:
    """Parse ``msg_value`` as the first element of a two-element ``objects`` array, setting ``error`` on failure.

    Spark's parser ignores trailing content after the first JSON value. To detect it, a sentinel object is
    appended, which is parsed as the second element only if the message is exactly one JSON value.
    """
    text = F.col("msg_value").cast("string")
    # Quote decimals to preserve their precision; the parser would otherwise read them as doubles.
    quoted = F.when(
        text.rlike(UNQUOTED_DECIMAL_PATTERN),
        F.regexp_replace(text, UNQUOTED_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(text)
    wrapped = F.concat(
        F.lit('{"objects":['),
        quoted,
        F.lit(',{"seal":"'),
        _hash_sentinel(),
        F.lit('"}]}'),
    )
    schema = (
        f"objects array<struct<{to_ddl({**fields, 'seal': 'string'})}>>, error string"
    )
    return F.when(
        F.is_valid_utf8(text), F.from_json(wrapped, schema, STRICT_JSON_OPTIONS)
    )


def _parse_json_field(raw_value: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return F.when(
            F.schema_of_variant(raw_value) == "STRING", raw_value.cast("string")
        )
    text = (
        F.try_variant_get(raw_value, "$[0]", "string")
        if sql_type == TIMESTAMP_TYPE
        else raw_value
    )
    return parse_value(text, sql_type)


def decode_json(messages: DataFrame) -> DataFrame:
    """Add ``is_ride`` and the JSON ride columns, which are null if ``msg_value`` is not a JSON object."""
    parsed = with_column_no_pushdown(messages, "_parsed", _parsed(JSON_PARSE_TYPES))
    sentinel_matches = F.get("_parsed.objects", 1)["seal"] == _hash_sentinel()
    # The parser continues after a field-level error. Reparse without the fields to distinguish
    # malformed JSON from a valid value that cannot be represented as a variant.
    is_well_formed = F.col("_parsed.error").isNull() | _parsed({})["error"].isNull()
    parsed = parsed.withColumn(
        "_ride", F.when(sentinel_matches & is_well_formed, F.get("_parsed.objects", 0))
    )
    parsed_columns = {
        name: _parse_json_field(F.col("_ride")[name], sql_type)
        for name, sql_type in JSON_RIDE_SCHEMA.items()
    }
    return parsed.withColumns(
        {"is_ride": F.col("_ride").isNotNull(), **parsed_columns}
    ).drop("_parsed", "_ride")
