"""Strict parsing of CSV lines and of field values in lines and messages.

Spark's CSV parser and casts are too permissive for a load that must account for every line: they repair
malformed quotes, trim whitespace, round ``1.999`` to 2.00 and accept a date as a timestamp.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.schemas import AMOUNT_TYPE, MODEL_AMOUNT_TYPE, TIMESTAMP_TYPE

INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0)?\z"
AMOUNT_PATTERN = r"\A-?(?:[0-9]*+\.[0-9]{1,2}|[0-9]++)\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

WHOLE_NUMBER = 1
OTHER_NUMBER = 2
MOMENT = 4
TEXT = 8

# Matches a quoted (group 1) or unquoted (group 2) field. Possessive quantifiers prevent the regex engine
# from recursing, so long lines cannot overflow the stack.
_CSV_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'


def parse_value(text: Column, sql_type: str) -> Column:
    """Parse a string as ``sql_type``, returning null if it is malformed or out of range."""
    if sql_type == "string":
        return text
    if sql_type in ("int", "bigint"):
        return F.when(
            text.rlike(INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(sql_type),
        )
    pattern = {AMOUNT_TYPE: AMOUNT_PATTERN, TIMESTAMP_TYPE: TIMESTAMP_PATTERN}[sql_type]
    return F.when(text.rlike(pattern), text.try_cast(sql_type))


def cast_text(text: Column, sql_type: str) -> Column:
    """Cast a string to ``sql_type``. Integers are cast via decimal because a direct cast rejects ``1.0``."""
    return text.cast(
        MODEL_AMOUNT_TYPE if sql_type in ("int", "bigint") else sql_type
    ).cast(sql_type)


def infer_type_flag(text: Column) -> Column:
    """Return a field's inferred type as a bit flag that can be aggregated over a column with bitwise OR."""
    is_integer = parse_value(text, "bigint").isNotNull()
    return (
        F.when(text == "", 0)
        .when(
            is_integer, F.when(text.contains("."), OTHER_NUMBER).otherwise(WHOLE_NUMBER)
        )
        .when(parse_value(text, AMOUNT_TYPE).isNotNull(), OTHER_NUMBER)
        .when(parse_value(text, TIMESTAMP_TYPE).isNotNull(), MOMENT)
        .otherwise(TEXT)
    )


def resolve_column_type(type_flags: Column) -> Column:
    """Resolve a column's combined flags to the narrowest type: empty, bigint, double, timestamp or string."""
    return (
        F.when(type_flags == 0, "empty")
        .when(type_flags == WHOLE_NUMBER, "bigint")
        .when(type_flags <= (WHOLE_NUMBER | OTHER_NUMBER), "double")
        .when(type_flags == MOMENT, "timestamp")
        .otherwise("string")
    )


def without_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_csv(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed."""
    # Lines never contain a line feed, so it is safe to use as a temporary field delimiter.
    delimited = F.regexp_replace(
        F.concat(F.lit(","), line), f",{_CSV_FIELD_PATTERN}", "\n$1$2"
    )
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    has_valid_quoting = line.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, F.split(unquoted, "\n")
    )


def split_header(line: str) -> list[str]:
    """Split a Python string like :func:`split_csv`. If its quoting is malformed, split on every comma."""
    if not re.fullmatch(f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*", line):
        return line.split(",")
    return [
        quoted.replace('""', '"') + unquoted
        for quoted, unquoted in re.findall(f",{_CSV_FIELD_PATTERN}", f",{line}")
    ]


def lower_case(text: Column) -> Column:
    """Lowercase a string, using a fast path for ASCII.

    The first ``lower`` call in a process spends over a second loading case tables that ASCII does not need.
    """
    ascii_lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), ascii_lower).otherwise(
        F.lower(text)
    )
