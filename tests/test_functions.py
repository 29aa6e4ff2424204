from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.samples import at
from tripflow.functions import text, times, trips
from tripflow.operators.frames import create_small_df
from tripflow.schemas import AMOUNT_TYPE, TIMESTAMP_TYPE


def evaluate(spark, column_fn, values, sql_type="string"):
    df = create_small_df(spark, [(value,) for value in values], {"value": sql_type})
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("sql_type", "readable", "unreadable"),
    [
        (
            "int",
            {"7": 7, "-007": -7, "2.0": 2},
            ["", " 1", "+1", "1.", "1.00", "1.5", "1e1", "٣", "1\n", "2147483648"],
        ),
        (
            "bigint",
            {"9223372036854775807.0": 2**63 - 1},
            ["9223372036854775808", "-", ".0", None],
        ),
        (
            AMOUNT_TYPE,
            {
                "12": Decimal(12),
                ".50": Decimal("0.5"),
                "-.5": Decimal("-0.5"),
                "0" * 50 + "1": Decimal(1),
            },
            ["1.", ".", "1.005", "1,5", "$8.50", "NaN", "10000000000"],
        ),
        (
            TIMESTAMP_TYPE,
            {
                "2019-03-10 02:30:00": at("2019-03-10 02:30:00"),
                "0001-01-01 00:00:00": at("0001-01-01"),
            },
            [
                "2019-02-29 00:00:00",
                "2019-01-01 24:00:00",
                "2019-01-01 00:00:60",
                "2019-01-01",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, sql_type, readable, unreadable):
    actual = evaluate(
        spark, lambda col: text.parse_value(col, sql_type), [*readable, *unreadable]
    )
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_split_csv_follows_quoting_rules(spark):
    expected = {
        "": [""],
        "a,,b,": ["a", "", "b", ""],
        '"a,b"," c ",""': ["a,b", " c ", ""],
        '"""","say ""hi""",$1\\': ['"', 'say "hi"', "$1\\"],
        '"open,b': None,
        'a"b,c': None,
        '"a"b,c': None,
        ' "a",b': None,
    }
    assert evaluate(spark, text.split_csv, expected) == list(expected.values())


def test_split_csv_does_not_truncate_long_quoted_lines(spark):
    many_fields = ",".join(['"x"'] * 200_000)
    many_quotes = '"' + 'a""' * 200_000 + '"'
    assert evaluate(spark, text.split_csv, [many_fields, many_quotes]) == [
        ["x"] * 200_000,
        ['a"' * 200_000],
    ]


def test_only_one_trailing_carriage_return_is_removed(spark):
    assert evaluate(spark, text.without_carriage_return, ["a\r\r", "a\rb", "\r"]) == [
        "a\r",
        "a\rb",
        "",
    ]


def test_wall_clock_arithmetic_ignores_dst(spark):
    in_dst_gap = [at("2019-03-10 02:30:00")]
    one_hour_earlier = times.timestamp_ntz_lit(at("2019-03-10 01:30:00"))
    assert evaluate(
        spark,
        lambda col: times.seconds_between(one_hour_earlier, col),
        in_dst_gap,
        TIMESTAMP_TYPE,
    ) == [3600]
    assert evaluate(spark, times.hour_start, in_dst_gap, TIMESTAMP_TYPE) == [
        at("2019-03-10 02:00:00")
    ]
    seconds = evaluate(spark, times.epoch_seconds, in_dst_gap, TIMESTAMP_TYPE)
    assert (
        evaluate(
            spark,
            lambda col: times.to_timestamp_ntz_utc(F.timestamp_seconds(col)),
            seconds,
            "bigint",
        )
        == in_dst_gap
    )


def test_is_in_months_covers_full_months_and_excludes_gaps(spark):
    months = [date(2019, 12, 1), date(2020, 1, 1), date(2020, 3, 1), date(9999, 12, 1)]
    in_range = [
        "2019-12-01 00:00:00",
        "2020-01-31 23:59:59.5",
        "2020-03-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    timestamps = [*map(at, in_range), at("2019-11-30 23:59:59"), at("2020-02-01"), None]
    actual = evaluate(
        spark,
        lambda col: times.is_in_months(col, [*months, None]),
        timestamps,
        TIMESTAMP_TYPE,
    )
    assert actual == [True, True, True, True, False, False, True]
    assert not any(
        evaluate(
            spark, lambda col: times.is_in_months(col, []), timestamps, TIMESTAMP_TYPE
        )
    )


def test_payment_label_matches_sql_function(spark):
    trips.register_payment_label(spark)
    codes = [0, 1, 2, 3, 4, 5, 6, 7, None]
    labels = [
        None,
        "Credit card",
        "Cash",
        "No charge",
        "Dispute",
        "Unknown",
        "Voided trip",
        None,
        None,
    ]
    assert (
        evaluate(spark, lambda _: trips.payment_label("value"), codes, "int") == labels
    )
    assert (
        evaluate(
            spark, lambda _: F.expr("payment_type_description(value)"), codes, "int"
        )
        == labels
    )


def test_normalise_base_number_changes_only_spaces_and_ascii_letters(spark):
    normalised = evaluate(
        spark,
        lambda _: trips.normalise_base_number("value"),
        ["  b0é1 ", "\tß", "   ", None],
    )
    assert normalised == ["B0é1", "\tß", None, None]
