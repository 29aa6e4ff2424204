"""Tests for data quality audits, using inputs small enough to verify manually."""

from datetime import date

from tests.compare import assert_same_rows
from tests.samples import (
    JANUARY,
    UNKNOWN_LOCATION_ID,
    make_table_df,
    make_message,
    make_trip,
)
from tripflow.quality import file_audits, message_audits, trip_audits
from tripflow.schemas import GREEN
from tripflow.sources.dataset import to_common_schema
from tripflow.streaming.codecs import decode_delimited

FEBRUARY = date(2019, 2, 1)


def green(spark, rows):
    return to_common_schema(make_table_df(spark, GREEN, rows), GREEN)


def test_each_charge_is_reversed_at_most_once(spark):
    totals = ["10", "-10", "-10", "-7", "5", "0", None]
    rows = [make_trip(GREEN, total_amount=total, vendorid=None) for total in totals]
    assert_same_rows(
        trip_audits.summarise_refunds(green(spark, rows)),
        [("green", JANUARY, 3, 2, 27, 17)],
    )


def test_volume_alerts_are_limited_to_delivered_months(spark):
    daily_counts = dict.fromkeys(range(1, 32), 40) | {
        3: 0,
        22: 12,
        23: 90,
        24: 21,
        29: 0,
    }
    rows = [
        make_trip(GREEN, f"2019-01-{day:02}")
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    out_of_range_rows = [
        make_trip(GREEN, pickup) for pickup in ("2008-01-01", "2019-02-03", None)
    ]
    assert_same_rows(
        trip_audits.detect_volume_anomalies(
            green(spark, rows + out_of_range_rows)
        ).drop("service"),
        [
            (date(2019, 1, 3), 0, None, "missing"),
            (date(2019, 1, 22), 12, 40.0, "low"),
            (date(2019, 1, 23), 90, 40.0, "high"),
            (date(2019, 1, 29), 0, 40.0, "missing"),
        ],
    )


def test_low_volume_service_alerts_on_missing_day_but_not_on_noise(spark):
    rows = [
        make_trip(GREEN, f"2019-01-{day:02}")
        for day in (*range(1, 20), *range(21, 32), 25, 25)
    ]
    assert_same_rows(
        trip_audits.detect_volume_anomalies(green(spark, rows)),
        [("green", date(2019, 1, 20), 0, 1.0, "missing")],
    )


def test_delivery_audit_counts_offset_gaps_duplicates_and_key_errors(spark):
    payload, last_offset = ", , , , , , 7", 3_000_000
    keys_by_offset = {100: b"7", 200: b"8", 500: None, 600: b"seven"}
    messages = [
        make_message(offset, payload) | {"msg_key": key}
        for offset, key in keys_by_offset.items()
    ]
    messages += [
        make_message(700, None),
        make_message(800, ""),
        make_message(last_offset, None),
    ]
    audit_df = message_audits.audit_message_delivery(
        make_table_df(spark, "ride_messages", messages),
        decode_delimited,
        "pulocationid",
    )
    assert_same_rows(
        audit_df, [("rides_green", 7, 3, 3, 1, 2, 100, last_offset // 100 - 7)]
    )


def test_reconciliation_counts_each_raw_row_exactly_once(spark, zones):
    routes = [
        (1, 2),
        (1, 2),
        (None, UNKNOWN_LOCATION_ID),
        (5, UNKNOWN_LOCATION_ID),
        (1, 5),
        (6, 1),
    ]
    rows = [
        make_trip(GREEN, vendorid=vendor, pulocationid=pu, dolocationid=do)
        for vendor, (pu, do) in enumerate(routes)
    ]
    rows += [
        make_trip(GREEN, vendorid=None),
        make_trip(GREEN, vendorid=0, minutes=20, file_month=FEBRUARY),
    ]
    assert_same_rows(
        trip_audits.reconcile_row_counts(
            {GREEN: make_table_df(spark, GREEN, rows)}, zones
        ),
        [
            ("Green", JANUARY, 7, 1, 0, 1, 1, 2, 2),
            ("Green", FEBRUARY, 1, 0, 1, 0, 0, 0, 0),
        ],
    )


def test_filing_delays_are_measured_in_calendar_months(spark):
    pickups = ["2019-02-01", "2019-01-01", "2019-01-31 23:59", "2018-12-31 23:59", None]
    delays_df = trip_audits.profile_filing_delays(
        green(spark, [make_trip(GREEN, pickup) for pickup in pickups])
    )
    assert_same_rows(
        delays_df, [("green", -1, 1, 0.25), ("green", 0, 2, 0.75), ("green", 1, 1, 1.0)]
    )


def test_dropped_column_appears_as_null_rate_spike(spark):
    rows = [make_trip(GREEN, extra=extra) for extra in (None, "1", "1", "1")]
    rows.append(make_trip(GREEN, extra=None, file_month=FEBRUARY))
    profile_df = trip_audits.profile_nulls(
        make_table_df(spark, GREEN, rows), GREEN
    ).filter("null_count > 0")
    assert_same_rows(
        profile_df,
        [
            ("green", JANUARY, "extra", 1, 0.25, None),
            ("green", FEBRUARY, "extra", 1, 1.0, 0.75),
        ],
    )


def test_schema_drift_flags_type_changes_but_not_empty_columns(spark):
    contents = {1: ["A,b,c", "1,x,", "A,b,c", "broken"], 2: ["c,a", "5,1.0", "6,"]}
    files = [
        {"file_id": file_id, "service": "green", "header_line": lines[0]}
        for file_id, lines in contents.items()
    ]
    lines = [
        {"file_id": file_id, "line_text": text}
        for file_id, lines in contents.items()
        for text in lines[1:]
    ]
    assert_same_rows(
        file_audits.detect_schema_drift(
            make_table_df(spark, "trip_files", files),
            make_table_df(spark, "trip_file_lines", lines),
        ),
        [
            (1, 1, "a", 0, "bigint", True),
            (1, 2, "b", 0, "string", False),
            (1, 3, "c", 1, "empty", False),
            (2, 1, "c", 0, "bigint", False),
            (2, 2, "a", 1, "double", True),
        ],
    )
