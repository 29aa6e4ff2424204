"""Tests for encoding and decoding ride messages. The malformed messages are synthetic."""

import json
import random
import re
from decimal import Decimal

from tests.compare import assert_same_rows
from tests.samples import at, make_table_df, make_message, make_trip
from tripflow.schemas import DELIMITED_RIDE_SCHEMA, FHV, GREEN, JSON_RIDE_SCHEMA
from tripflow.streaming import codecs


def decode_and_collect(spark, decoder, payloads, *columns):
    messages_df = make_table_df(
        spark,
        "ride_messages",
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    return [
        tuple(row)
        for row in decoder(messages_df).orderBy("msg_offset").select(*columns).collect()
    ]


def test_delimited_fields_are_parsed_independently(spark):
    expected = {
        "2.0, 2019-01-15 08:00:00, , 1, .5, 1, 7, 9.9, further": (
            2,
            at("2019-01-15 08:00"),
            7,
        ),
        "two, 2019-01-15 08:00:00": (None, at("2019-01-15 08:00"), None),
        "2,  2019-01-15 08:00:00, , , , , 7": (2, None, 7),
        "2,2019-01-15 08:00:00,,1,.5,1,7,9.9": (None, None, None),
        b"2, \xff\xfe, , , , , 7": (2, None, 7),
        None: (None, None, None),
    }
    actual = decode_and_collect(
        spark,
        codecs.decode_delimited,
        expected,
        "vendor_id",
        "tpep_pickup_datetime",
        "pulocationid",
    )
    assert actual == list(expected.values())


def test_delimited_round_trip_preserves_null_positions(spark):
    def round_trip(df, key_column):
        return codecs.encode_delimited(
            codecs.decode_delimited(df), DELIMITED_RIDE_SCHEMA, key_column
        )

    messages_df = make_table_df(
        spark,
        "ride_messages",
        [make_message(0, ", 2019-03-10 02:30:00, , , 9999999999.99, , 7.0")],
    )
    expected_payload = b", 2019-03-10 02:30:00, , , 9999999999.99, , 7, "
    assert_same_rows(
        round_trip(messages_df, "pulocationid"), [(b"7", expected_payload)]
    )
    assert_same_rows(round_trip(messages_df, None), [(None, expected_payload)])


def test_is_ride_requires_a_single_valid_json_object(spark):
    valid = [
        "{}",
        ' \n{"a": [1, {"b": null}]}\t',
        '{"extra": 1, "extra": 2}',
        '{"vendor_id": {"a": 1, "a": 2}}',
    ]
    invalid = [
        None,
        "",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "{",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{},null]}",
        "{'a': 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": 1.5.5}',
        '{"a": 1,}',
        '{"a": "\t"}',
        b'{"a": "\xff"}',
    ]
    actual = decode_and_collect(spark, codecs.decode_json, valid + invalid, "is_ride")
    assert dict(zip(valid + invalid, actual)) == dict.fromkeys(
        valid, (True,)
    ) | dict.fromkeys(invalid, (False,))


def test_quoted_and_unquoted_json_numbers_parse_identically(spark):
    expected = {
        "2": (2, 2),
        "2.0": (2, 2),
        "2.00": (None, 2),
        "2.000": (None, None),
        "2e0": (None, None),
        "-1234567890.10": (None, Decimal("-1234567890.1")),
        "99999999999": (None, None),
        "true": (None, None),
        "[2]": (None, None),
    }
    for quote in ("", '"'):
        payloads = [
            f'{{"passenger_count" : {quote}{text}{quote},"extra":{quote}{text}{quote}}}'
            for text in expected
        ]
        assert decode_and_collect(
            spark, codecs.decode_json, payloads, "passenger_count", "extra"
        ) == list(expected.values())


def test_json_type_mismatch_nulls_only_the_affected_field(spark):
    timestamp = "2019-01-15 08:00:00"
    cases = [
        (
            {"vendor_id": 'x": 1.50 é', "tpep_pickup_datetime": [timestamp, 5]},
            ('x": 1.50 é', at(timestamp)),
        ),
        ({"vendor_id": "", "tpep_pickup_datetime": timestamp}, ("", None)),
        ({"vendor_id": "", "tpep_pickup_datetime": [5, timestamp]}, ("", None)),
        ({"vendor_id": 2, "tpep_pickup_datetime": []}, (None, None)),
        ({"vendor_id": 2.5, "tpep_pickup_datetime": [[timestamp]]}, (None, None)),
        ({"vendor_id": ["2"], "tpep_pickup_datetime": {"0": timestamp}}, (None, None)),
        ({"Vendor_ID": "2", "note": {"vendor_id": "2"}}, (None, None)),
    ]
    payloads = [json.dumps({**fields, "pu_location_id": 7}) for fields, _ in cases]
    actual = decode_and_collect(
        spark,
        codecs.decode_json,
        payloads,
        "vendor_id",
        "tpep_pickup_datetime",
        "pu_location_id",
    )
    assert actual == [(*expected, 7) for _, expected in cases]


def test_json_rides_match_schema_and_round_trip(spark):
    green_df = codecs.trips_as_rides(
        make_table_df(
            spark, GREEN, [make_trip(GREEN, minutes=None, store_and_fwd_flag='"é\\')]
        ),
        GREEN,
    )
    fhv_df = codecs.trips_as_rides(
        make_table_df(spark, FHV, [make_trip(FHV, pulocationid=None)]), FHV
    )

    key, payload = codecs.encode_json(green_df).first()
    fields = json.loads(payload)
    assert key == b"1" and list(fields) == list(JSON_RIDE_SCHEMA)
    assert list(fields.values())[:5] == ["1", ["2019-01-15 08:00:00"], None, 1, "1.50"]
    assert codecs.encode_json(fhv_df).first().msg_key is None
    rides_df = green_df.unionByName(fhv_df)
    assert_same_rows(
        codecs.decode_json(codecs.encode_json(rides_df)).select(*JSON_RIDE_SCHEMA),
        rides_df,
    )


def parse_with_python(payload):
    """Return (is_ride, vendor_id, tip_amount) using Python's JSON parser as a reference."""
    try:
        fields = json.loads(payload, parse_int=str.encode, parse_float=str.encode)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, None, None
    vendor = fields.get("vendor_id")
    tip = fields.get("tip_amount")
    tip = tip.decode() if isinstance(tip, bytes) else tip
    is_valid_tip = isinstance(tip, str) and re.fullmatch(r"-?(\d+|\d*\.\d\d?)", tip)
    return (
        True,
        vendor if isinstance(vendor, str) else None,
        Decimal(tip) if is_valid_tip else None,
    )


def test_fuzzed_json_decoding_matches_python_parser(spark):
    rng = random.Random(5)
    payloads = []
    for _ in range(5000):
        characters = list(
            '{"vendor_id": "12", "tpep_pickup_datetime": ["x"], "note": {"a": [1]}, "tip_amount": 10.5}'
        )
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(characters) + 1)
            characters[start : start + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",:\\ \n0.e-é']
            )
        payloads.append("".join(characters))
    actual = decode_and_collect(
        spark, codecs.decode_json, payloads, "is_ride", "vendor_id", "tip_amount"
    )
    assert {
        payload: row
        for payload, row in zip(payloads, actual)
        if row != parse_with_python(payload)
    } == {}


def test_json_decoder_handles_large_and_deeply_nested_messages(spark):
    payloads = [
        json.dumps({"note": "x" * 3_000_000, "extra": 1.5}),
        '{"vendor_id": ' + "[" * 100_000,
    ]
    assert decode_and_collect(
        spark, codecs.decode_json, payloads, "is_ride", "extra"
    ) == [(True, Decimal("1.5")), (False, None)]
