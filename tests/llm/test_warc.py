"""Tests for reading and writing WARC files. All archives, valid or deliberately corrupt, are synthetic."""

import gzip
import hashlib
import json
import zlib
from datetime import datetime, timezone

import pytest

from tests.compare import assert_same_rows
from tests.llm import samples
from tripflow.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    summarise_captures,
)
from tripflow.llm.warc_writer import write_archives
from tripflow.operators.frames import create_small_df

BLOCKS = [
    b"software: by hand",
    b"",
    b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n\xff\x00",
    bytes(range(256)) * 9000,
]
RECORDS = [
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:n:%d>\r\nCONTENT-LENGTH: %d\r\n\r\n%s\r\n\r\n"
    % (number, len(block), block)
    for number, block in enumerate(BLOCKS)
]
STREAM = b"".join(RECORDS)


def pages(spark, rows):
    return create_small_df(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    )


def normalised(spark, tmp_path, files: dict[str, bytes]):
    source = tmp_path / "as [delivered]"
    target = tmp_path / "100% indexed"
    source.mkdir()
    for name, content in files.items():
        (source / name).write_bytes(content)
    reports = normalise_archives(spark, str(source), str(target)).collect()
    return {report.archive.rpartition("/")[2]: report for report in reports}, target


def test_each_record_is_preserved_as_one_indexed_gzip_member(spark, tmp_path):
    files = {
        "whole.warc.gz": gzip.compress(STREAM),
        "whole.warc": STREAM,
        "cut-anywhere.warc.gz": gzip.compress(STREAM[:50]) + gzip.compress(STREAM[50:]),
        "notes.txt": b"no archive",
    }
    reports, target = normalised(spark, tmp_path, files)
    assert [report[1:] for report in reports.values()] == [(4, None)] * 3
    for name in reports:
        content = (target / name).read_bytes()
        assert gzip.decompress(content) == STREAM
        for line, record in zip(
            (target / f"{name}.idx").read_text().splitlines(), RECORDS, strict=True
        ):
            entry = json.loads(line)
            decompressor = zlib.decompressobj(31)
            assert (
                decompressor.decompress(content[entry["offset"] :][: entry["length"]])
                == record
            )
            assert decompressor.eof and not decompressor.unused_data

    third_record_df = read_records(
        read_index(spark, str(target)).filter("record_id = '<urn:n:2>'")
    )
    assert_same_rows(
        third_record_df.selectExpr("headers['warc-type']", "payload"),
        [("resource", BLOCKS[2])] * 3,
    )


def test_recovers_complete_records_and_reports_corruption(spark, tmp_path):
    files = {
        "short-stream.warc.gz": (gzip.compress(STREAM)[:-900], 3),
        "short-record.warc.gz": (gzip.compress(STREAM[:-900]), 3),
        "junk.warc.gz": (gzip.compress(RECORDS[0] + b"junk\r\n" + RECORDS[1]), 2),
        "bad-length.warc.gz": (
            gzip.compress(
                b"WARC/1.1\r\nContent-Length: x\r\n\r\nsome\r\nblock\r\n\r\n" + STREAM
            ),
            4,
        ),
        "junk-and-short.warc.gz": (gzip.compress(b"junk\r\n" + STREAM)[:-900], 3),
        "no-length.warc.gz": (
            gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n"),
            0,
        ),
        "empty.warc.gz": (gzip.compress(b""), 0),
    }
    reports, target = normalised(
        spark, tmp_path, {name: content for name, (content, _) in files.items()}
    )
    for name, (_, expected_count) in files.items():
        assert reports[name].records == expected_count and (
            reports[name].damage is None
        ) == name.startswith("empty")
        assert gzip.decompress((target / name).read_bytes()) == b"".join(
            RECORDS[:expected_count]
        )


def test_zero_byte_archive_is_reported(spark, tmp_path):
    reports, target = normalised(
        spark, tmp_path, {"nothing.warc.gz": b"", "nothing.txt": b""}
    )
    assert {name: report[1:] for name, report in reports.items()} == {
        "nothing.warc.gz": (0, None)
    }
    assert read_index(spark, str(target)).collect() == []


@pytest.mark.parametrize("monolithic", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, monolithic):
    dedupable_html, short_html = "é" * 50, "x" * 99
    cases = [
        ((7, "http://example.org/a b\r\nWARC-Type: forged", dedupable_html), 3),
        ((3, "http://example.org/é", dedupable_html), None),
        ((3, "http://example.org/é", dedupable_html), None),
        ((None, None, dedupable_html), 3),
        ((4, "", short_html), None),
        ((5, None, short_html), None),
        ((6, None, None), None),
        ((6, None, "\r\n\r\nWARC/1.1\r\n\r\n"), None),
        ((8, None, samples.LONG_TEXT), None),
    ]
    pages_df = samples.with_conflicting_columns(
        pages(spark, [row for row, _ in cases])
    ).coalesce(2)
    raw_dir = str(tmp_path / "first")
    indexed_dir = str(tmp_path / "second")
    archives_df = write_archives(
        pages_df.selectExpr("*", "1 AS digest"),
        raw_dir,
        archive_bytes=1000,
        monolithic=monolithic,
    )
    assert archives_df.count() > 2 and sum(
        row.records for row in archives_df.collect()
    ) == len(cases)
    normalise_archives(spark, raw_dir, indexed_dir)

    expected = []
    for (page_id, _, html), original_page_id in cases:
        payload = (html or "").encode()
        record_type = "revisit" if original_page_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_page_id,
            )
        )
    records_df = read_records(read_index(spark, indexed_dir))
    assert_same_rows(summarise_captures(records_df), expected)
    revisits_df = records_df.filter("record_type = 'revisit'").select("url", "payload")
    assert_same_rows(
        revisits_df,
        [
            ("http://example.org/a%20b%0D%0AWARC-Type:%20forged", b""),
            ("about:blank", b""),
        ],
    )


def test_write_is_deterministic_and_rejects_non_empty_directory(spark, tmp_path):
    rows = [(n, "http://example.org/", samples.generate_text(n)) for n in range(5)]
    capture_date = datetime(2020, 1, 2, tzinfo=timezone.utc)
    for name, ordered_rows in (("one", rows), ("two", rows[::-1])):
        write_archives(
            pages(spark, ordered_rows).coalesce(1),
            str(tmp_path / name),
            capture_date,
            monolithic=True,
        )
    (first,), (second,) = (
        [file.read_bytes() for file in (tmp_path / name).iterdir()]
        for name in ("one", "two")
    )
    assert first == second and b"WARC-Date: 2020-01-02T00:00:00Z" in gzip.decompress(
        first
    )
    assert zlib.decompress(first, 31) == gzip.decompress(first)
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), str(tmp_path / "one"))


def test_empty_input_round_trip(spark, tmp_path):
    raw_dir = str(tmp_path / "first")
    indexed_dir = str(tmp_path / "second")
    assert (
        write_archives(pages(spark, []), raw_dir).collect()
        == normalise_archives(spark, raw_dir, indexed_dir).collect()
        == []
    )
    assert (
        summarise_captures(read_records(read_index(spark, indexed_dir))).collect() == []
    )
