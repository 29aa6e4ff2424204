"""Tests for discovering and reading landing files. All malformed lines are synthetic."""

import csv
import random
import re
from datetime import date
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import JANUARY, at, to_csv_line, write_monthly_file, make_trip
from tripflow.functions.text import split_csv
from tripflow.operators.frames import create_small_df
from tripflow.schemas import FHV, GREEN
from tripflow.session import default_settings
from tripflow.sources.trip_files import (
    open_files,
    read_lines,
    read_trips,
    drop_first_headers,
)

FEBRUARY = date(2019, 2, 1)


def all_files(landing, service=FHV):
    return landing.files(service, landing.months(service))


def test_columns_are_mapped_per_file_by_header(spark, landing):
    row = make_trip(
        FHV, pulocationid="7.0", dolocationid=8, affiliated_base_number=' a,"b" '
    )
    write_monthly_file(landing.folder, FHV, "2019-01", [row], newline="\r\n")
    write_monthly_file(
        landing.folder,
        FHV,
        "2019-02",
        [row],
        ["DOLocationID", "note", "PULocationID"],
        ending=".csv",
    )
    write_monthly_file(
        landing.folder,
        FHV,
        "2019-03",
        ["7,ignored"],
        ["\ufeffpulocationid", "PULOCATIONID"],
    )
    trips_df = read_trips(spark, all_files(landing), FHV)
    columns = [
        "pulocationid",
        "dolocationid",
        "pickup_datetime",
        "affiliated_base_number",
    ]
    assert_same_rows(
        trips_df.select(F.month("file_month"), *columns),
        [
            (1, 7, 8, at("2019-01-15 08:00"), ' a,"b" '),
            (2, 7, 8, None, None),
            (3, 7, None, None, None),
        ],
    )


def test_malformed_lines_keep_raw_text_and_rejection_reason(spark, landing):
    header = ["SR_Flag", "dispatching_base_num", "PULocationID"]
    expected_by_line = {
        "1,B1,2": ("good", None, None),
        '"","\0\\\r#",""': ("good", None, None),
        "x,B1,y": ("bad", "value", "sr_flag"),
        "1,B1, 2": ("bad", "value", "pulocationid"),
        ",".join(header): ("bad", "value", "sr_flag"),
        "#1,B1": ("bad", "layout", None),
        '\0a\0,\\"B1,2 ': ("bad", "layout", None),
        "junk," * 30_000: ("bad", "layout", None),
        "\t": ("bad", "layout", None),
        "": ("blank", "layout", None),
        "  ": ("blank", "layout", None),
    }
    write_monthly_file(landing.folder, FHV, "2019-01", expected_by_line, header)
    lines_df = drop_first_headers(read_lines(spark, all_files(landing), FHV.columns))
    expected = [(line, *result) for line, result in expected_by_line.items()]
    assert_same_rows(
        lines_df.select("line_text", "status", "reason", "column_name"), expected
    )


def test_uncompressed_file_split_across_tasks_drops_only_header(spark, landing):
    write_monthly_file(
        landing.folder,
        FHV,
        "2019-01",
        [make_trip(FHV, sr_flag=i) for i in range(2000)],
        ending=".csv",
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        rows = (
            read_trips(spark, all_files(landing), FHV)
            .select("sr_flag", F.spark_partition_id())
            .collect()
        )
    assert sorted(row[0] for row in rows) == list(range(2000))
    assert len({row[1] for row in rows}) > 5


def test_large_gzip_file_is_parsed_by_multiple_tasks(spark, landing):
    rng = random.Random(1)
    lines = [f"{rng.randbytes(200).hex()},{i}" for i in range(12_000)] + [
        "copy,-1"
    ] * 6000
    write_monthly_file(
        landing.folder, FHV, "2019-01", lines, ["dispatching_base_num", "sr_flag"]
    )
    rows = (
        read_trips(spark, all_files(landing), FHV)
        .select("sr_flag", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[0] for row in rows) == [-1] * 6000 + list(range(12_000))
    assert len({partition_id for flag, partition_id in rows if flag == -1}) > 1


def test_highly_compressed_gzip_file_is_parsed_by_multiple_tasks(spark, landing):
    assert (
        write_monthly_file(landing.folder, FHV, "2019-01", [make_trip(FHV)] * 100_000)
        .stat()
        .st_size
        < 50_000
    )
    partition_ids_df = read_trips(spark, all_files(landing), FHV).select(
        F.spark_partition_id().alias("task")
    )
    assert (
        max(count for _, count in partition_ids_df.groupBy("task").count().collect())
        <= 50_000
    )


def test_reads_month_from_directory_of_part_files(spark, landing):
    month_dir = f"{landing.folder}/fhv_tripdata_2019-01.csv.gz"
    write_monthly_file(month_dir, FHV, "part [1]", [make_trip(FHV, sr_flag=1)])
    write_monthly_file(
        month_dir, FHV, "part {2}", [make_trip(FHV, sr_flag=2)], ["sr_flag"]
    )
    trips_df = read_trips(spark, all_files(landing), FHV)
    assert_same_rows(
        trips_df.select("file_month", "sr_flag"), [(JANUARY, 1), (JANUARY, 2)]
    )


def test_landing_filters_by_service_and_raises_on_missing_month(landing):
    write_monthly_file(landing.folder, FHV, "2019-01", [])
    write_monthly_file(landing.folder, GREEN, "2019-02", [])
    write_monthly_file(landing.folder, FHV, "2019-02", [], ending=".csv.gz.uploading")
    assert landing.months(FHV) == [JANUARY]
    with pytest.raises(FileNotFoundError, match="2019-02"):
        landing.files(FHV, [JANUARY, FEBRUARY])


def test_duplicate_files_for_same_month_are_rejected(landing):
    write_monthly_file(landing.folder, FHV, "2019-01", [])
    write_monthly_file(landing.folder, FHV, "2019-01", [], ending=".csv")
    with pytest.raises(ValueError, match="same month"):
        landing.months(FHV)


def test_decompression_error_includes_file_name(landing):
    write_monthly_file(landing.folder, FHV, "2019-01", []).write_text(
        "<html>An error page instead of the download</html>"
    )
    with pytest.raises(OSError, match="fhv_tripdata_2019-01.csv.gz"):
        all_files(landing)


def test_empty_file_list_and_empty_files_return_no_rows(spark, tmp_path):
    Path(tmp_path / "nothing.csv").touch()
    assert read_trips(spark, [], FHV).count() == 0
    assert (
        read_trips(
            spark, open_files(spark, FHV, [str(tmp_path / "nothing.csv")]), FHV
        ).count()
        == 0
    )


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.text('a ,"\\$é', max_size=5), min_size=2, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_split_csv_matches_python_csv_module(spark, records):
    lines = [
        to_csv_line(dict(zip("abcde", fields)), "abcde"[: len(fields)])
        for fields in records
    ]
    lines_df = create_small_df(spark, [(line,) for line in lines], {"line": "string"})
    assert (
        [row[0] for row in lines_df.select(split_csv(F.col("line"))).collect()]
        == list(csv.reader(lines))
        == records
    )


def parse_with_python(line):
    """Parse a CSV line into (base, flag, second base), or return None if it is invalid."""
    field_pattern = r'"(?:[^"]|"")*"|[^",]*'
    match = re.fullmatch(
        f"({field_pattern}),({field_pattern}),({field_pattern})",
        line.removesuffix("\r"),
    )
    if not match:
        return None
    base, flag, second_base = (
        text[1:-1].replace('""', '"') if text[:1] == '"' else text
        for text in match.groups()
    )
    if not re.fullmatch(r"(-?[0-9]+(\.0)?)?", flag):
        return None
    return (
        base or None,
        int(flag.removesuffix(".0")) if flag else None,
        second_base or None,
    )
