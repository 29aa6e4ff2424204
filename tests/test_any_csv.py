"""Tests for converting CSV files with unknown schemas to Parquet. All files and malformed lines are synthetic."""

import gzip

import pytest

from tests.compare import assert_same_rows
from tests.samples import at
from tripflow.plans.any_csv import store_as_parquet

HEADER = 'ID,"Price, net",When,id,,a.b\r\n'
TEXT = (
    HEADER
    + '1,1.0,2019-03-10 02:30:00,"say ""hi""",,7\r\n-2,.50,,007,,x\r\n'
    + HEADER
    + "  \r\n1,2\r\n\t\r\n"
)


@pytest.fixture
def source(tmp_path):
    (tmp_path / "prices.csv.gz").write_bytes(gzip.compress(TEXT.encode()))
    return {str(tmp_path / "prices.csv.gz"): str(tmp_path / "stored")}


def test_infers_narrowest_type_for_every_header_column(spark, source):
    (result,) = store_as_parquet(spark, source)
    df = spark.read.parquet(result.folder)
    expected_types = ["bigint", "double", "timestamp_ntz", "string", "string", "string"]
    expected_names = ["id", "price, net", "when", "id_4", "_5", "a.b"]
    assert (
        df.dtypes
        == list(result.columns.items())
        == list(zip(expected_names, expected_types))
    )
    assert_same_rows(
        df,
        [
            (1, 1.0, at("2019-03-10 02:30"), 'say "hi"', None, "7"),
            (-2, 0.5, None, "007", None, "x"),
        ],
    )
    assert (result.rows, result.lines_left_out) == (2, 4)
    with pytest.raises(FileExistsError):
        store_as_parquet(spark, source)


def test_applies_type_overrides_with_inference_disabled(spark, source):
    (result,) = store_as_parquet(
        spark, source, {"Price, net": "decimal(5,2)"}, infer_types=False
    )
    assert [dtype for _, dtype in spark.read.parquet(result.folder).dtypes] == [
        "string",
        "decimal(5,2)",
        *["string"] * 4,
    ]
