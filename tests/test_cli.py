import shlex
from unittest.mock import Mock

import pytest

from tests.compare import assert_same_rows
from tests.samples import write_monthly_file, make_trip
from tripflow.cli import COMMANDS, STORING_JOBS, main
from tripflow.quality.checks import ChecksFailed
from tripflow.schemas import FHV, GREEN, YELLOW
from tripflow.sources.topics import KafkaTopics

ZONES_CSV = (
    "LocationID,Borough,Zone,service_zone\n1,North,Mill,Boro Zone\n2,South,Quay,\n"
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: main(shlex.split(command.replace("@", f"{tmp_path}/")))


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"tripflow {name}" in capsys.readouterr().out


def test_batch_pipeline_end_to_end(spark, run, tmp_path):
    write_monthly_file(
        tmp_path / "in",
        GREEN,
        "2019-01",
        [make_trip(GREEN), make_trip(GREEN, vendorid=2, dolocationid=99)],
    )
    write_monthly_file(tmp_path / "in", YELLOW, "2019-01", [make_trip(YELLOW)])
    write_monthly_file(tmp_path / "in", FHV, "2019-01", [make_trip(FHV)])
    (tmp_path / "zones.csv").write_text(ZONES_CSV)
    warehouse_args = "--warehouse @warehouse --database command_line"

    run("backfill --landing @in --lake @lake --service green --year 2019 --months 1")
    run("resume-backfill --landing @in --lake @lake --service yellow")
    for service in ("green", "yellow"):
        run(
            f"load-warehouse --lake @lake {warehouse_args} --service {service} --year 2019 --months 1"
        )
    run("normalize-fhv --landing @in --target @uniform --year 2019 --months 1")
    run(f"append-fhv --landing @uniform {warehouse_args} --year 2019 --months 1")
    run(f"build-day-table {warehouse_args} --table fhv_by_day")
    run(f"build {warehouse_args} --zones @zones.csv")

    revenue_df = spark.sql(
        "SELECT revenue_zone, service_type, total_monthly_trips FROM command_line.monthly_zone_revenue"
    )
    assert_same_rows(revenue_df, [("Mill", "Green", 1), ("Mill", "Yellow", 1)])
    assert (
        spark.table("command_line.fhv_by_day").count()
        == spark.table("command_line.fact_fhv_trips").count()
        == 1
    )
    with pytest.raises(ChecksFailed):
        run(
            f"build {warehouse_args} --zones @zones.csv --models stg_green_trips --fail-on-error"
        )

    write_monthly_file(
        tmp_path / "in", GREEN, "2019-02", [make_trip(GREEN, vendorid=3)]
    )
    run("load-month --landing @in --lake @lake --service green --year 2019 --month 2")
    run(
        f"load-warehouse --lake @lake {warehouse_args} --service green --year 2019 --months 2"
    )
    run(f"refresh-revenue {warehouse_args} --zones @zones.csv --year 2019 --months 2")
    run(f"merge-trips {warehouse_args} --target @staged --year 2019 --months 2")
    revenue_df = spark.table("command_line.monthly_zone_revenue").select(
        "service_type", "total_monthly_trips"
    )
    assert_same_rows(revenue_df, [("Green", 2), ("Yellow", 1)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "staged")).select("vendorid", "outcome"),
        [(3, "inserted")],
    )


def test_kafka_options_are_passed_to_job(spark, run, monkeypatch):
    mock_job = Mock()
    monkeypatch.setitem(STORING_JOBS, "top-pickup", mock_job)
    kafka_args = "--kafka-option kafka.security.protocol=SSL --time-zone America/New_York --max-batch 500"
    run(
        f"stream top-pickup --topics kafka://broker.invalid:9092 {kafka_args} --state @state"
    )
    options = {"kafka.security.protocol": "SSL"}
    assert mock_job.call_args.args[0] == KafkaTopics(
        spark, "broker.invalid:9092", "America/New_York", options, 500
    )


def test_streaming_pipeline_end_to_end(run, tmp_path, capsys):
    write_monthly_file(
        tmp_path, GREEN, "2019-01", [make_trip(GREEN, pulocationid=4242)] * 3
    )
    run(
        "publish --file @green_tripdata_2019-01.csv.gz --service green --topics @topics --topic rides_green"
    )
    run("stream popular-pickups --topics @topics --state @state --once")
    assert "|4242|3|0|3|\n" in capsys.readouterr().out.replace(" ", "")
    run(
        "stream json-to-delimited --topics @topics --output-topics @delimited --state @state --once"
    )
    run("stream ride-job --topics @delimited --state @state --once")
    assert (
        "|2019-01-1507:10:00|2019-01-1508:10:00|4242|3|"
        in capsys.readouterr().out.replace(" ", "")
    )
    run(
        "live-sql --topics @delimited --state @state --sql 'SELECT sum(pulocationid) FROM {table_name}'"
    )
    assert "|12726" in capsys.readouterr().out


def test_query_command_writes_result(spark, run, tmp_path, empty_dir):
    run(f"query fhv_record_count --data {empty_dir} --output @result")
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), [(0,)])
