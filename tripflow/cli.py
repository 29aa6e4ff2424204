"""Command-line interface with one subcommand per job, for scheduled and manual runs."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.catalog import dataset_queries
from tripflow.functions.times import is_in_dates
from tripflow.models import stored
from tripflow.models.build import MODELS, Build, build_models
from tripflow.plans import (
    any_csv,
    conversions,
    incremental,
    lake_loads,
    lake_repair,
    layouts,
    upkeep,
    warehouse_loads,
)
from tripflow.schemas import FHV, SERVICES, TAXIS
from tripflow.sources.compaction import ROWS_PER_FILE
from tripflow.sources.csv import explore_csv, read_zone_lookup
from tripflow.sources.database import DEFAULT_BATCH_ROWS, Database
from tripflow.sources.lake import Lake
from tripflow.sources.topics import RIDE_TOPICS, FolderTopics, KafkaTopics, Topics
from tripflow.sources.trip_files import Landing, month_start_dates, open_files
from tripflow.sources.warehouse import Warehouse
from tripflow.streaming import files, jobs
from tripflow.streaming.sinks import ConsolePrinter, Streams

PASSWORD_ENV_VAR = "TRIPFLOW_DB_PASSWORD"
KAFKA_SCHEME = "kafka://"

Arguments = argparse.Namespace

PUBLISHING_JOBS = {
    "ride-job": jobs.ride_job,
    "merge-topics": jobs.merge_topics,
    "window-counts": jobs.publish_window_counts,
    "final-window-counts": jobs.publish_final_window_counts,
    "json-to-delimited": jobs.json_to_delimited,
}
STORING_JOBS = {
    "parse-rides": jobs.parse_rides,
    "decode-json-rides": jobs.decode_json_rides,
    "popular-pickups": jobs.rank_json_pickups,
    "pickup-counts": jobs.count_pickups,
    "top-pickup": jobs.top_pickup,
    "distinct-rides": jobs.distinct_rides,
    "demand-spells": jobs.demand_spells,
    "topic-health": jobs.monitor_topics,
}
ZONE_JOBS = {
    "hourly-top-pickups": jobs.hourly_top_pickups,
    "daily-revenue": jobs.upsert_zone_revenue,
}


def _build_choice_argument(functions: Mapping[str, Callable], metavar: str) -> dict:
    """Build an argument spec for selecting a function by name, using the first line of each docstring as help."""
    help_text = "\n".join(
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in functions.items()
    )
    return {
        "choices": list(functions),
        "metavar": metavar,
        "help": help_text.replace("%", "%%"),
    }


def _settings(help_text: str) -> dict:
    """Build an argument spec for a repeatable KEY=VALUE option."""
    return dict(
        action="append",
        type=lambda pair: pair.split("=", 1),
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


OPTIONS = {
    "--landing": {"required": True, "help": "folder of delivered monthly CSV files"},
    "--lake": {"required": True, "help": "root folder of the Parquet lake"},
    "--warehouse": {"required": True, "help": "folder of the warehouse's tables"},
    "--database": {
        "default": "trips",
        "help": "the warehouse's name in Spark's catalog (default: trips)",
    },
    "--target": {"required": True, "help": "folder to write to"},
    "--service": {"required": True, "choices": list(SERVICES)},
    "--year": {"required": True, "type": int},
    "--month": {"required": True, "type": int},
    "--months": {
        "type": int,
        "nargs": "+",
        "default": list(range(1, 13)),
        "help": "default: all twelve",
    },
    "--keep-new-columns": {
        "action": "store_true",
        "help": "store unknown header names as text columns",
    },
    "--trust-unrecorded": {
        "action": "store_true",
        "help": "take lake months that another tool wrote as finished",
    },
    "--rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": f"default: {ROWS_PER_FILE}",
    },
    "--type": _settings("a column's name and the SQL type to store it as"),
    "--all-text": {"action": "store_true", "help": "infer no types"},
    "--pattern": {"required": True, "help": "a glob of plain or gzip CSV files"},
    "--sql": {
        "required": True,
        "help": "a SQL query; for a stream, {table_name} stands for its table",
    },
    "--versions": {
        "type": int,
        "nargs": 2,
        "metavar": ("OLD", "NEW"),
        "help": "default: the last two",
    },
    "--parts": {
        "type": int,
        "default": 12,
        "help": "number of Parquet files (default: 12)",
    },
    "--file": {"required": True, "help": "a plain or gzip CSV file"},
    "--zones": {"required": True, "help": "the zone lookup CSV file"},
    "--models": {
        "nargs": "+",
        "choices": list(MODELS),
        "default": list(MODELS),
        "help": "default: all",
    },
    "--trial": {
        "action": "store_true",
        "help": "cap the taxi staging views at 100 rows",
    },
    "--fail-on-error": {
        "action": "store_true",
        "help": "exit with an error if a check of that severity fails",
    },
    "--url": {
        "required": True,
        "help": "JDBC URL, such as jdbc:postgresql://host:5432/trips",
    },
    "--user": {"help": f"database user; the password is read from ${PASSWORD_ENV_VAR}"},
    "--table": {"required": True},
    "--batch-rows": {
        "type": int,
        "default": DEFAULT_BATCH_ROWS,
        "help": "rows per insert (default: 1000)",
    },
    "--topics": {
        "required": True,
        "help": f"{KAFKA_SCHEME}host:port[,host:port], or a folder of topics",
    },
    "--output-topics": {"help": "where the job publishes, if not where it reads"},
    "--topic": {"required": True},
    "--names": {
        "nargs": "+",
        "default": RIDE_TOPICS,
        "help": "the topics to read (default: both ride topics)",
    },
    "--kafka-option": _settings(
        "an option of Spark's Kafka connector, such as kafka.security.protocol=SSL"
    ),
    "--time-zone": {
        "default": "UTC",
        "help": "the zone of the rides' clocks, for arrival times (default: UTC)",
    },
    "--max-batch": {
        "type": int,
        "help": "most messages from Kafka, or files of a folder topic, in one batch",
    },
    "--show-rows": {
        "type": int,
        "default": 20,
        "help": "rows of a result to print, 0 for all (default: 20)",
    },
    "--state": {
        "required": True,
        "help": "folder for checkpoints and outputs; reuse it to resume",
    },
    "--interval": {
        "default": "5 seconds",
        "help": "time between batches (default: 5 seconds)",
    },
    "--quiet": {
        "action": "store_true",
        "help": "print no results, which saves reading them after each batch",
    },
    "--once": {"action": "store_true", "help": "work off what is there and stop"},
    "job": _build_choice_argument(PUBLISHING_JOBS | STORING_JOBS, "JOB"),
    "zone_job": _build_choice_argument(ZONE_JOBS, "JOB"),
    "name": _build_choice_argument(dataset_queries(), "NAME"),
    "--data": {
        "required": True,
        "help": "a dataset folder, or the folder of a warehouse",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it the first rows are printed"
    },
}

STREAM_OPTIONS = ("--state", "--interval", "--once", "--show-rows", "--quiet")
TOPIC_OPTIONS = ("--topics", "--kafka-option", "--time-zone", "--max-batch")
RESULT_OPTIONS = ("--output", "--show-rows")

COMMANDS: dict[str, tuple[Callable, tuple[str, ...]]] = {}


def command(*options: str) -> Callable:
    """Register the decorated function as a subcommand named after it, accepting the given ``OPTIONS``."""

    def register(handler: Callable) -> Callable:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.database, args.warehouse)


def _open_topics(
    spark: SparkSession,
    args: Arguments,
    address: str | None = None,
    zone: str | None = None,
) -> Topics:
    address = address or args.topics
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopics(spark, address, args.max_batch)
    bootstrap_servers = address.removeprefix(KAFKA_SCHEME)
    return KafkaTopics(
        spark,
        bootstrap_servers,
        zone or args.time_zone,
        dict(args.kafka_option),
        args.max_batch,
    )


def _read_raw_taxi_trips(warehouse: Warehouse) -> incremental.RawTrips:
    return {service: warehouse.read(service.table) for service in TAXIS}


def _filter_new_trips(
    raw_trips: incremental.RawTrips, args: Arguments
) -> incremental.RawTrips:
    is_new = is_in_dates(F.col("file_month"), month_start_dates(args.year, args.months))
    return {service: df.filter(is_new) for service, df in raw_trips.items()}


def _create_streams(args: Arguments) -> Streams:
    printer = None if args.quiet else ConsolePrinter(args.show_rows or None)
    return Streams(args.state, None if args.once else args.interval, printer)


def _deliver(result_df: DataFrame, args: Arguments) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        ConsolePrinter(args.show_rows or None)(result_df)


def _show(build_result: Build) -> None:
    build_result.summary().show(truncate=False)
    if build_result.check_report is not None:
        build_result.check_report.show(truncate=False)


@command("--landing", "--lake", "--service", "--year", "--months", "--keep-new-columns")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Load monthly CSV files into the lake, overwriting only the selected months."""
    landing = Landing(spark, args.landing)
    lake = Lake(spark, args.lake)
    lake_loads.backfill(
        landing,
        lake,
        SERVICES[args.service],
        args.year,
        args.months,
        args.keep_new_columns,
    )


@command("--landing", "--lake", "--service", "--year", "--month", "--keep-new-columns")
def load_month(spark: SparkSession, args: Arguments) -> None:
    """Load one month into the lake (the scheduled monthly job)."""
    landing = Landing(spark, args.landing)
    lake = Lake(spark, args.lake)
    lake_loads.load_month(
        landing,
        lake,
        SERVICES[args.service],
        args.year,
        args.month,
        args.keep_new_columns,
    )


@command("--landing", "--lake", "--service")
def resume_backfill(spark: SparkSession, args: Arguments) -> None:
    """Load every month in the landing zone that is not marked complete in the lake."""
    landing = Landing(spark, args.landing)
    service = SERVICES[args.service]
    lake_loads.resume_backfill(
        landing, Lake(spark, args.lake), service, landing.months(service)
    )


@command("--lake", "--target", "--service")
def repair_lake(spark: SparkSession, args: Arguments) -> None:
    """Copy a lake with column type drift across months to a new lake with a unified schema."""
    for change in lake_repair.repair_types(
        Lake(spark, args.lake), Lake(spark, args.target), SERVICES[args.service]
    ):
        print(
            f"{change.month:%Y-%m} {change.column}: {change.found} -> {change.repaired}"
        )


@command("--landing", "--target", "--year", "--months")
def normalize_fhv(spark: SparkSession, args: Arguments) -> None:
    """Rewrite monthly for-hire files as normalized gzip CSV."""
    conversions.normalize_fhv(
        Landing(spark, args.landing), args.target, args.year, args.months
    )


@command("--landing", "--target", "--service", "--year", "--month", "--parts")
def convert(spark: SparkSession, args: Arguments) -> None:
    """Convert one month of CSV to evenly sized Parquet files."""
    landing = Landing(spark, args.landing)
    service = SERVICES[args.service]
    conversions.convert_to_parquet(
        landing, args.target, service, args.year, args.month, args.parts
    )


@command("--file")
def preview(spark: SparkSession, args: Arguments) -> None:
    """Show the inferred schema and the first rows of any CSV file."""
    df = explore_csv(spark, args.file)
    df.printSchema()
    df.show(truncate=False)


@command("--file", "--target", "--type", "--all-text")
def store_csv(spark: SparkSession, args: Arguments) -> None:
    """Write any CSV file to a new directory as Parquet, using an inferred schema."""
    any_csv.store_as_parquet(
        spark, {args.file: args.target}, dict(args.type), not args.all_text
    )


@command("--lake", "--service", "--rows-per-file")
def compact_lake(spark: SparkSession, args: Arguments) -> None:
    """Compact monthly lake partitions that have more files than their row count requires."""
    lake = Lake(spark, args.lake)
    service = SERVICES[args.service]
    for month, file_counts in upkeep.compact_lake(
        lake, service, args.rows_per_file
    ).items():
        print(f"{month:%Y-%m}: {file_counts.before} -> {file_counts.after} files")


@command("--file", "--service", "--url", "--user", "--table", "--batch-rows")
def load_database(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a JDBC table with the trips from one CSV file."""
    database = Database(spark, args.url, args.user, os.environ.get(PASSWORD_ENV_VAR))
    conversions.csv_to_database(
        database, args.table, args.file, SERVICES[args.service], args.batch_rows
    )


@command(
    "--lake",
    "--warehouse",
    "--database",
    "--service",
    "--year",
    "--months",
    "--trust-unrecorded",
)
def load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Load lake partitions into the service's warehouse table, overwriting only the selected months."""
    lake = Lake(spark, args.lake, trust_unrecorded=args.trust_unrecorded)
    service = SERVICES[args.service]
    warehouse_loads.load_warehouse(
        lake, _warehouse(spark, args), service, args.year, args.months
    )


@command("--landing", "--warehouse", "--database", "--year", "--months")
def append_fhv(spark: SparkSession, args: Arguments) -> None:
    """Append for-hire CSV files to their warehouse table."""
    warehouse_loads.append_fhv(
        Landing(spark, args.landing), _warehouse(spark, args), args.year, args.months
    )


@command("--lake", "--warehouse", "--database", "--service", "--trust-unrecorded")
def sync_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Reconcile a raw table with the lake by checksum and load missing or mismatched months."""
    lake = Lake(spark, args.lake, trust_unrecorded=args.trust_unrecorded)
    upkeep.sync_with_lake(
        lake, _warehouse(spark, args), SERVICES[args.service]
    ).groupBy("status").count().show()


@command("--warehouse", "--database", "--service", "--rows-per-file")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the monthly partitions of a raw table that contain many small files."""
    upkeep.compact(_warehouse(spark, args), SERVICES[args.service], args.rows_per_file)


@command("--warehouse", "--database", "--table", "--service", "--pattern")
def attach_csv(spark: SparkSession, args: Arguments) -> None:
    """Register a service's well-formed CSV files as an external warehouse table without copying them."""
    _warehouse(spark, args).attach_csv(
        args.table, args.pattern, SERVICES[args.service].columns
    )


@command("--warehouse", "--database", "--table")
def build_day_table(spark: SparkSession, args: Arguments) -> None:
    """Write the warehouse's for-hire trips to a table partitioned by pickup date."""
    warehouse = _warehouse(spark, args)
    layouts.build_day_table(warehouse, args.table, warehouse.read(FHV.table))


@command(
    "--warehouse", "--database", "--zones", "--models", "--trial", "--fail-on-error"
)
def build(spark: SparkSession, args: Arguments) -> None:
    """Build the models from the warehouse's raw tables and run data quality checks."""
    zones = read_zone_lookup(spark, args.zones)
    _show(
        build_models(
            _warehouse(spark, args),
            zones,
            args.models,
            trial=args.trial,
            fail_on_error=args.fail_on_error,
        )
    )


@command("--landing", "--lake", "--warehouse", "--database", "--zones")
def files_to_revenue(spark: SparkSession, args: Arguments) -> None:
    """Run the full batch pipeline, from all taxi files in the landing zone to monthly revenue."""
    landing = Landing(spark, args.landing)
    lake = Lake(spark, args.lake)
    zones = read_zone_lookup(spark, args.zones)
    _show(
        warehouse_loads.run_batch_pipeline(
            landing, lake, _warehouse(spark, args), zones
        )
    )


@command("--warehouse", "--database", "--zones")
def build_revenue(spark: SparkSession, args: Arguments) -> None:
    """Build only the taxi fact and revenue tables, skipping data quality checks."""
    warehouse = _warehouse(spark, args)
    incremental.build_revenue(
        warehouse, _read_raw_taxi_trips(warehouse), read_zone_lookup(spark, args.zones)
    )


@command("--warehouse", "--database", "--fail-on-error")
def check(spark: SparkSession, args: Arguments) -> None:
    """Run data quality checks on the warehouse without rebuilding any models."""
    stored.check_stored_models(_warehouse(spark, args), args.fail_on_error).show(
        truncate=False
    )


@command("--warehouse", "--database", "--sql", *RESULT_OPTIONS)
def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against the warehouse's tables and views."""
    _deliver(stored.run_sql_query(_warehouse(spark, args), args.sql), args)


@command("--warehouse", "--database", "--versions", *RESULT_OPTIONS)
def compare_revenue(spark: SparkSession, args: Arguments) -> None:
    """List the metrics that differ between two stored versions of the revenue table."""
    warehouse = _warehouse(spark, args)
    versions = args.versions or warehouse.versions("monthly_zone_revenue")[-2:]
    if len(versions) < 2:
        raise SystemExit("The revenue table has fewer than two versions.")
    _deliver(stored.diff_revenue_versions(warehouse, *versions), args)


@command("--warehouse", "--database", "--zones", "--year", "--months")
def refresh_revenue(spark: SparkSession, args: Arguments) -> None:
    """Rebuild only the pickup months affected by newly loaded file months."""
    warehouse = _warehouse(spark, args)
    raw_trips = _read_raw_taxi_trips(warehouse)
    incremental.refresh_revenue(
        warehouse,
        raw_trips,
        _filter_new_trips(raw_trips, args),
        read_zone_lookup(spark, args.zones),
    )


@command("--warehouse", "--database", "--target", "--year", "--months")
def merge_trips(spark: SparkSession, args: Arguments) -> None:
    """Merge newly loaded file months into a persisted table of staged trips."""
    incremental.StagedTrips(spark, args.target).merge(
        _filter_new_trips(_read_raw_taxi_trips(_warehouse(spark, args)), args)
    )


@command("--landing", "--lake", "--service", *STREAM_OPTIONS)
def watch(spark: SparkSession, args: Arguments) -> None:
    """Ingest a service's files into the lake as they arrive in the landing zone."""
    landing = Landing(spark, args.landing)
    lake = Lake(spark, args.lake)
    files.watch_landing(
        landing, lake, SERVICES[args.service], _create_streams(args)
    ).wait()


@command("--file", "--service", "--topic", *TOPIC_OPTIONS)
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the trips in a CSV file as JSON ride messages."""
    service = SERVICES[args.service]
    topics = _open_topics(spark, args)
    files.publish_rides(
        spark, open_files(spark, service, [args.file]), service, topics, args.topic
    )


@command("job", "--output-topics", *TOPIC_OPTIONS, *STREAM_OPTIONS)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the ride topics."""
    source = _open_topics(spark, args)
    if args.job in PUBLISHING_JOBS:
        PUBLISHING_JOBS[args.job](
            source, _open_topics(spark, args, args.output_topics), _create_streams(args)
        ).wait()
    else:
        STORING_JOBS[args.job](source, _create_streams(args)).wait()


@command("zone_job", "--zones", *TOPIC_OPTIONS, *STREAM_OPTIONS)
def stream_by_zone(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that uses the ride topics and the zone lookup."""
    ZONE_JOBS[args.zone_job](
        _open_topics(spark, args),
        read_zone_lookup(spark, args.zones),
        _create_streams(args),
    ).wait()


@command("--names", *TOPIC_OPTIONS, *STREAM_OPTIONS)
def archive_topics(spark: SparkSession, args: Arguments) -> None:
    """Archive each raw message once, partitioned by topic and local arrival date."""
    jobs.archive_topics(
        _open_topics(spark, args, zone="UTC"),
        _create_streams(args),
        args.names,
        args.time_zone,
    ).wait()


@command("--sql", "--output", *TOPIC_OPTIONS, "--state", "--show-rows")
def live_sql(spark: SparkSession, args: Arguments) -> None:
    """Process the backlog on the ride topics, then run a SQL query over all rides ingested so far."""
    table = jobs.live_rides(
        _open_topics(spark, args), Streams(args.state, interval=None)
    )
    table.running.wait()
    _deliver(table.sql(args.sql), args)


@command("name", "--data", *RESULT_OPTIONS)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a model, check, report or stream replay on a dataset directory or a warehouse."""
    _deliver(dataset_queries()[args.name](spark, args.data), args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand. The master and all other Spark settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(
        prog="tripflow", description="Jobs on taxi and for-hire trip records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    args.run(SparkSession.builder.appName("tripflow").getOrCreate(), args)
