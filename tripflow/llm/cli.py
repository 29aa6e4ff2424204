"""Command-line interface for the corpus operators."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripflow.llm import queries
from tripflow.llm.warc import normalise_archives

REPORTS = {
    name.replace("_", "-"): function
    for name, function in vars(queries).items()
    if inspect.isfunction(function)
    and function.__module__ == queries.__name__
    and not name.startswith("_")
}
NORMALISE_COMMAND = "normalise-warc"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand. The master and all other Spark settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(
        prog="tripflow.llm", description="Jobs on text corpora."
    )
    subcommands = parser.add_subparsers(
        required=True, dest="command", metavar="COMMAND"
    )
    for name, report in REPORTS.items():
        subcommand = subcommands.add_parser(
            name, help=report.__doc__.replace("%", "%%")
        )
        subcommand.add_argument("--source", required=True, help="corpus folder")
        subcommand.add_argument(
            "--target", required=True, help="new folder for the result as Parquet"
        )
    subcommand = subcommands.add_parser(
        NORMALISE_COMMAND,
        help="Rewrite WARC archives record by record, with an index each.",
    )
    subcommand.add_argument(
        "--source", required=True, help="folder of .warc and .warc.gz files"
    )
    subcommand.add_argument(
        "--target", required=True, help="new folder for the archives and their indexes"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tripflow").getOrCreate()
    if args.command != NORMALISE_COMMAND:
        REPORTS[args.command](spark, args.source).write.parquet(args.target)
        return
    corrupt_archives = normalise_archives(spark, args.source, args.target).filter(
        "damage IS NOT NULL"
    )
    if count := corrupt_archives.count():
        corrupt_archives.show(truncate=False)
        raise SystemExit(
            f"{count} archives were damaged; only the records that could be read whole were kept."
        )
