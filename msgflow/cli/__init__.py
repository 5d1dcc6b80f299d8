"""Command-line interface: ``python -m msgflow <job> ...``, with one subcommand per job."""

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from msgflow import session
from msgflow.cli import batches, models, reports, streams


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="msgflow",
        description="Jobs for topics of numbered JSON messages. A TOPIC is "
        "kafka://host:port/name or the path of a Parquet folder.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for module in (streams, batches, models):
        module.COMMANDS.add_to(subparsers)
    report_parser = subparsers.add_parser(
        "report", help="Audit or measure a topic without changing anything."
    )
    reports.COMMANDS.add_to(
        report_parser.add_subparsers(metavar="REPORT", required=True)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exceptions propagate, so the process exits with a non-zero status on failure."""
    execute(build_parser().parse_args(argv))


def execute(args: argparse.Namespace) -> None:
    """Run a parsed command in a Spark session with the default job configuration."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("msgflow").setLevel(logging.INFO)
    # This only takes effect when the job starts Spark itself, not under spark-submit.
    os.environ.setdefault(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.ui.enabled=false pyspark-shell"
    )
    spark = SparkSession.builder.appName(f"msgflow {args.job}").getOrCreate()
    with session.settings(spark, session.get_default_conf(spark)):
        args.execute(spark, args)
