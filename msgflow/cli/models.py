"""CLI entry points for jobs that build and persist a model or summary of a topic."""

from argparse import Namespace

from pyspark.sql import SparkSession

from msgflow.cli.commands import (
    ENRICHED_OPTION,
    RESULT_OPTIONS,
    SOURCE_OPTION,
    CommandGroup,
    folder,
    option,
    output_result,
)
from msgflow.operators import forecast, profiles, sketches
from msgflow.sources.topics import open_topic

COMMANDS = CommandGroup()

_STORE_OPTION = folder(
    "--store", "where the model or summary is kept; a rerun replaces it"
)


@COMMANDS.add(
    "forecast",
    SOURCE_OPTION,
    _STORE_OPTION,
    option(
        "--backtest", "forecast the last day from the earlier ones", action="store_true"
    ),
    *RESULT_OPTIONS,
)
def forecast_volume(spark: SparkSession, args: Namespace) -> None:
    """Forecast a topic's hourly record count for the next 24 hours."""
    forecast_fn = forecast.backtest if args.backtest else forecast.next_day
    output_result(forecast_fn(open_topic(spark, args.source).read(), args.store), args)


@COMMANDS.add("profiles", SOURCE_OPTION, _STORE_OPTION, *RESULT_OPTIONS)
def profile_senders(spark: SparkSession, args: Namespace) -> None:
    """Cluster a topic's senders by their payload characteristics."""
    output_result(
        profiles.profile_senders(open_topic(spark, args.source).read(), args.store),
        args,
    )


@COMMANDS.add("distinct-ids", SOURCE_OPTION, _STORE_OPTION, *RESULT_OPTIONS)
def distinct_ids(spark: SparkSession, args: Namespace) -> None:
    """Estimate a topic's distinct id count per day and overall."""
    output_result(
        sketches.estimate_distinct_ids(
            open_topic(spark, args.source).read(), args.store
        ),
        args,
    )


@COMMANDS.add(
    "undelivered", SOURCE_OPTION, ENRICHED_OPTION, _STORE_OPTION, *RESULT_OPTIONS
)
def undelivered(spark: SparkSession, args: Namespace) -> None:
    """Find undelivered ids by checking a raw topic against a sketch of the delivered ids."""
    raw_df, enriched_df = (
        open_topic(spark, address).read() for address in (args.source, args.enriched)
    )
    output_result(sketches.find_undelivered_ids(raw_df, enriched_df, args.store), args)


@COMMANDS.add(
    "sample",
    SOURCE_OPTION,
    _STORE_OPTION,
    option("--percent", "of the rows", type=int, default=10),
    *RESULT_OPTIONS,
)
def sample(spark: SparkSession, args: Namespace) -> None:
    """Estimate a topic's even and odd totals from a random sample."""
    records_df = open_topic(spark, args.source).read()
    output_result(sketches.estimate_parity(records_df, args.store, args.percent), args)
