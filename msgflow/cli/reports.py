"""CLI entry points for read-only reports on any topic."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from msgflow.cli.commands import (
    COMMITS_OPTION,
    ENRICHED_OPTION,
    RESULT_OPTIONS,
    SOURCE_OPTION,
    Command,
    CommandGroup,
    option,
    output_result,
    topic,
)
from msgflow.operators import (
    chains,
    consumers,
    delivery,
    enrichment,
    offsets,
    parsing,
    quality,
    sketches,
    structure,
    templates,
    traffic,
)
from msgflow.sources import schemas
from msgflow.sources.tables import read_parquet_with_schema
from msgflow.sources.topics import open_topic

_OPTIONS = {
    "source": SOURCE_OPTION,
    "enriched": ENRICHED_OPTION,
    "mirror": topic("--mirror", "topic that should equal the source"),
    "commits": COMMITS_OPTION,
    "groups": option(
        "--groups", "Parquet table of reader groups", metavar="PATH", required=True
    ),
}
_TABLE_SCHEMAS = {
    "commits": schemas.COMMIT_SCHEMA,
    "groups": schemas.CONSUMER_GROUP_SCHEMA,
}


def _build_report_command(
    name: str, operator: Callable[..., DataFrame], *input_names: str
) -> Command:
    """Build a command that calls ``operator`` with the named inputs (by default, the source)."""
    input_names = input_names or ("source",)

    def execute(spark: SparkSession, args: Namespace) -> None:
        def load_input(input_name: str) -> DataFrame:
            if input_name in _TABLE_SCHEMAS:
                return read_parquet_with_schema(
                    spark, getattr(args, input_name), _TABLE_SCHEMAS[input_name]
                )
            return open_topic(spark, getattr(args, input_name)).read()

        output_result(operator(*map(load_input, input_names)), args)

    options = [*(_OPTIONS[input_name] for input_name in input_names), *RESULT_OPTIONS]
    return Command(
        name, operator.__doc__.splitlines()[0].replace("``", ""), options, execute
    )


COMMANDS = CommandGroup(
    [
        _build_report_command("totals", enrichment.parity_totals),
        _build_report_command("count-history", enrichment.parity_history),
        _build_report_command("schema", structure.infer_schema),
        _build_report_command("schema-drift", structure.schema_drift),
        _build_report_command("leaves", structure.flatten),
        _build_report_command("quality", quality.quality_by_hour),
        _build_report_command("parse-loss", quality.parse_loss),
        _build_report_command("violations", quality.rule_violations),
        _build_report_command("fault-patterns", quality.malformed_patterns),
        _build_report_command("fault-families", templates.fault_families),
        _build_report_command("sizes", sketches.size_percentiles),
        _build_report_command("reconcile", delivery.reconcile, "source", "enriched"),
        _build_report_command("compare", delivery.compare_outputs, "source", "mirror"),
        _build_report_command(
            "latency", delivery.latency_by_hour, "source", "enriched"
        ),
        _build_report_command("id-gaps", delivery.id_gaps),
        _build_report_command("duplicates", delivery.duplicate_causes),
        _build_report_command("chains", chains.chain_ends),
        _build_report_command(
            "start-positions", consumers.start_positions, "groups", "commits", "source"
        ),
        _build_report_command("lag", consumers.lag, "commits", "source"),
        _build_report_command(
            "lag-history", consumers.lag_history, "commits", "source"
        ),
        _build_report_command("rewinds", consumers.rewinds, "commits", "source"),
        _build_report_command(
            "commit-delay", consumers.commit_delay, "commits", "source"
        ),
        _build_report_command("batch-ranges", offsets.batch_ranges),
        _build_report_command("late", offsets.late_records),
        _build_report_command("offset-gaps", offsets.offset_gaps),
        _build_report_command("partitions", traffic.partition_load),
        _build_report_command("peaks", traffic.peak_load),
        _build_report_command("anomalies", traffic.anomalies),
    ]
)


@COMMANDS.add(
    "fields",
    SOURCE_OPTION,
    option("--names", "fields", nargs="+", required=True),
    *RESULT_OPTIONS
)
def fields(spark: SparkSession, args: Namespace) -> None:
    """Extract the named top-level fields from every record as text."""
    output_result(
        parsing.extract_fields(open_topic(spark, args.source).read(), args.names), args
    )
