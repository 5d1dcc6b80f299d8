"""Resolve chains of ``next_message_id`` links to their terminal message.

Nearly all links point to the next consecutive id, so a window first collapses these sequences into
*runs*. Only the messages where a link enters a run take part in pointer doubling. The number of
iterations is logarithmic in the number of runs in the longest chain.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    last,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from msgflow.functions import json_values, messages
from msgflow.operators.joins import join_spread
from msgflow.operators.parsing import with_typed_fields
from msgflow.sources.paths import create_work_dir
from msgflow.sources.schemas import POSITION_COLUMNS

# Runs are split at multiples of 65,536 to bound the size of each window partition.
_RUN_BLOCK_BITS = 16


def build_successor_links(records: DataFrame) -> DataFrame:
    """Return one row per id, with the successor from its earliest record as ``target``."""
    parsed = with_typed_fields(
        records, message_id=json_values.as_long, next_message_id=json_values.as_long
    )
    earliest_target = min_by("next_message_id", struct("msg_ts", *POSITION_COLUMNS))
    return (
        parsed.dropna(subset="message_id")
        .groupBy("message_id")
        .agg(earliest_target.alias("target"))
    )


def chain_ends(records: DataFrame) -> DataFrame:
    """Return the terminal id and hop count for each id, or flag that its chain reaches a cycle."""
    return resolve_chains(build_successor_links(records))


def resolve_chains(links: DataFrame, block_bits: int = _RUN_BLOCK_BITS) -> DataFrame:
    """Resolve each ``message_id`` to its ``end_id`` and ``hops``, or set ``loops`` on a cycle.

    A message is terminal if its target is null or an unknown id. Each iteration is written to the
    shared checkpoint directory to truncate the lineage.
    """
    work_dir = create_work_dir(links.sparkSession, "chains")

    def materialize(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    run_paths = materialize(_collapse_runs(links, block_bits), "runs")
    entry_ids = run_paths.select(col("target").alias("message_id")).dropna().distinct()
    entry_paths = run_paths.join(entry_ids, "message_id", "left_semi")

    # If an iteration resolves nothing, all remaining paths reach a cycle: a terminating chain
    # would have had an entry close enough to its end to be resolved in this iteration.
    prev_unresolved, iteration = None, 0
    while True:
        observation = Observation()
        doubled = _extend_paths(entry_paths, entry_paths).observe(
            observation, count("target").alias("open")
        )
        entry_paths = materialize(doubled, f"pass-{iteration}")
        if observation.get["open"] in (0, prev_unresolved):
            break
        prev_unresolved = observation.get["open"]
        iteration = iteration + 1

    has_cycle = col("target").isNotNull()
    return _extend_paths(run_paths, entry_paths).select(
        "message_id",
        when(~has_cycle, col("end_id")).alias("end_id"),
        when(~has_cycle, col("hops")).alias("hops"),
        has_cycle.alias("loops"),
    )


def _collapse_runs(links: DataFrame, block_bits: int) -> DataFrame:
    """Map each message to the last id in its run (``end_id``), that id's ``target``, and ``hops``."""
    node = col("message_id")
    target = col("target")
    desc_window = Window.partitionBy(shiftright(node, block_bits)).orderBy(node.desc())
    continues_run = (target == messages.successor(node)) & (
        target == lag(node).over(desc_window)
    )
    run_end = when(
        ~coalesce(continues_run, lit(False)), struct(node.alias("end_id"), target)
    )
    return (
        links.withColumn("last", run_end)
        .select(node, last("last", ignorenulls=True).over(desc_window).alias("last"))
        .select(node, "last.*", (col("last.end_id") - node).alias("hops"))
    )


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with the path starting at its target, or mark it resolved if none exists."""
    extensions = next_paths.select(
        col("message_id").alias("target"),
        struct("end_id", "target", "hops").alias("further"),
    )
    # Resolved paths would all share a null join key, so use their own ids to avoid skew.
    paths = paths.withColumns(
        {"open": isnotnull("target"), "target": coalesce("target", "message_id")}
    )
    extension = when(col("open"), col("further"))
    return join_spread(
        paths, extensions, ["target"], spread=["message_id"], how="left"
    ).select(
        "message_id",
        coalesce(extension.end_id, col("end_id")).alias("end_id"),
        extension.target.alias("target"),
        coalesce(col("hops") + 1 + extension.hops, col("hops")).alias("hops"),
    )
