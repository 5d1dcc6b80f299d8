"""Delivery audits for missing, duplicate and late messages within and across topics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    rank,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from msgflow import session
from msgflow.functions.clock import HOUR, MINUTE, bucket_start, message_day
from msgflow.functions.text import payload_text
from msgflow.operators import ordered
from msgflow.operators.joins import HOT_KEY_THRESHOLD, split_hot_keys
from msgflow.operators.parsing import filter_valid_ids, with_message_id
from msgflow.operators.records import count_records, deduplicate_records
from msgflow.sources.paths import checkpointed
from msgflow.sources.schemas import POSITION_COLUMNS

DELIVERY_DEADLINE = 10 * MINUTE


def union_topics(first: DataFrame, second: DataFrame, flag_column: str) -> DataFrame:
    """Union two topics to avoid a later join; ``flag_column`` is true for rows from ``first``."""
    return first.withColumn(flag_column, lit(True)).unionByName(
        second.withColumn(flag_column, lit(False))
    )


def reconcile(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return ids whose raw and enriched record counts differ, with the type of mismatch."""
    rows = filter_valid_ids(union_topics(raw, enriched, "is_raw"))
    records = deduplicate_records(rows, "is_raw", "message_id")
    counts = records.groupBy("message_id").agg(
        count_if("is_raw").alias("sent"), count_if(~col("is_raw")).alias("delivered")
    )
    sent = col("sent")
    delivered = col("delivered")
    status = (
        when(delivered == 0, "missing")
        .when(sent == 0, "orphan")
        .when(delivered < sent, "short")
        .otherwise("surplus")
    )
    return counts.where(sent != delivered).withColumn("status", status)


def compare_outputs(primary: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return payloads, compared as exact text, whose counts differ between the two topics."""
    rows = union_topics(primary, mirror, "is_primary").where(isnotnull("value"))
    records = deduplicate_records(rows, "is_primary", payload_text())
    counts = records.groupBy("value").agg(
        count_if("is_primary").alias("primary_copies"),
        count_if(~col("is_primary")).alias("mirror_copies"),
    )
    return counts.where(col("primary_copies") != col("mirror_copies"))


def latency_by_hour(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Compute exact hourly percentiles of the latency from an id's first send to first delivery.

    Ranks come from a running count over distinct latencies, so even an hour that contains most
    of the messages is never processed in a single task.
    """
    is_raw = col("is_raw")
    latency = col("latency")
    rows = filter_valid_ids(union_topics(raw, enriched, "is_raw"))
    first_timestamps = rows.groupBy("message_id").agg(
        F.min(when(is_raw, col("msg_ts"))).alias("sent"),
        F.min(when(~is_raw, col("msg_ts"))).alias("arrived"),
    )
    histogram = (
        first_timestamps.dropna(subset="sent")
        .groupBy(
            bucket_start("sent", HOUR).alias("hour_start"),
            (unix_micros("arrived") - unix_micros("sent")).alias("latency"),
        )
        .agg(F.count("*").alias("ids"))
    )
    delivered_count = when(latency.isNotNull(), col("ids")).otherwise(0)
    hourly_totals = histogram.groupBy("hour_start").agg(
        F.sum("ids").alias("messages"), F.sum(delivered_count).alias("delivered")
    )
    ranked = ordered.with_running_aggregates(
        histogram,
        {"rank": ordered.total(delivered_count)},
        keys=["hour_start"],
        order=coalesce(latency, lit(0)),
        block_bits=22,
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("rank") * 100 >= col("delivered") * percent, latency))

    with_totals = ranked.join(hourly_totals, "hour_start")
    return with_totals.groupBy(*hourly_totals.columns).agg(
        percentile(50).alias("p50_us"),
        percentile(95).alias("p95_us"),
        F.max(latency).alias("max_us"),
    )


def id_gaps(records: DataFrame) -> DataFrame:
    """Return the id ranges missing from the parseable messages of a sequentially numbered topic."""
    gaps = ordered.find_gaps(filter_valid_ids(records), "message_id")
    start, end = (col(name).cast("decimal(20,0)") for name in gaps.columns)
    return gaps.withColumn("missing", (end - start + 1).cast("decimal(20,0)"))


def duplicate_causes(rows: DataFrame) -> DataFrame:
    """Count rows by day and cause: ``redelivered``, ``no_id``, ``resent``, ``id_reused``, ``first``.

    Rows are deduplicated into records, then distinct payloads, then distinct ids, each counted on
    the day it first appears. The drop in a day's count at each stage gives one cause, so the rows
    of a hot id never need sorting. Nearly every row has a unique payload and id, so the report is
    computed eagerly, with the number of shuffle partitions scaled to the row count.
    """

    def make_delta(cause: Column | str, count: Column | int) -> Column:
        return struct(
            lit(cause).alias("cause"), lit(count).cast("long").alias("row_count")
        )

    def explode_deltas(df: DataFrame, *deltas: Column) -> DataFrame:
        return df.select("msg_day", inline(array(*deltas)))

    dated_rows = rows.select("*", message_day())
    count = col("records")
    daily_counts = count_records(dated_rows, ["msg_day"], copies=ordered.total(lit(1)))
    has_id = isnotnull("message_id")
    # Records without an id are not duplicates of each other, so each counts as a distinct payload.
    payloads = (
        with_message_id(dated_rows)
        .groupBy(
            "message_id",
            "value",
            *(when(~has_id, col(name)) for name in POSITION_COLUMNS)
        )
        .agg(F.min("msg_day").alias("msg_day"))
    )
    ids = payloads.groupBy("message_id").agg(F.min("msg_day").alias("msg_day"))
    new_payload_cause = when(has_id, "id_reused").otherwise("no_id")
    is_first = has_id.cast("int")
    count_deltas = (
        explode_deltas(
            daily_counts,
            make_delta("redelivered", col("copies") - count),
            make_delta("resent", count),
        )
        .union(
            explode_deltas(
                payloads, make_delta("resent", -1), make_delta(new_payload_cause, 1)
            )
        )
        .union(
            explode_deltas(
                ids, make_delta("id_reused", -is_first), make_delta("first", is_first)
            )
        )
    )
    counts = count_deltas.groupBy("msg_day", "cause").agg(
        F.sum("row_count").alias("row_count")
    )
    spark = rows.sparkSession
    with session.settings(
        spark, session.get_shuffle_conf_for_keys(spark, rows.count())
    ):
        return checkpointed(counts.where(col("row_count") > 0))


def build_delivery_events(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Return the rows of both topics that have an id, with only the columns needed for matching."""
    rows = filter_valid_ids(union_topics(raw, enriched, "is_raw"))
    return rows.select(
        "is_raw", *POSITION_COLUMNS, "message_id", unix_micros("msg_ts").alias("micros")
    )


def match_deliveries(
    events: DataFrame,
    deadline: int = DELIVERY_DEADLINE,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return raw events with their number of on-time deliveries and the timestamp of the first.

    ``events`` comes from :func:`build_delivery_events`. Sends and deliveries are never joined:
    scanning in reverse time order, a send's count is the deliveries seen so far minus the late ones.
    """
    rare, hot = split_hot_keys(events, "message_id", hot_key_threshold)
    matched = _match_per_id(rare, deadline)
    if hot is not None:
        matched = matched.unionByName(_match_in_blocks(hot, deadline))
    first_delivery_ts = when(col("deliveries") > 0, timestamp_micros("next_delivery"))
    return matched.where("is_raw").withColumn("first_delivery_ts", first_delivery_ts)


def _match_per_id(events: DataFrame, deadline: int) -> DataFrame:
    """Match deliveries using one window partition per id, for ids whose events fit in one task.

    The window's sort also makes duplicate events adjacent, so deduplication needs no extra shuffle.
    """
    delivered_at = when(~col("is_raw"), col("micros"))
    id_window = Window.partitionBy("message_id")
    dedup_window = id_window.orderBy(
        desc("micros"), *events.drop("message_id", "micros").columns
    )
    is_duplicate = row_number().over(dedup_window) > rank().over(dedup_window)
    deduplicated = (
        events.withColumn("is_copy", is_duplicate)
        .where(~col("is_copy"))
        .drop("is_copy")
    )
    desc_window = id_window.orderBy(desc("micros"))
    running_window = desc_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    late_window = desc_window.rangeBetween(Window.unboundedPreceding, -deadline - 1)
    return deduplicated.withColumns(
        {
            "deliveries": F.count(delivered_at).over(running_window)
            - F.count(delivered_at).over(late_window),
            "next_delivery": F.min(delivered_at).over(running_window),
        }
    )


def _match_in_blocks(events: DataFrame, deadline: int) -> DataFrame:
    """Match deliveries for hot ids by splitting the reverse scan into blocks of about one second.

    A delivery contributes +1 at its timestamp and -1 at the latest send time for which it is late.
    """
    is_raw = col("is_raw")
    micros = col("micros")
    delta = col("step")
    deltas = when(is_raw, lit([0])).otherwise(lit([1, -1]))
    aggregates = {
        "deliveries": ordered.total(delta),
        "next_delivery": ordered.min_aggregate(when(~is_raw, micros)),
    }
    return ordered.with_running_aggregates(
        events.distinct().withColumn("step", explode(deltas)),
        aggregates,
        keys=["message_id"],
        order=-when(delta < 0, micros - deadline - 1).otherwise(micros),
        block_bits=20,
    ).drop("step")
