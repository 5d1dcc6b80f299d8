"""Topic traffic metrics: partition skew, peak load and volume anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    median,
    min_by,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from msgflow.functions.clock import BATCH_INTERVAL, HOUR, bucket_number, utc_day
from msgflow.functions.text import key_text, payload_bytes
from msgflow.operators import ordered
from msgflow.operators.records import count_records, deduplicate_records


def partition_load(records: DataFrame) -> DataFrame:
    """Return each partition's record and byte counts, load relative to the mean, and hottest key."""
    key = col("key_text")
    record_count = col("records")
    key_stats_df = (
        deduplicate_records(records, key_text(), payload_bytes())
        .groupBy("partition_id", key)
        .agg(count("*").alias("records"), F.sum("value_bytes").alias("value_bytes"))
    )
    partitions_df = key_stats_df.groupBy("partition_id").agg(
        F.sum(record_count).alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        F.sum(when(key.isNull(), record_count).otherwise(0)).alias("keyless"),
        min_by(key, struct(key.isNull(), -record_count, key)).alias("top_key"),
        F.max(when(key.isNotNull(), record_count).otherwise(0)).alias(
            "top_key_records"
        ),
    )
    # The unpartitioned window is safe: its input has only one row per topic partition.
    load_ratio = (record_count / avg(record_count).over(Window.partitionBy())).alias(
        "load_ratio"
    )
    return partitions_df.select(
        *partitions_df.columns[:3], load_ratio, *partitions_df.columns[3:]
    )


def peak_load(records: DataFrame, span_micros: int = BATCH_INTERVAL) -> DataFrame:
    """Return each day's busiest sliding window, which is the largest batch a job must handle."""
    timestamp_totals_df = (
        deduplicate_records(
            records, unix_micros("msg_ts").alias("micros"), payload_bytes()
        )
        .groupBy("micros")
        .agg(count("*").alias("records"), F.sum("value_bytes").alias("value_bytes"))
    )
    rolling_load_df = ordered.with_rolling_sums(
        timestamp_totals_df,
        "micros",
        span_micros,
        {"load": "records", "load_bytes": "value_bytes"},
    )
    window_end = timestamp_micros("micros")
    peak_sort_key = struct(-col("load"), "micros")
    return rolling_load_df.groupBy(utc_day(window_end).alias("msg_day")).agg(
        min_by(window_end, peak_sort_key).alias("peak_end"),
        F.max("load").alias("peak_records"),
        min_by("load_bytes", peak_sort_key).alias("peak_bytes"),
        F.sum("records").alias("day_records"),
    )


def count_records_per_hour(records: DataFrame) -> DataFrame:
    """Count ``records`` per epoch ``hour``, zero-filling gaps between the first and last hour."""
    counts_df = count_records(
        records.withColumn("hour", bucket_number("msg_ts", HOUR)), ["hour"]
    )
    bounds_df = counts_df.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    hour_spine_df = ordered.explode_ranges(bounds_df, "hour").withColumn(
        "records", lit(0)
    )
    return (
        counts_df.union(hour_spine_df)
        .groupBy("hour")
        .agg(F.sum("records").alias("records"))
    )


def anomalies(records: DataFrame, spreads: float = 4.0) -> DataFrame:
    """Flag surges and drops by comparing hourly record counts to the median for that hour of day.

    Uses the median and median absolute deviation so that outliers do not distort the baseline.
    Each window partition holds one row per day.
    """
    hour_of_day_window = Window.partitionBy(pmod("hour", lit(24)))
    deviation = col("records") - col("usual")
    threshold = greatest("spread", lit(1.0)) * spreads
    status = (
        when(deviation > threshold, "surge")
        .when(deviation < -threshold, "drop")
        .otherwise("normal")
    )
    return (
        count_records_per_hour(records)
        .withColumn("usual", median("records").over(hour_of_day_window))
        .withColumn("spread", median(F.abs(deviation)).over(hour_of_day_window))
        .withColumn("hour_start", timestamp_micros(col("hour") * HOUR))
        .select("hour_start", "records", "usual", "spread", status.alias("verdict"))
    )
