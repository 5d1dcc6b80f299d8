"""Sketch- and sample-based estimates for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    bitwise_not,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    octet_length,
    percentile_approx,
    rint,
)

from msgflow.functions.bitmaps import bit_mask, word_index
from msgflow.functions.clock import message_day
from msgflow.functions.messages import RANDOM_BUCKETS, parity_counters, random_bucket
from msgflow.operators.joins import join_lookup
from msgflow.operators.parsing import filter_valid_ids, with_parity_flag
from msgflow.sinks.tables import SnapshotTable, stored

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14

# Percentile rank error is at most 1/10,000 of the row count.
_PERCENTILE_ACCURACY = 10_000


def estimate_distinct_ids(records: DataFrame, path: str) -> DataFrame:
    """Estimate distinct ids per topic, for each day and overall (period ``all``).

    Writes one HyperLogLog sketch per topic and day to a table at ``path``. The overall estimate
    is the union of the daily sketches.
    """
    daily_groups = filter_valid_ids(records).groupBy("topic", message_day())
    sketches_df = daily_groups.agg(
        count("*").alias("row_count"),
        hll_sketch_agg("message_id", _HLL_BITS).alias("sketch"),
    )
    period_labels = array(col("msg_day").cast("string"), lit("all"))
    periods_df = stored(sketches_df, path).withColumn("period", explode(period_labels))
    return periods_df.groupBy("topic", "period").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_ids"),
    )


def size_percentiles(
    records: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return approximate payload size percentiles per topic, with the exact count and maximum."""
    payload_size = octet_length("value").cast("long")
    quantiles = [permille / 1000 for permille in permilles]
    payloads_df = records.where(isnotnull("value"))
    topic_stats_df = payloads_df.groupBy("topic").agg(
        percentile_approx(payload_size, quantiles, _PERCENTILE_ACCURACY).alias(
            "size_bytes"
        ),
        count("*").alias("value_count"),
        F.max(payload_size).alias("max_bytes"),
    )
    return topic_stats_df.withColumn("permille", lit(list(permilles))).select(
        "topic",
        inline(arrays_zip("permille", "size_bytes")),
        "value_count",
        "max_bytes",
    )


def estimate_parity(df: DataFrame, path: str, percent: int = 10) -> DataFrame:
    """Count even, odd and unflagged rows in a sample and extrapolate to the whole topic.

    Rows are sampled if their random ``bucket`` is below ``percent``. The sample is materialized
    as a table at ``path`` before counting, so it is drawn only once.
    """
    if not 0 < percent <= RANDOM_BUCKETS:
        raise ValueError("percent must be from 1 to 100")
    bucketed_df = df.withColumn("bucket", random_bucket())
    sample_df = stored(bucketed_df.where(col("bucket") < percent), path)
    parity_cols = ["even", "odd", "unflagged"]
    counts_df = (
        with_parity_flag(sample_df)
        .agg(*parity_counters(col("flag")))
        .toDF(*parity_cols)
    )
    estimate = rint(col("sampled_rows") * RANDOM_BUCKETS / percent).cast("long")
    return counts_df.unpivot([], parity_cols, "parity", "sampled_rows").withColumn(
        "estimated_rows", estimate
    )


class IdFilter:
    """A persisted bitmap for exact id membership tests, more compact than a list of ids.

    Stored as a sorted table of 64-bit words and joined rather than broadcast, so it can be any size.
    Consecutive ids take just over one bit each. Sparse ids take the bits needed for the gap to
    the adjacent id, because Parquet v2 uses delta encoding.
    """

    _ENCODING = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary#word": "false",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(
            spark, path, "word bigint, bits bigint", self._ENCODING
        )

    def build(self, ids_df: DataFrame) -> None:
        """Overwrite the bitmap with the values of the ``message_id`` column."""
        self.table.replace(_build_id_bitmap(ids_df, "bits").orderBy("word"))

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``message_id`` is not in the bitmap.

        Both sides are compared as bitmaps. Only words with missing ids are joined back to the
        input. There are usually few, in which case the input rows are not shuffled.
        """
        joined_df = (
            _build_id_bitmap(df, "probed")
            .join(self.table.read(), "word", "left")
            .fillna(0)
        )
        missing_bits = col("probed").bitwiseAND(bitwise_not("bits")).alias("lacking")
        missing_bitmap_df = joined_df.select("word", missing_bits).where(
            col("lacking") != 0
        )
        candidates_df = join_lookup(
            df.select("*", word_index("message_id")), missing_bitmap_df, ["word"]
        )
        is_absent = col("lacking").bitwiseAND(bit_mask(col("message_id"))) != 0
        return candidates_df.where(is_absent).select(*df.columns)


def _build_id_bitmap(ids_df: DataFrame, output_col: str) -> DataFrame:
    return ids_df.groupBy(word_index("message_id")).agg(
        bit_or(bit_mask(col("message_id"))).alias(output_col)
    )


def find_undelivered_ids(
    raw_df: DataFrame, enriched_df: DataFrame, path: str
) -> DataFrame:
    """Return the undelivered ids of a raw topic and when each was first sent.

    The delivered ids are saved at ``path`` as an :class:`IdFilter` for reuse with other topics.
    """
    delivered_ids = IdFilter(raw_df.sparkSession, path)
    delivered_ids.build(filter_valid_ids(enriched_df))
    undelivered_df = delivered_ids.absent(
        filter_valid_ids(raw_df).select("message_id", "msg_ts")
    )
    return undelivered_df.groupBy("message_id").agg(
        F.min("msg_ts").alias("first_sent_ts")
    )
