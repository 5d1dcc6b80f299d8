"""Deduplicate and count records. A topic may redeliver a record, producing identical rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col

from msgflow.functions.bitmaps import bit_mask, word_index
from msgflow.operators.ordered import MergeableAggregate
from msgflow.sources.schemas import POSITION_COLUMNS


def deduplicate_records(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per record, with its position columns and the given columns.

    Passing small derived columns keeps payloads out of the shuffle.
    """
    return df.select(*POSITION_COLUMNS, *columns).distinct()


def count_records(
    df: DataFrame, group_cols: Sequence[str], **aggs: MergeableAggregate
) -> DataFrame:
    """Return the exact distinct count (``records``) and the given aggregates for each group.

    Shuffles a bitmap of offsets instead of one row per record. Only the count is deduplicated:
    the additional aggregates include redelivered rows.
    """
    bitmap_df = df.groupBy(
        *dict.fromkeys([*group_cols, "partition_id"]), word_index("msg_offset")
    ).agg(
        bit_or(bit_mask(col("msg_offset"))).alias("bits"),
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()),
    )
    return bitmap_df.groupBy(*group_cols).agg(
        F.sum(bit_count("bits")).alias("records"),
        *(agg.aggregate(name).alias(name) for name, agg in aggs.items()),
    )
