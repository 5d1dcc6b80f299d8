"""Offset-based topic operations: arrival times, batch boundaries, late records and gaps."""

from collections.abc import Collection, Mapping, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    lit,
    size,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from msgflow.functions.clock import BATCH_INTERVAL, bucket_start
from msgflow.functions.text import key_text
from msgflow.operators import ordered
from msgflow.operators.joins import (
    MAX_BROADCAST_ROWS,
    collect_if_small,
    join_lookup,
    join_salted,
)
from msgflow.operators.records import deduplicate_records
from msgflow.sources.schemas import POSITION_COLUMNS
from msgflow.sources.tables import from_rows

OFFSET_RANGE_SCHEMA = "partition_id bigint, start_offset bigint, end_offset bigint"

_MAX_FILTER_TERMS = 32
_MAX_OFFSET = 2**63 - 1


class OffsetRange(NamedTuple):
    """The half-open range ``[start_offset, end_offset)`` within a partition."""

    partition_id: int
    start_offset: int
    end_offset: int = _MAX_OFFSET


def get_partition_bounds(records: DataFrame) -> DataFrame:
    """Return each partition's ``begin_offset`` (inclusive) and ``end_offset`` (exclusive)."""
    return records.groupBy("partition_id").agg(
        F.min("msg_offset").alias("begin_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def get_time_range(records: DataFrame) -> tuple[int, int]:
    """Return the min and max message time in epoch microseconds, or zeros for an empty topic."""
    micros = unix_micros("msg_ts")
    min_micros, max_micros = records.agg(F.min(micros), F.max(micros)).first()
    return min_micros or 0, max_micros or 0


def filter_from_offsets(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Join to ``start_offsets`` and keep rows at or above their partition's ``start_offset``.

    The offsets are also pushed down to the scan so Parquet can skip earlier row groups.
    """
    local_offsets = collect_if_small(start_offsets)
    if local_offsets is None:
        df = join_salted(records, start_offsets, ["partition_id"])
    else:
        offset_rows = (
            local_offsets.select("partition_id", "start_offset").dropna().collect()
        )
        df = records.where(
            _build_coarse_predicate([OffsetRange(*row) for row in offset_rows])
        )
        df = df.join(broadcast(local_offsets), "partition_id")
    return df.where(col("msg_offset") >= col("start_offset"))


def within_offsets(records: DataFrame, ranges: Sequence[OffsetRange]) -> DataFrame:
    """Filter to the offset ranges (at most one per partition), pruning other Parquet row groups."""
    filtered = records.where(_build_coarse_predicate(ranges))
    if len(ranges) < _MAX_FILTER_TERMS:
        return filtered
    ranges_df = from_rows(
        records.sparkSession, ranges, StructType.fromDDL(OFFSET_RANGE_SCHEMA)
    )
    in_range = col("msg_offset").between(col("start_offset"), col("end_offset") - 1)
    return (
        join_lookup(filtered, ranges_df, ["partition_id"])
        .where(in_range)
        .select(*records.columns)
    )


def unread_pushdown_filter(positions: Mapping[int, int]) -> Column:
    """Build a pushdown filter that keeps all rows from these positions on and skips most others."""
    offset_filter = expr(
        _build_coarse_predicate(
            [OffsetRange(*position) for position in positions.items()]
        )
    )
    return offset_filter | exclude_partitions_filter(positions)


def exclude_partitions_filter(partitions: Collection[int]) -> Column:
    """Build a filter that excludes the given partitions.

    Spark does not push a long ``NOT IN`` down to Parquet, so ranges are used to allow file skipping.
    """
    if not partitions:
        return lit(True)
    partition = col("partition_id")
    excluded = sorted(partitions)
    predicate = ~partition.between(excluded[0], excluded[-1])
    if gaps := [
        (low + 1, high - 1) for low, high in pairwise(excluded) if low + 1 < high
    ]:
        predicate |= partition.between(gaps[0][0], gaps[-1][1]) & ~partition.isin(
            excluded
        )
    return predicate


def collect_partition_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame with one row per topic partition into a sorted list of tuples."""
    arrow_table = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_BROADCAST_ROWS:
        raise ValueError(
            f"a reader cannot keep its place in over {MAX_BROADCAST_ROWS} partitions"
        )
    return sorted(zip(*arrow_table.to_pydict().values()))


def _build_coarse_predicate(ranges: Sequence[OffsetRange]) -> str:
    """Build a SQL predicate of bounded length, merging adjacent partitions' terms if needed."""
    terms = (
        f"partition_id BETWEEN {chunk[0].partition_id} AND {chunk[-1].partition_id}"
        f" AND msg_offset >= {min(offset_range.start_offset for offset_range in chunk)}"
        f" AND msg_offset < {max(offset_range.end_offset for offset_range in chunk)}"
        for chunk in batched(sorted(ranges), len(ranges) // _MAX_FILTER_TERMS + 1)
    )
    return " OR ".join(terms) or "false"


def with_arrival(records: DataFrame) -> DataFrame:
    """Add ``arrival``, the partition's running maximum message time up to and including the row.

    Producer clocks are unreliable, but a record cannot have reached the broker before those at
    lower offsets, so this is the earliest time a consumer could have seen it.
    """
    return ordered.with_running_aggregates(
        records,
        {"arrival": ordered.max_aggregate("msg_ts")},
        keys=["partition_id"],
        order=col("msg_offset"),
        block_bits=ordered.OFFSET_BLOCK_BITS,
    )


def with_arrival_period(df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Add ``period``, the number of boundaries (epoch microseconds) at or before the arrival time.

    A partition crosses a boundary at its first record at or after that time, so the input rows
    need no shuffle.
    """
    offset = col("msg_offset")
    crossings = (
        F.min(when(unix_micros("msg_ts") >= boundary, offset))
        for boundary in boundaries
    )
    boundary_offsets = df.groupBy("partition_id").agg(
        array(*crossings).alias("crossings")
    )
    period = size(F.filter("crossings", lambda crossing: crossing <= offset)).alias(
        "period"
    )
    return join_lookup(df, boundary_offsets, ["partition_id"]).select(
        *df.columns, period
    )


def batch_ranges(records: DataFrame, batch_micros: int = BATCH_INTERVAL) -> DataFrame:
    """Return each batch's offset range per partition, so the batch can be reprocessed."""
    arrivals = with_arrival(deduplicate_records(records, "msg_ts"))
    batch_start = bucket_start("arrival", batch_micros).alias("batch_start")
    return arrivals.groupBy("partition_id", batch_start).agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + 1).alias("until_offset"),
        count("*").alias("records"),
    )


def late_records(
    records: DataFrame, tolerance_micros: int = BATCH_INTERVAL
) -> DataFrame:
    """Return records that lag an earlier record in their partition by more than the tolerance."""
    arrivals = with_arrival(deduplicate_records(records, "msg_ts", "msg_key"))
    lateness = unix_micros("arrival") - unix_micros("msg_ts")
    return arrivals.where(lateness > tolerance_micros).select(
        *POSITION_COLUMNS, "msg_ts", key_text(), lateness.alias("late_us")
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return missing offset ranges per topic partition, with the timestamps on either side."""
    gaps = ordered.find_gaps(
        records, "msg_offset", keys=["topic", "partition_id"], carry=["msg_ts"]
    )
    return gaps.withColumnsRenamed(
        {"before_msg_ts": "before_ts", "after_msg_ts": "after_ts"}
    )
