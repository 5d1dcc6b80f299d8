"""Ordered window operations for groups too large for a single task.

A window over a topic partition sorts the whole partition in one task. These operators instead
split the sort range into blocks, process the blocks in parallel, and combine the results using
only one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from msgflow.functions.clock import floor_div
from msgflow.operators.joins import join_lookup
from msgflow.sinks.parquet import parquet_writer

# Blocks of 16,384 offsets: a partition of 10^11 records has six million summary rows.
OFFSET_BLOCK_BITS = 14

_STRIDE = 1 << 16


class MergeableAggregate(NamedTuple):
    """A column aggregate whose function can also merge its own partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]


def total(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.sum)


def max_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.max)


def min_aggregate(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.min)


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    keys: Sequence[str],
    order: Column,
    block_bits: int,
    exclusive: bool = False,
) -> DataFrame:
    """Add a running aggregate column for each named entry in ``aggregates``.

    The frame covers rows with the same ``keys`` and an ``order`` less than or equal to the current
    row's, or strictly less if ``exclusive``. ``order`` must be a non-null bigint; each block spans
    ``2 ** block_bits`` of its values. Nulls are ignored, and an empty frame yields null.
    """
    block_keys = [*keys, "_block"]

    def aggregate_over(window: WindowSpec) -> list[Column]:
        return [
            agg.aggregate(name).over(window).alias(name)
            for name, agg in aggregates.items()
        ]

    values = (agg.value for agg in aggregates.values())
    bucketed = df.select("*", order, shiftright(order, block_bits), *values)
    bucketed = bucketed.toDF(*df.columns, "_order", "_block", *aggregates)
    summaries = bucketed.groupBy(*block_keys).agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    )
    # Seed each block with an extra row that aggregates all preceding blocks and sorts first.
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = summaries.select(*block_keys, *aggregate_over(prefix_window))
    block_window = Window.partitionBy(*block_keys).orderBy("_order")
    block_window = block_window.rangeBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .select(*df.columns, *aggregate_over(block_window), "_order")
        .where(isnotnull("_order"))
        .drop("_order")
    )


def find_gaps(
    df: DataFrame,
    sequence_col: str,
    *,
    keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find gaps between consecutive values of a bigint column, grouped by ``keys``.

    Return the keys, ``gap_start`` and ``gap_end`` (both inclusive), and each ``carry`` column
    from the two adjacent rows as ``before_<name>`` and ``after_<name>``.

    Gaps are detected within small blocks, then between the small blocks of each large block, then
    between large blocks. No window exceeds 2^25 rows for any distribution of 64-bit values.
    """
    boundary_cols = [sequence_col, *carry]
    ranges = df.select(*keys, *boundary_cols).distinct()
    ranges = ranges.select(
        *keys,
        *(
            col(name).alias(f"{prefix}_{name}")
            for name in boundary_cols
            for prefix in ("first", "last")
        ),
    )
    first, last, previous = (
        col(f"{prefix}_{sequence_col}") for prefix in ("first", "last", "before")
    )
    gap_dfs = []
    for block_bits in (14, 39, None):
        block_keys = (
            [*keys, shiftright(first, block_bits)] if block_bits else list(keys)
        )
        block_window = Window.partitionBy(*block_keys).orderBy(first)
        lagged = ranges.withColumns(
            {
                f"before_{name}": lag(f"last_{name}").over(block_window)
                for name in boundary_cols
            }
        )
        gap_dfs.append(lagged.where(previous + 1 < first))
        merged = ranges.groupBy(*block_keys).agg(
            *(
                min_by(f"first_{name}", first).alias(f"first_{name}")
                for name in boundary_cols
            ),
            *(
                max_by(f"last_{name}", last).alias(f"last_{name}")
                for name in boundary_cols
            ),
        )
        ranges = merged.select(*ranges.columns)
    return reduce(DataFrame.unionByName, gap_dfs).select(
        *keys,
        (previous + 1).alias("gap_start"),
        (first - 1).alias("gap_end"),
        *(f"before_{name}" for name in carry),
        *(col(f"first_{name}").alias(f"after_{name}") for name in carry),
    )


def explode_ranges(ranges: DataFrame, output_col: str) -> DataFrame:
    """Explode each inclusive ``first`` to ``last`` range into one row per ``output_col`` value.

    Ranges are split into chunks and repartitioned, so a long range produces neither an oversized
    array nor a skewed task.
    """
    first, last = col("first"), col("last")
    chunks = ranges.withColumn("first", explode(sequence(first, last, lit(_STRIDE))))
    chunk_values = sequence(first, least(first + (_STRIDE - 1), last))
    repartitioned = chunks.repartition(*ranges.columns)
    return repartitioned.withColumn(output_col, explode(chunk_values)).drop(
        "first", "last"
    )


def with_rolling_sums(
    df: DataFrame, order_col: str, width: int, sums: Mapping[str, str]
) -> DataFrame:
    """Add a sum over ``(order_col - width, order_col]`` for each ``name: column`` in ``sums``.

    Rows near the end of a block are replicated into the next, so blocks are independent. Each
    rolling sum is the difference of two cumulative sums, which takes linear time; a sliding
    frame would recompute the whole sum for every row.
    """
    block_width = 4 * width
    source_block = floor_div(col(order_col), block_width)
    last_block = floor_div(col(order_col) + width, block_width)
    block_window = Window.partitionBy("_block").orderBy(order_col)
    running_window = block_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = block_window.rangeBetween(Window.unboundedPreceding, -width)
    rolling_sums = {
        name: F.sum(value).over(running_window)
        - coalesce(F.sum(value).over(expired_window), lit(0))
        for name, value in sums.items()
    }
    replicated = df.withColumn("_block", explode(sequence(source_block, last_block)))
    return (
        replicated.withColumns(rolling_sums)
        .where(col("_block") == source_block)
        .drop("_block")
    )


def with_row_index(
    df: DataFrame,
    output_col: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    scratch: str,
) -> DataFrame:
    """Add a zero-based row index per ``keys`` group, sorted by ``order``, which must have no ties.

    Blocks are range partitions that Spark samples from the data, so they stay balanced under
    skew. The sorted blocks are materialized in the new directory ``scratch`` to fix their
    boundaries. That directory must be kept until the result has been consumed.
    """
    block_keys = [*keys, "_block"]
    partitioned = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    parquet_writer(partitioned).save(scratch)
    materialized = df.sparkSession.read.schema(partitioned.schema).parquet(scratch)

    sizes = materialized.groupBy(*block_keys).agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy(*keys).orderBy("_block"))
    shifts = sizes.select(
        *block_keys, (cumulative_size - col("size") - col("first")).alias("_shift")
    )
    row_index = (col("_serial") + col("_shift")).alias(output_col)
    return join_lookup(materialized, shifts, block_keys).select(*df.columns, row_index)
