"""Broadcast and salted joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
)

from msgflow.functions.bitmaps import bit_mask

MAX_BROADCAST_ROWS = 500_000
NUM_SALT_BUCKETS = 64

# Row count at which a key is worth distributing across multiple tasks.
HOT_KEY_THRESHOLD = 100_000
_HOT_KEY_SAMPLE_HITS = 50


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner or left join to a narrow, fixed-width lookup table, such as one row per partition.

    A plain shuffle join would send all rows of a hot key to one task. The lookup is evaluated
    eagerly and broadcast if it has at most ``broadcast_rows`` rows, which avoids shuffling
    ``rows``. Larger lookups fall back to a salted join.
    """
    local_lookup = collect_if_small(lookup, broadcast_rows)
    if local_lookup is None:
        return join_salted(rows, lookup, on, how)
    return rows.join(broadcast(local_lookup), list(on), how)


def collect_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Collect the rows into a local DataFrame, or return None if they exceed ``max_rows``."""
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)


def join_salted(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join with every key salted across ``NUM_SALT_BUCKETS`` buckets."""
    salted = rows.withColumn(
        "_salt", pmod(F.hash(*rows.columns), lit(NUM_SALT_BUCKETS))
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(prevent_broadcast(replicated), [*on, "_salt"], how).drop("_salt")


def join_spread(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join to a lookup that may be as large as ``rows``.

    The salt is a hash of the ``spread`` columns. Each lookup row is replicated only for the salts
    that occur for its key, so a rare key costs no more than in a plain join.
    """
    salted = _with_salt(rows, spread)
    salt_bitmaps = salted.groupBy(*on).agg(_salt_bitmap())
    return _join_by_salt(
        salted, prevent_broadcast(salt_bitmaps).join(lookup, list(on)), on, how
    )


def with_group_aggregates(
    rows: DataFrame,
    on: Sequence[str],
    aggregates: Sequence[Column],
    spread: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add per-key aggregates to each row, as a skew-tolerant alternative to a window function.

    Rows are partially aggregated before the shuffle and the results are joined back as in
    :func:`join_spread`. Rows whose key is null or fails ``having`` are dropped. ``rows`` is
    evaluated twice.
    """
    salted = _with_salt(rows, spread)
    aggregated = salted.groupBy(*on).agg(*aggregates, _salt_bitmap())
    return _join_by_salt(
        salted, aggregated if having is None else aggregated.where(having), on
    )


def _with_salt(rows: DataFrame, spread: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(F.hash(*spread, lit("salt")), lit(NUM_SALT_BUCKETS))
    )


def _salt_bitmap() -> Column:
    return bit_or(bit_mask(col("_salt"))).alias("_salts")


def _join_by_salt(
    salted: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    replicated = (
        lookup.withColumn("_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1))))
        .where(getbit("_salts", "_salt") == 1)
        .drop("_salts")
    )
    return salted.join(prevent_broadcast(replicated), [*on, "_salt"], how).drop("_salt")


def prevent_broadcast(exploded: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark estimates this input's size from before the explode."""
    return exploded.hint("merge")


def split_hot_keys(
    rows: DataFrame, key: str, threshold: int = HOT_KEY_THRESHOLD
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into ``(cold, hot)``, where hot keys have about ``threshold`` rows or more.

    All rows of a key go to exactly one side; sampling only determines which. The hot side is
    None if there are no hot keys. If there are too many hot keys to broadcast, all keys are
    treated as hot.
    """
    min_hits = min(_HOT_KEY_SAMPLE_HITS, threshold)
    sample_counts = (
        rows.select(key).sample(min_hits / threshold, seed=1).groupBy(key).count()
    )
    hot_keys = collect_if_small(
        sample_counts.where(col("count") >= min_hits).select(key)
    )
    if hot_keys is None:
        return rows.limit(0), rows
    if hot_keys.isEmpty():
        return rows, None
    broadcast_keys = broadcast(hot_keys)
    return rows.join(broadcast_keys, key, "left_anti"), rows.join(
        broadcast_keys, key, "left_semi"
    )
