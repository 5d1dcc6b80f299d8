"""Consumer group reports: positions, lag and replayed records.

Commits are never joined to all records in their partition. Records are aggregated into an offset
bitmap, and a single running count over its words gives the backlog at any committed offset.
"""

from collections.abc import Callable, Sequence
from datetime import date
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from msgflow.functions.bitmaps import bit_mask, count_bits_from, word_index
from msgflow.functions.clock import SECOND, message_day, utc_day
from msgflow.operators import ordered
from msgflow.operators.joins import (
    join_lookup,
    join_salted,
    join_spread,
    prevent_broadcast,
)
from msgflow.operators.offsets import get_partition_bounds
from msgflow.operators.records import count_records, deduplicate_records
from msgflow.sources.paths import checkpointed

CONSUMER_KEYS = ["group_id", "partition_id"]

# A consumer's commits are sorted in blocks of about ten hours, and a partition's bitmap in blocks
# of 65,536 words (about four million offsets).
_TIME_BLOCK_BITS = 35
_WORD_BLOCK_BITS = 16


def get_latest_commits(commits: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the latest ``committed_offset`` per group and partition; ties use the higher offset."""
    latest_offset = F.max(struct("commit_ts", "committed_offset")).committed_offset
    return commits.groupBy(*CONSUMER_KEYS, *extra_keys).agg(
        latest_offset.alias("committed_offset")
    )


def _build_offset_index(
    records: DataFrame, commits: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the offset bitmap: one row per word, with aggregates over later words of the same keys.

    Each commit contributes an empty word, so its word is indexed even if it contains no records.
    """
    offsets = records.select(
        *keys,
        word_index("msg_offset"),
        bit_mask(col("msg_offset")).alias("bit"),
        "msg_ts",
    ).union(commits.select(*keys, word_index("committed_offset"), lit(0), lit(None)))
    words = offsets.groupBy(*keys, "word").agg(
        bit_or("bit").alias("bits"), F.min("msg_ts").alias("first_ts")
    )
    suffix_aggs = {
        "later_records": ordered.total(bit_count("bits")),
        "later_words": ordered.total(lit(1)),
        "later_ts": ordered.min_aggregate("first_ts"),
    }
    reverse_order = bitwise_not("word")
    return ordered.with_running_aggregates(
        words,
        suffix_aggs,
        keys=keys,
        order=reverse_order,
        block_bits=_WORD_BLOCK_BITS,
        exclusive=True,
    ).fillna(0, ["later_records", "later_words"])


def _join_offset_index(
    commits: DataFrame, index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    keyed_commits = commits.select("*", word_index("committed_offset"))
    return prevent_broadcast(keyed_commits).join(index, [*keys, "word"])


def with_backlog(
    commits: DataFrame, records: DataFrame, keys: Sequence[str] = ("partition_id",)
) -> DataFrame:
    """Add ``pending``, the number of records with the same keys at or above ``committed_offset``.

    Also adds ``later_ts``, the earliest timestamp among records after the offset's bitmap word.
    """
    pending = col("later_records") + count_bits_from(
        col("bits"), col("committed_offset")
    )
    joined = _join_offset_index(
        commits, _build_offset_index(records, commits, keys), keys
    )
    return joined.select(*commits.columns, pending.alias("pending"), "later_ts")


def start_positions(
    groups: DataFrame, commits: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the start offset, reason and records to read for each listed group and partition.

    A group resumes from its committed offset if that is still in the partition's range. Otherwise
    its ``reset_policy`` applies: anything other than exactly ``earliest`` means the end offset.
    """
    partitions = count_records(
        records,
        ["partition_id"],
        begin_offset=ordered.min_aggregate("msg_offset"),
        end_offset=ordered.max_aggregate(col("msg_offset") + 1),
    )
    # This cross join is only as large as the report (groups x partitions); it involves no records.
    consumers = join_salted(partitions, groups, on=[])
    positions = with_backlog(get_latest_commits(commits), records)

    committed = col("committed_offset")
    in_range = committed.between(col("begin_offset"), col("end_offset"))
    resets_to_earliest = col("reset_policy") == "earliest"

    def choose_by_start_position(
        at_commit: Column, at_begin: str, at_end: Column
    ) -> Column:
        return (
            when(in_range, at_commit)
            .when(resets_to_earliest, col(at_begin))
            .otherwise(at_end)
        )

    reason = when(in_range, "committed").when(committed.isNull(), "no_commit")
    return consumers.join(positions, CONSUMER_KEYS, "left").select(
        *CONSUMER_KEYS,
        reason.otherwise("out_of_range").alias("reason"),
        choose_by_start_position(committed, "begin_offset", col("end_offset")).alias(
            "start_offset"
        ),
        choose_by_start_position(col("pending"), "records", lit(0)).alias(
            "records_to_read"
        ),
    )


def lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the offset lag, record lag and oldest pending timestamp per group and partition."""
    positions = get_latest_commits(commits)
    # The bitmap stores one timestamp per word, so look up the (at most 64) records in a commit's word.
    oldest_in_word = (
        join_lookup(
            records.select("*", word_index("msg_offset")),
            positions.select("*", word_index("committed_offset")),
            ["partition_id", "word"],
        )
        .where(col("msg_offset") >= col("committed_offset"))
        .groupBy(*CONSUMER_KEYS)
        .agg(F.min("msg_ts").alias("nearest_ts"))
    )
    offset_lag = col("end_offset") - least("committed_offset", "end_offset")
    return (
        with_backlog(positions, records)
        .join(oldest_in_word, CONSUMER_KEYS, "left")
        .join(get_partition_bounds(records), "partition_id", "left")
        .select(
            *CONSUMER_KEYS,
            "committed_offset",
            "end_offset",
            offset_lag.alias("offset_lag"),
            col("pending").alias("records_behind"),
            least("nearest_ts", "later_ts").alias("oldest_pending_ts"),
        )
    )


def lag_history(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return each group's end-of-day backlog for every day on which the topic received messages.

    One bitmap is built per message day. An end-of-day position is looked up in the bitmaps of the
    days it is in effect and of earlier, partially consumed days. Other earlier days are either
    fully consumed or unread, as determined by their minimum and maximum offsets.
    """
    dated_records = records.select("*", message_day())
    offset_bounds = {
        "low": ordered.min_aggregate("msg_offset"),
        "high": ordered.max_aggregate("msg_offset"),
    }
    daily_stats = checkpointed(
        count_records(dated_records, ["partition_id", "msg_day"], **offset_bounds)
    )
    calendar = daily_stats.agg(collect_set("msg_day")).scalar()
    history = collect_list(struct("msg_day", "records", *offset_bounds)).alias(
        "history"
    )
    offset = col("committed_offset")
    valid_from = col("since")

    def filter_prior_days(predicate: Callable[[Column], Column]) -> Column:
        return F.filter(
            "history", lambda day: (day.msg_day < valid_from) & predicate(day)
        )

    unread = F.aggregate(
        filter_prior_days(lambda day: offset <= day.low).records,
        lit(0).cast("long"),
        add,
    )
    partial_days = filter_prior_days(
        lambda day: (day.low < offset) & (offset <= day.high)
    ).msg_day
    valid_to = lead("since", default=date.max).over(
        Window.partitionBy(*CONSUMER_KEYS).orderBy("since")
    )
    effective_days = F.filter(
        "calendar", lambda day: (valid_from <= day) & (day < col("until"))
    )
    lookup_day = explode(concat(coalesce(partial_days, array()), effective_days)).alias(
        "msg_day"
    )

    daily_commits = get_latest_commits(commits, utc_day("commit_ts").alias("since"))
    daily_commits = daily_commits.withColumn("until", valid_to)
    histories = daily_stats.groupBy("partition_id").agg(history)
    positions = checkpointed(
        join_spread(
            daily_commits, histories, ["partition_id"], spread=["group_id"], how="left"
        )
        .withColumns({"calendar": calendar, "unread": coalesce(unread, lit(0))})
        .select(*CONSUMER_KEYS, "since", offset, "unread", lookup_day)
    )
    running_window = Window.partitionBy(*CONSUMER_KEYS, "since").orderBy("msg_day")
    return (
        with_backlog(positions, dated_records, ["partition_id", "msg_day"])
        .withColumn("pending", col("unread") + F.sum("pending").over(running_window))
        .where(col("msg_day") >= col("since"))
        .groupBy("group_id", "msg_day")
        .agg(
            count("*").alias("partition_count"),
            F.sum("pending").alias("backlog"),
            F.max("pending").alias("worst_backlog"),
        )
    )


def _with_prior_commit_aggregate(
    commits: DataFrame, name: str, aggregate: ordered.MergeableAggregate
) -> DataFrame:
    """Add a running aggregate over the same consumer's strictly earlier commits."""
    return ordered.with_running_aggregates(
        commits,
        {name: aggregate},
        keys=CONSUMER_KEYS,
        order=unix_micros("commit_ts"),
        block_bits=_TIME_BLOCK_BITS,
        exclusive=True,
    )


def _explode_endpoints(offset_ranges: DataFrame) -> DataFrame:
    """Explode each range into two rows, one for its ``low`` and one for its ``high`` offset."""
    return checkpointed(offset_ranges).withColumn(
        "committed_offset", explode(array("low", "high"))
    )


def rewinds(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return commits that rewound the offset, with the number of records replayed as a result."""
    # Commits with the same timestamp are treated as ascending, so only the lowest can be a rewind.
    commits_by_ts = commits.groupBy(*CONSUMER_KEYS, "commit_ts").agg(
        F.min("committed_offset").alias("low"),
        F.max("committed_offset").alias("reached"),
    )
    previous_commit = ordered.max_aggregate(struct("commit_ts", "reached", "low"))
    rewind_ranges = (
        _with_prior_commit_aggregate(commits_by_ts, "previous", previous_commit)
        .select(
            *CONSUMER_KEYS, "commit_ts", col("previous.reached").alias("high"), "low"
        )
        .where(col("low") < col("high"))
    )
    endpoints = with_backlog(_explode_endpoints(rewind_ranges), records)
    return endpoints.groupBy(*CONSUMER_KEYS, "commit_ts").agg(
        F.max("committed_offset").alias("rewound_from"),
        F.min("committed_offset").alias("rewound_to"),
        (F.max("pending") - F.min("pending")).alias("replayed_records"),
    )


def commit_delay(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Measure the delay until a group first commits past a record: the replay window on a crash.

    A commit above the consumer's previous maximum offset covers the records between the old and
    new maximum. It is joined only to those, by bitmap word, so no join key has over 64 records.
    """
    commits_by_ts = commits.groupBy(*CONSUMER_KEYS, "commit_ts").agg(
        F.max("committed_offset").alias("high")
    )
    advances = (
        _with_prior_commit_aggregate(
            commits_by_ts, "best", ordered.max_aggregate("high")
        )
        .select(
            *CONSUMER_KEYS,
            "commit_ts",
            coalesce("best", lit(-(1 << 63))).alias("low"),
            "high",
        )
        .where(col("low") < col("high"))
    )
    record_times = deduplicate_records(records, "msg_ts", word_index("msg_offset"))
    delay_seconds = (
        greatest(unix_micros("commit_ts") - unix_micros("msg_ts"), lit(0)) / SECOND
    )
    delays = (
        _explode_bitmap_words(advances, records)
        .join(record_times, ["partition_id", "word"])
        .where((col("msg_offset") >= col("low")) & (col("msg_offset") < col("high")))
        .groupBy(*CONSUMER_KEYS)
        .agg(
            count("*").alias("covered"),
            avg(delay_seconds).alias("mean_delay_s"),
            F.max(delay_seconds).alias("max_delay_s"),
        )
    )
    consumers = commits.select(*CONSUMER_KEYS).distinct()
    return (
        consumers.join(count_records(records, ["partition_id"]), "partition_id", "left")
        .join(delays, CONSUMER_KEYS, "left")
        .fillna(0, ["covered", "records"])
        .withColumn("uncovered", col("records") - col("covered"))
        .select(*CONSUMER_KEYS, "covered", "uncovered", "mean_delay_s", "max_delay_s")
    )


def _explode_bitmap_words(offset_ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Explode each range into one row per indexed ``word`` from its ``low`` to its ``high`` offset.

    Words are enumerated by rank, so offset gaps add no cost regardless of their size.
    """
    keys = ["partition_id"]
    endpoints = _explode_endpoints(offset_ranges)
    index = checkpointed(
        _build_offset_index(records, endpoints, keys).select(
            *keys, "word", "later_words"
        )
    )
    rank_ranges = (
        _join_offset_index(endpoints, index, keys)
        .groupBy(*offset_ranges.columns)
        .agg(F.min("later_words").alias("first"), F.max("later_words").alias("last"))
    )
    word_ranks = ordered.explode_ranges(rank_ranges, "later_words")
    return prevent_broadcast(word_ranks).join(index, [*keys, "later_words"])
