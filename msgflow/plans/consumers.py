"""Consumer group reports for the inbound topic."""

from pyspark.sql import DataFrame, SparkSession

from msgflow.operators import consumers
from msgflow.plans import inputs
from msgflow.plans import sql_terms as sql


def _load_commits_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    commits_df = inputs.table(spark, data_dir, "offset_commits")
    return commits_df, inputs.records(spark, data_dir, "inbound")


def group_start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known group's starting offset per partition, from its commit or reset policy."""
    groups_df = inputs.table(spark, data_dir, "consumer_groups")
    return consumers.start_positions(
        groups_df, *_load_commits_and_records(spark, data_dir)
    )


GROUP_START_POSITIONS_SQL = f"""
WITH records AS {sql.records("inbound")},
starts AS (
    SELECT group_id, partition_id,
        CASE WHEN committed_offset IS NULL THEN 'no_commit'
            WHEN committed_offset BETWEEN low AND high THEN 'committed'
            ELSE 'out_of_range' END AS reason,
        CASE WHEN reason = 'committed' THEN committed_offset
            WHEN reset_policy = 'earliest' THEN low ELSE high END AS start_offset
    FROM (FROM consumer_groups, (SELECT partition_id, min(msg_offset) AS low,
        max(msg_offset) + 1 AS high FROM records GROUP BY ALL))
    LEFT JOIN {sql.LATEST_COMMITS} USING (group_id, partition_id))
SELECT *, (SELECT count(*) FROM records r
    WHERE r.partition_id = s.partition_id AND msg_offset >= start_offset) AS records_to_read
FROM starts s
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer lag and oldest pending timestamp for each group and partition."""
    return consumers.lag(*_load_commits_and_records(spark, data_dir))


CONSUMER_LAG_SQL = f"""
SELECT group_id, partition_id, committed_offset, max(msg_offset) + 1 AS end_offset,
    if(end_offset < committed_offset, 0, end_offset - committed_offset) AS offset_lag,
    count(*) FILTER (msg_offset >= committed_offset) AS records_behind,
    min(msg_ts) FILTER (msg_offset >= committed_offset) AS oldest_pending_ts
FROM {sql.LATEST_COMMITS} LEFT JOIN {sql.records("inbound")} USING (partition_id)
GROUP BY 1, 2, 3
"""


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's end-of-day backlog, showing when it fell behind."""
    return consumers.lag_history(*_load_commits_and_records(spark, data_dir))


CONSUMER_LAG_HISTORY_SQL = f"""
WITH records AS {sql.records("inbound")},
positions AS (
    SELECT * FROM {sql.COMMITS}
    JOIN (SELECT DISTINCT msg_ts::DATE AS msg_day FROM records) ON commit_ts::DATE <= msg_day
    QUALIFY row_number() OVER (PARTITION BY group_id, partition_id, msg_day
        ORDER BY commit_ts DESC, committed_offset DESC) = 1)
SELECT group_id, msg_day, count(*) AS partition_count, sum(pending)::BIGINT AS backlog,
    max(pending) AS worst_backlog
FROM (SELECT group_id, msg_day, partition_id,
        count(*) FILTER (msg_offset >= committed_offset AND msg_ts::DATE <= msg_day) AS pending
    FROM positions LEFT JOIN records USING (partition_id) GROUP BY ALL)
GROUP BY ALL
"""


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's offset rewinds and the number of records replayed."""
    return consumers.rewinds(*_load_commits_and_records(spark, data_dir))


COMMIT_REWINDS_SQL = f"""
WITH steps AS (
    SELECT group_id, partition_id, commit_ts, lag(committed_offset) OVER (
            PARTITION BY group_id, partition_id ORDER BY commit_ts, committed_offset)
        AS rewound_from, committed_offset AS rewound_to
    FROM {sql.COMMITS})
SELECT *, (SELECT count(DISTINCT msg_offset) FROM inbound_records r
    WHERE r.partition_id = s.partition_id AND msg_offset >= rewound_to
        AND msg_offset < rewound_from) AS replayed_records
FROM steps s WHERE rewound_to < rewound_from
"""


def commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from record timestamp to offset commit for each group and partition."""
    return consumers.commit_delay(*_load_commits_and_records(spark, data_dir))


COMMIT_DELAY_SQL = f"""
WITH waits AS (
    SELECT group_id, partition_id, msg_offset, epoch_us(min(commit_ts)
        FILTER (committed_offset > msg_offset)) - epoch_us(min(msg_ts)) AS micros
    FROM {sql.COMMITS} LEFT JOIN {sql.records("inbound")} USING (partition_id) GROUP BY 1, 2, 3)
SELECT group_id, partition_id, count(delay) AS covered,
    count(msg_offset) - count(delay) AS uncovered, avg(delay) AS mean_delay_s,
    max(delay) AS max_delay_s
FROM (SELECT *, if(micros < 0, 0, micros) / 1e6 AS delay FROM waits) GROUP BY ALL
"""
