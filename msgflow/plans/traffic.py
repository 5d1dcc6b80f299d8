"""Reports on topic offsets, timing and load, plus forecasting and sender clustering models."""

from pyspark.sql import DataFrame, SparkSession

from msgflow.operators import forecast, offsets, profiles, traffic
from msgflow.plans import inputs
from msgflow.plans import sql_terms as sql
from msgflow.sources.paths import create_work_dir


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range of each ten-second batch in each inbound partition."""
    return offsets.batch_ranges(inputs.records(spark, data_dir, "inbound"))


BATCH_OFFSET_RANGES_SQL = f"""
SELECT partition_id, {sql.time_bucket("arrival", "10 seconds")} AS batch_start,
    min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset, count(*) AS records
FROM (SELECT *, max(msg_ts) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS arrival
    FROM {sql.records("inbound")})
GROUP BY 1, 2
"""


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound records that arrived out of order by more than one batch interval."""
    return offsets.late_records(inputs.records(spark, data_dir, "inbound"))


LATE_RECORDS_SQL = f"""
SELECT partition_id, msg_offset, msg_ts, key_text,
    epoch_us(max(msg_ts) OVER (PARTITION BY partition_id ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(msg_ts) AS late_us
FROM {sql.records("inbound")} QUALIFY late_us > 10000000
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in all stored topics, as a completeness check before a replay."""
    return offsets.offset_gaps(inputs.read_topics(spark, data_dir, *inputs.TOPICS))


OFFSET_GAPS_SQL = " UNION ALL ".join(f"""
    SELECT '{topic}' AS topic, partition_id, lag(msg_offset) OVER part + 1 AS gap_start,
        msg_offset - 1 AS gap_end, lag(msg_ts) OVER part AS before_ts, msg_ts AS after_ts
    FROM {sql.records(topic)} WINDOW part AS (PARTITION BY partition_id ORDER BY msg_offset)
    QUALIFY gap_start <= gap_end""" for topic in inputs.TOPICS)


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew in the inbound topic and the most frequent key in each partition."""
    return traffic.partition_load(inputs.records(spark, data_dir, "inbound"))


PARTITION_LOAD_SQL = f"""
WITH records AS {sql.records("inbound")},
heaviest AS (
    SELECT partition_id, key_text AS top_key, count(*) AS n FROM records
    WHERE key_text IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY n DESC, top_key) = 1)
SELECT partition_id, count(*) AS records, sum(value_bytes)::BIGINT AS value_bytes,
    count(*) / avg(count(*)) OVER () AS load_ratio, count(*) FILTER (key_text IS NULL) AS keyless,
    min(top_key) AS top_key, coalesce(min(n), 0) AS top_key_records
FROM records LEFT JOIN heaviest USING (partition_id) GROUP BY partition_id
"""


def peak_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's busiest ten-second window in the inbound topic."""
    return traffic.peak_load(inputs.records(spark, data_dir, "inbound"))


PEAK_BATCH_LOAD_SQL = f"""
SELECT * FROM (
    SELECT msg_ts::DATE AS msg_day, msg_ts AS peak_end, count(*) OVER span AS peak_records,
        (sum(value_bytes) OVER span)::BIGINT AS peak_bytes,
        count(*) OVER (PARTITION BY msg_ts::DATE) AS day_records
    FROM {sql.records("inbound")}
    WINDOW span AS (ORDER BY epoch_us(msg_ts) RANGE BETWEEN 9999999 PRECEDING AND CURRENT ROW))
QUALIFY row_number() OVER (PARTITION BY msg_day ORDER BY peak_records DESC, peak_end) = 1
"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly inbound record counts, flagging those anomalous for the time of day."""
    return traffic.anomalies(inputs.records(spark, data_dir, "inbound"))


_HOURLY_COUNTS = f"""(
    WITH hours AS (SELECT date_trunc('hour', msg_ts) AS seen FROM {sql.records("inbound")})
    SELECT hour_start, count(seen) AS records
    FROM (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 HOUR)) AS hour_start
        FROM hours)
    LEFT JOIN hours ON seen = hour_start GROUP BY hour_start)"""

TRAFFIC_ANOMALIES_SQL = f"""
SELECT *, CASE WHEN records - usual > 4 * greatest(spread, 1) THEN 'surge'
    WHEN usual - records > 4 * greatest(spread, 1) THEN 'drop' ELSE 'normal' END AS verdict
FROM (SELECT *, median(abs(records - usual)) OVER (PARTITION BY hour(hour_start)) AS spread
FROM (SELECT *, median(records) OVER (PARTITION BY hour(hour_start)) AS usual
FROM {_HOURLY_COUNTS}))
"""


def traffic_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly inbound record counts for the next 24 hours."""
    records = inputs.records(spark, data_dir, "inbound")
    return forecast.next_day(records, create_work_dir(spark, "outlook"))


# Baseline for the forecast horizon; excludes the model's prediction column.
OUTLOOK_BASELINE_SQL = f"""
WITH hours AS {_HOURLY_COUNTS},
coming AS (
    SELECT max(hour_start) + to_hours(unnest(range(1, 25))) AS hour_start
    FROM hours HAVING count(*) > 0)
SELECT coming.hour_start, coalesce(avg(records), (SELECT avg(records) FROM hours)) AS baseline
FROM coming LEFT JOIN hours ON hour(hours.hour_start) = hour(coming.hour_start) GROUP BY 1
"""


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last 24 inbound hours and return predictions with actuals."""
    records = inputs.records(spark, data_dir, "inbound")
    return forecast.backtest(records, create_work_dir(spark, "forecast"))


# Actuals and baseline for the holdout period; excludes the model's prediction column.
FORECAST_BASELINE_SQL = f"""
WITH hours AS (
    SELECT *, row_number() OVER (ORDER BY hour_start DESC) <= 24 AS held_out FROM {_HOURLY_COUNTS})
SELECT hour_start, records AS actual,
    avg(records) FILTER (NOT held_out) OVER (PARTITION BY hour(hour_start)) AS baseline
FROM hours QUALIFY held_out AND count(*) OVER () >= 72
"""


def sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster inbound senders into four profiles and return their payload features and profile."""
    records = inputs.records(spark, data_dir, "inbound")
    return profiles.profile_senders(records, create_work_dir(spark, "profiles"))


# Input features for the sender clustering model.
SENDER_HABITS_SQL = f"""
SELECT key_text, count(*) FILTER (id IS NULL) / count(*) AS bad_share,
    count(*) FILTER (len([n FOR n IN names IF n <> 'message_id']) > 0) / count(*) AS extra_share,
    log10(1 + avg(value_bytes)) AS log_size
FROM {sql.with_parsed_payload(sql.records("inbound"))} WHERE key_text IS NOT NULL GROUP BY key_text
"""
