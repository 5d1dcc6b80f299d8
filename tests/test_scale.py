"""Tests for the query plans and data distribution that determine performance on large topics."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from msgflow import session
from msgflow.operators import (
    consumers,
    delivery,
    joins,
    maintenance,
    offsets,
    sketches,
    templates,
)
from msgflow.plans import inputs
from msgflow.plans.catalog import QUERIES

METADATA_ONLY_QUERIES = [
    "batch_offset_ranges",
    "late_records",
    "offset_gaps",
    "traffic_anomalies",
    "consumer_lag",
    "consumer_lag_history",
    "group_start_positions",
]

MAX_SHUFFLES = {
    "bounded_topic_read": 0,
    "alternate_case": 0,
    "message_flow_totals": 1,
    "extract_fields": 1,
    "enrichment_rule_audit": 1,
    "approx_payload_sizes": 1,
    "delivery_reconciliation": 2,
    "dual_sink_audit": 2,
}


def explain_plan(df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_checked_plan(spark, query_name, data_dir):
    """Return the physical plan, asserting it has no Cartesian or nested loop joins or Python UDFs."""
    plan = explain_plan(QUERIES[query_name](spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    return plan


@pytest.mark.parametrize("name", METADATA_ONLY_QUERIES)
def test_metadata_queries_prune_payload_column(spark, stored_dir, name):
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_checked_plan(spark, name, stored_dir)
    )
    assert read_schemas and not any("value:" in columns for columns in read_schemas)


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_shuffle_count_is_within_limit(spark, stored_dir, name):
    shuffles = re.findall(
        r"^\(\d+\) Exchange", get_checked_plan(spark, name, stored_dir), re.MULTILINE
    )
    assert len(shuffles) <= MAX_SHUFFLES[name]


@pytest.fixture
def one_partition(spark):
    """Records skewed into a single topic partition, with AQE disabled so shuffles run as planned."""
    with session.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield spark.range(1 << 20).select(
            least("id", lit(0)).alias("partition_id"),
            col("id").alias("msg_offset"),
            timestamp_seconds("id").alias("msg_ts"),
        )


def max_partition_share(df, column):
    partition_counts = dict(
        df.groupBy(spark_partition_id()).agg(count(column)).collect()
    )
    return max(partition_counts.values()) / sum(partition_counts.values())


def test_running_max_distributes_skewed_partition(one_partition):
    assert max_partition_share(offsets.with_arrival(one_partition), "arrival") < 0.25


def test_salted_join_distributes_skewed_key(spark, one_partition):
    lookup_df = spark.range(3).select(col("id").alias("partition_id"), "id")
    assert (
        max_partition_share(
            joins.join_salted(one_partition, lookup_df, ["partition_id"]), "id"
        )
        < 0.25
    )


def test_group_aggregates_distribute_skewed_key(one_partition):
    aggregates = [count("*").alias("size")]
    df = joins.with_group_aggregates(
        one_partition, ["partition_id"], aggregates, spread=["msg_offset"]
    )
    assert max_partition_share(df.where(col("size") == 1 << 20), "size") < 0.25


def test_duplicate_causes_parallelism_scales_with_id_count(spark, monkeypatch):
    monkeypatch.setattr(session, "KEYS_PER_TASK", 500)
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "0L AS partition_id",
        "id AS msg_offset",
        "timestamp_seconds(id) AS msg_ts",
        "binary(to_json(struct(id AS message_id))) AS value",
    )
    sc.setLocalProperty("spark.jobGroup.id", "causes")
    try:
        assert [row[1:] for row in delivery.duplicate_causes(df).collect()] == [
            ("first", 20_000)
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("causes"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    # One stage groups by payload and another by ID.
    assert sum(stage.numCompletedTasks >= 30 for stage in stages) >= 2
    assert spark.conf.getAll == original_conf


def shuffled_columns(df):
    """Return the input columns of each shuffle in the plan, as one string per shuffle."""
    return re.findall(r"^\(\d+\) Exchange\nInput (.*)", explain_plan(df), re.MULTILINE)


def test_deduplication_shuffles_payloads_once(spark, stored_dir):
    records_df = inputs.records(spark, stored_dir, "enriched")
    shuffles = shuffled_columns(maintenance.deduplicate_by_id(records_df))
    id_shuffles = [
        columns
        for columns in shuffles
        if "msg_ts#" in columns or "message_id#" in columns
    ]
    assert len(shuffles) == len(id_shuffles) + 1
    assert not any("value#" in columns for columns in id_shuffles)


def test_match_deliveries_shuffles_and_sorts_events_once(spark, stored_dir):
    raw_df, enriched_df = (
        inputs.records(spark, stored_dir, name) for name in ("upstream", "enriched")
    )
    matched_df = delivery.match_deliveries(
        delivery.build_delivery_events(raw_df, enriched_df)
    )
    plan_nodes = re.findall(
        r"^\(\d+\) (Exchange|Sort)$", explain_plan(matched_df), re.MULTILINE
    )
    assert plan_nodes == ["Exchange", "Sort"]


def test_id_filter_does_not_shuffle_delivered_rows(spark, tmp_path):
    ids_df = spark.range(1000).toDF("message_id")
    delivered_filter = sketches.IdFilter(spark, str(tmp_path))
    delivered_filter.build(ids_df.where("message_id != 7"))
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        missing_df = delivered_filter.absent(ids_df)
        assert not shuffled_columns(missing_df) and missing_df.collect() == [(7,)]


def test_lag_history_lookups_scale_linearly_with_days(spark, monkeypatch):
    num_days = 100
    original_with_backlog = consumers.with_backlog
    lookup_counts = []
    records_df = spark.range(10 * num_days).selectExpr(
        "0L AS partition_id",
        "id AS msg_offset",
        "timestamp_seconds(id * 8640) AS msg_ts",
    )
    # The consumer reads at half the producer's rate, so its backlog spans more and more full days.
    commits_df = records_df.selectExpr(
        "'slow' AS group_id",
        "partition_id",
        "msg_offset DIV 2 + 1 AS committed_offset",
        "msg_ts AS commit_ts",
    )

    def with_backlog_spy(positions_df, *args):
        lookup_counts.append(positions_df.count())
        return original_with_backlog(positions_df, *args)

    monkeypatch.setattr(consumers, "with_backlog", with_backlog_spy)
    history = consumers.lag_history(commits_df, records_df).orderBy("msg_day").collect()
    assert [row.backlog for row in history] == list(range(5, 5 * num_days + 1, 5))
    assert sum(lookup_counts) <= 2 * num_days


def test_template_mining_salts_token_joins(spark, monkeypatch):
    monkeypatch.setattr(templates, "checkpointed", lambda df: df)
    templates_df = templates.learn_templates(
        spark.range(3).selectExpr("concat('a ', id) AS pattern")
    )
    raw_join_keys = re.findall(
        r"Join \[(.*?)\]", templates_df._jdf.queryExecution().sparkPlan().toString()
    )
    join_keys = {re.sub(r"#\d+", "", columns) for columns in raw_join_keys}
    assert {"shape, place, word, _salt", "family, place, _salt"} <= join_keys
    assert "shape, place, word" not in join_keys
