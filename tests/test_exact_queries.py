"""Test each deterministic query against its reference SQL."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col

from msgflow.plans import catalog, flow, recovery, repairs
from tests.compare import assert_matches_sql, to_sorted_rows, run_sql

SHARED_STATEMENTS = {
    "stream_counts": flow.PARITY_TOTALS_SQL,
    "stream_copy_stop_file": recovery.COPIED_PAYLOADS_SQL,
    "stream_copy_shutdown": recovery.COPIED_PAYLOADS_SQL,
}

STATEMENTS = {
    name: statement
    for name, query in catalog.QUERIES.items()
    if name != "stream_enrich"
    and (
        statement := SHARED_STATEMENTS.get(
            name, query.__globals__.get(f"{name.upper()}_SQL")
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        catalog.QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (flow.stream_enrich, flow.STREAM_ENRICH_SQL),
        (recovery.stream_group_takeover, recovery.GROUP_TAKEOVER_MESSAGES_SQL),
        (repairs.redeliver_lost_messages, repairs.REDELIVERED_MESSAGES_SQL),
    ],
    ids=["stream", "takeover", "redelivery"],
)
def test_enriched_messages_match_reference_sql_as_json(
    spark, data_dir, query, statement
):
    def count_normalised_rows(rows):
        value_idx = result_df.columns.index("value")
        return Counter(
            (
                *row[:value_idx],
                json.dumps(json.loads(row[value_idx]), sort_keys=True),
                *row[value_idx + 1 :],
            )
            for row in to_sorted_rows(rows)
        )

    result_df = query(spark, data_dir)
    expected = run_sql(statement, data_dir)
    assert result_df.columns == expected.column_names
    assert count_normalised_rows(result_df) == count_normalised_rows(expected)


@pytest.mark.parametrize("query", [flow.stream_append, flow.append_backfill])
def test_appended_columns_match_reference_sql_and_json_payload(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert_matches_sql(
        result_df.drop("rand_value", "value"), flow.APPEND_FIXED_COLUMNS_SQL, data_dir
    )
    for row in result_df.collect():
        fields = {
            name: row[name] for name in result_df.columns[:-1] if row[name] is not None
        }
        assert row.value == json.dumps(fields, separators=(",", ":"))
        assert 0 <= row.rand_value <= 99


def test_end_to_end_flow_matches_reference_sql(spark, data_dir):
    result_df = flow.message_flow_end_to_end(spark, data_dir)
    assert_matches_sql(
        result_df.drop("rand_value"), flow.FLOW_FIXED_COLUMNS_SQL, data_dir
    )
    assert (
        result_df.where(col("rand_value").between(0, 99)).count() == result_df.count()
    )
