"""Test iterative, sketch-based and model-based operators on inputs with known results."""

import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from msgflow.operators import (
    chains,
    enrichment,
    forecast,
    profiles,
    sketches,
    templates,
)
from msgflow.sources.tables import from_rows
from tests.compare import to_sorted_rows
from tests.samples import make_records_df, make_record


def table(spark, rows, schema_ddl):
    return from_rows(spark, rows, StructType.fromDDL(schema_ddl))


def test_resolve_chains_matches_sequential_traversal(spark):
    rng = random.Random(8)
    links = {
        n: (
            n + 1
            if rng.random() < 0.8
            else rng.choice([None, n, 50, rng.randrange(700)])
        )
        for n in range(-40, 600)
    }
    links.update({n: n - 1 for n in range(1000, 1300)})

    def traverse(node):
        for hops in range(len(links)):
            if links[node] not in links:
                return node, hops, False
            node = links[node]
        return None, None, True

    links_df = table(spark, links.items(), "message_id bigint, target bigint")
    actual = to_sorted_rows(chains.resolve_chains(links_df, block_bits=2))
    assert actual == [(node, *traverse(node)) for node in links]


@pytest.mark.parametrize("spacing", [1, 22, 1_000_003, 10**14])
def test_id_filter_is_compact_and_has_no_false_negatives(spark, tmp_path, spacing):
    ids_df = spark.range(-30_000, 30_000).select(
        "id", (col("id") * spacing).alias("message_id")
    )
    id_filter = sketches.IdFilter(spark, str(tmp_path))
    id_filter.build(ids_df.where("id % 3 != 0"))
    absent_df = id_filter.absent(ids_df)
    assert absent_df.where("id % 3 != 0").isEmpty()
    assert absent_df.count() == 20_000
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 40_000 * 8 * 0.8
    )


def test_forecast_learns_weekly_seasonality_and_is_robust_to_spike(spark):
    monday_epoch_hour = 4 * 24

    def simulate_volume(hour):
        day, spike = hour // 24, 5000 * (hour == 60)
        return (100 + 20 * (hour % 24)) // (4 if day % 7 >= 5 else 1) + spike

    hourly_counts = [
        (monday_epoch_hour + hour, simulate_volume(hour)) for hour in range(21 * 24)
    ]
    train_df, holdout_df = forecast.split_holdout(
        table(spark, hourly_counts, "hour bigint, records bigint")
    )
    assert (train_df.count(), holdout_df.count()) == (20 * 24, 24)
    errors = forecast.compute_mean_absolute_errors(
        forecast.predict(forecast.fit(train_df), holdout_df)
    ).first()
    assert errors.forecast_error < 0.6 * errors.baseline_error


def test_next_day_forecast_covers_all_hours_with_short_history(spark, tmp_path):
    records_df = make_records_df(
        spark, [make_record(n, seconds=n * 1200) for n in range(18)]
    )
    rows = forecast.next_day(records_df, str(tmp_path)).collect()
    assert [(row.baseline, row.forecast) for row in rows] == [(3, 3)] * 24


def test_profiles_separate_clusters_and_assign_unseen_senders(spark):
    rng = random.Random(4)
    base_features = [(0.0, 0.0, 1.4), (0.0, 1.0, 2.0), (0.0, 1.0, 4.0), (0.9, 0.0, 1.4)]
    schema_ddl = "habit int, bad_share double, extra_share double, log_size double"
    senders = [
        (label, *(feature + rng.random() / 20 for feature in features))
        for label, features in enumerate(base_features)
        for _ in range(50)
    ]
    centroids = profiles.fit_centroids(table(spark, senders[::2], schema_ddl))
    assigned_df = profiles.assign_profiles(
        table(spark, senders[1::2], schema_ddl), centroids
    )
    pairs = to_sorted_rows(assigned_df.select("profile_no", "habit").distinct())
    assert [profile for profile, _ in pairs] == [0, 1, 2, 3]


def test_templates_keep_constant_tokens_and_mask_variable_tokens(spark):
    # Synthetic error messages.
    patterns_by_template = {
        "writer <*> restarted": [
            f"writer {name} restarted" for name in ("a", "bo", "ключ")
        ],
        "reader <*> stalled": [
            f"reader {name} stalled" for name in ("c", "d", "e", "f")
        ],
        "timeout after # ms": ["timeout after # ms", "timeout after -# ms"],
        "disk is full": ["disk is full"],
        "???": ["???"],
    }
    expected = sorted(
        (pattern, template)
        for template, patterns in patterns_by_template.items()
        for pattern in patterns
    )
    patterns_df = table(
        spark, [[pattern] for pattern, _ in expected * 2], "pattern string"
    )
    assert to_sorted_rows(templates.learn_templates(patterns_df)) == expected


@pytest.mark.parametrize(
    ("payloads", "expected"),
    [
        (
            ['[{"message_id": 1}, {"message_id": 2}]', None, " "],
            [
                '{"message_id":1,"is_even":false,"next_message_id":2}',
                '{"message_id":2,"is_even":true,"next_message_id":3}',
            ],
        ),
        (
            ['{"message_id": 2, "n": 1}', '{"message_id": 2.5, "n": "x"}'],
            [
                '{"message_id":2.0,"n":"1","is_even":true,"next_message_id":3.0}',
                '{"message_id":2.5,"n":"x","is_even":false,"next_message_id":3.5}',
            ],
        ),
        (
            ['{"Message_ID": 2}', "no object"],
            [
                '{"Message_ID":2,"is_even":false}',
                '{"_corrupt_record":"no object","is_even":false}',
            ],
        ),
        (
            ['{"message_id": "10000000000000001"}'],
            [
                '{"message_id":"10000000000000001","is_even":true,"next_message_id":1.0E16}'
            ],
        ),
    ],
    ids=[
        "arrays are unpacked",
        "mixed types widen",
        "a batch without ids",
        "text ids are rounded",
    ],
)
def test_enrichment_with_inferred_schema(spark, payloads, expected):
    batch_df = make_records_df(spark, [make_record(0, payload) for payload in payloads])
    assert [
        row.value for row in enrichment.enrich_inferred(batch_df).collect()
    ] == expected
