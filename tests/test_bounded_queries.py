"""Test approximate and model-based queries against exact results, within error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product
from statistics import fmean

import pytest

from msgflow.plans import estimates, flow, live, payloads, traffic
from tests.compare import assert_matches_sql, to_sorted_rows, run_sql
from tests.samples import make_records_df, make_record


def test_approx_distinct_ids_are_within_five_percent(spark, data_dir):
    actual = to_sorted_rows(estimates.approx_distinct_ids(spark, data_dir))
    exact = to_sorted_rows(run_sql(estimates.DISTINCT_IDS_SQL, data_dir))
    for (*period, estimate), (*expected_period, exact_count) in zip(
        actual, exact, strict=True
    ):
        assert period == expected_period
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_payload_size_quantiles_are_within_rank_error(spark, data_dir):
    actual = to_sorted_rows(estimates.approx_payload_sizes(spark, data_dir))
    sizes = dict(to_sorted_rows(run_sql(estimates.PAYLOAD_SIZES_SQL, data_dir)))
    assert [row[:2] for row in actual] == list(product(sizes, (500, 900, 990, 999)))
    for topic, permille, size, count, max_size in actual:
        assert (count, max_size) == (len(sizes[topic]), sizes[topic][-1])
        min_rank = bisect_left(sizes[topic], size) + 1
        max_rank = bisect_right(sizes[topic], size)
        tolerance = 0.0005 * count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance


def test_undelivered_ids_have_no_false_positives_and_few_false_negatives(
    spark, data_dir
):
    actual = to_sorted_rows(estimates.approx_undelivered_ids(spark, data_dir))
    exact = to_sorted_rows(run_sql(estimates.UNDELIVERED_IDS_SQL, data_dir))
    assert set(actual) <= set(exact)
    assert 0 <= len(exact) - len(actual) <= max(5, 0.02 * len(exact))


def test_sampled_parity_estimates_are_within_tolerance(spark, data_dir):
    actual = to_sorted_rows(estimates.sampled_parity_estimate(spark, data_dir))
    [exact] = to_sorted_rows(run_sql(estimates.ROWS_PER_PARITY_SQL, data_dir))
    assert [row[0] for row in actual] == ["even", "odd", "unflagged"]
    for (_, sample_count, estimate), exact_count in zip(actual, exact, strict=True):
        assert estimate == 10 * sample_count
        assert abs(estimate - exact_count) <= 30 + 15 * math.sqrt(exact_count)


def test_all_hot_keys_are_detected_with_bounded_count_error(spark, data_dir):
    actual = dict(to_sorted_rows(live.stream_approx_hot_keys(spark, data_dir)))
    exact = dict(to_sorted_rows(run_sql(live.ROWS_PER_KEY_SQL, data_dir)))
    keyed_row_count = sum(exact.values())
    assert {
        key for key, count in exact.items() if count >= 0.005 * keyed_row_count
    } <= set(actual)
    for key, estimate in actual.items():
        assert exact[key] >= 0.003 * keyed_row_count
        assert abs(estimate - exact[key]) <= 0.001 * keyed_row_count


def test_closed_windows_include_all_on_time_rows(spark, data_dir):
    actual = to_sorted_rows(live.stream_closed_windows(spark, data_dir))
    bounds = {
        row[0]: row[1:]
        for row in to_sorted_rows(run_sql(live.CLOSED_WINDOW_BOUNDS_SQL, data_dir))
    }
    hours = [row[0] for row in actual]
    assert len(hours) == len(set(hours))
    required_hours = {
        hour for hour, (lower, _, is_due) in bounds.items() if is_due and lower[0]
    }
    assert required_hours <= set(hours)
    for hour, *counts in actual:
        lower, upper, _ = bounds[hour]
        assert all(
            low <= n <= high for low, n, high in zip(lower, counts, upper, strict=True)
        )


def test_forecast_error_is_comparable_to_baseline(spark, data_dir):
    result_df = traffic.traffic_forecast(spark, data_dir)
    assert_matches_sql(
        result_df.drop("forecast"), traffic.FORECAST_BASELINE_SQL, data_dir
    )
    rows = result_df.collect()
    assert all(math.isfinite(row.forecast) and row.forecast >= 0 for row in rows)
    forecast_mae = sum(abs(row.forecast - row.actual) for row in rows) / 24
    assert (
        forecast_mae
        <= 1 + 1.25 * sum(abs(row.baseline - row.actual) for row in rows) / 24
    )


def test_outlook_covers_day_after_last_message(spark, data_dir):
    result_df = traffic.traffic_outlook(spark, data_dir)
    assert_matches_sql(
        result_df.drop("forecast"), traffic.OUTLOOK_BASELINE_SQL, data_dir
    )
    assert all(
        math.isfinite(row.forecast) and row.forecast >= 0 for row in result_df.collect()
    )


def test_senders_are_assigned_to_nearest_centroid(spark, data_dir):
    result_df = traffic.sender_profiles(spark, data_dir)
    assert_matches_sql(
        result_df.drop("profile_no"), traffic.SENDER_HABITS_SQL, data_dir
    )
    clusters = defaultdict(list)
    for _, *point, profile in to_sorted_rows(result_df):
        clusters[profile].append(tuple(point))
    assert set(clusters) == set(
        range(min(4, len({p for points in clusters.values() for p in points})))
    )
    centroids = {
        profile: [*map(fmean, zip(*points, strict=True))]
        for profile, points in clusters.items()
    }
    for profile, points in clusters.items():
        for point in points:
            min_distance = min(
                math.dist(point, centroid) for centroid in centroids.values()
            )
            assert math.dist(point, centroids[profile]) <= min_distance + 1e-9


def test_mined_templates_cover_all_malformed_records(spark, data_dir):
    templates = payloads.malformed_template_mining(spark, data_dir).collect()
    patterns = run_sql(payloads.MALFORMED_PATTERNS_SQL, data_dir)
    assert sum(template.patterns for template in templates) == patterns.num_rows
    assert sum(template.records for template in templates) == sum(
        patterns["records"].to_pylist()
    )


def test_inferred_enrichment_derives_parity_from_widened_id(spark, data_dir, empty_dir):
    messages = flow.stream_enrich_inferred_types(spark, data_dir).collect()
    assert bool(messages) == (data_dir != empty_dir)
    for message in messages:
        assert message.is_even is not None
        if message.next_message_id is not None:
            id_type = int if message.id_kind == "bigint" else float
            assert id_type(message.next_message_id) == id_type(message.message_id) + 1
            assert message.is_even == (id_type(message.message_id) % 2 == 0)


@pytest.mark.parametrize("files", [1, 4])
def test_types_are_inferred_per_day_regardless_of_file_layout(spark, tmp_path, files):
    ids = [1, 2, 3, "4"]
    rows = [
        make_record(n, {"message_id": ids[n]}, seconds=n // 2 * 86_400)
        for n in range(4)
    ]
    make_records_df(spark, rows).repartition(files).write.parquet(
        f"{tmp_path}/inbound_records.parquet"
    )
    result_df = flow.stream_enrich_inferred_types(spark, str(tmp_path)).select(
        "message_id", "id_kind"
    )
    assert to_sorted_rows(result_df) == [
        ("1", "bigint"),
        ("2", "bigint"),
        ("3", "string"),
        ("4", "string"),
    ]
