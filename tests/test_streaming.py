"""Micro-batch tests for streaming jobs: shutdown, failures, restarts and out-of-order data."""

import os
import signal
from dataclasses import replace
from datetime import datetime
from functools import partial
from threading import Timer

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    assert_true,
    col,
    explode,
    expr,
    input_file_name,
    lit,
    udf,
    when,
)

from msgflow import session
from msgflow.functions.clock import DAY
from msgflow.sinks.tables import AppendTable, BucketedTable, open_snapshot
from msgflow.sinks.writers import FolderClientOutput
from msgflow.sources import topics
from msgflow.streaming import catch_up, counters, flow, landing, relays, senders, watch
from msgflow.streaming.control import Shutdown, StopFile, supervise
from msgflow.streaming.feed import Feed
from msgflow.streaming.runs import StreamRun, computed_once
from tests.compare import to_sorted_rows
from tests.samples import (
    timestamp_at,
    append_to_topic,
    enriched,
    make_records_df,
    read_message_ids,
    make_numbered_records,
    read_payloads,
    make_record,
)


def naive_timestamp_at(seconds: float) -> datetime:
    return timestamp_at(seconds).replace(tzinfo=None)


def test_stream_run_rejects_invalid_settings():
    with pytest.raises(ValueError, match="earliest or latest"):
        StreamRun("anywhere", start="middle")
    with pytest.raises(ValueError, match="at least 1"):
        StreamRun("anywhere", batch_limit=0)


def test_enrich_trigger_interval_defaults_to_ten_seconds(new_topic, run):
    query = flow.start_enrich(
        new_topic("raw"), [new_topic("out")], replace(run, drain=False)
    )
    assert query._jsq.streamingQuery().trigger().intervalMs() == 10_000
    query.stop()


def test_enrich_writes_nothing_for_empty_batch(new_topic, run):
    output = new_topic("enriched")
    query = flow.start_enrich(append_to_topic(new_topic("raw"), []), [output], run)
    query.awaitTermination()
    assert query.lastProgress.sources[0].endOffset != "None"
    assert output.folder.segments() == []


def test_enrich_recovers_from_crash_between_sink_writes(
    new_topic, run, crash_and_restart
):
    source, primary, manual = map(new_topic, ("raw", "primary", "manual"))
    for ids in ([1, 1], [2], [3]):
        append_to_topic(source, make_numbered_records(ids))
    outputs = [primary, FolderClientOutput(manual)]
    crash_and_restart(
        lambda: flow.start_enrich(source, outputs, run).awaitTermination(), 3
    )
    assert read_message_ids(primary) == read_message_ids(manual) == [1, 1, 2, 3]


def test_fan_out_reads_batch_once_and_is_idempotent_on_replay(
    spark, new_topic, run, tmp_path, crash_and_restart
):
    source = new_topic("enriched")
    topic = new_topic("topic")
    queries = []
    payload_table = relays.payload_table(spark, str(tmp_path / "files"))
    for ids in ([1], [2, 3]):
        append_to_topic(source, enriched(ids))

    def run_job():
        queries.append(relays.start_fan_out(source, payload_table, topic, run))
        queries[-1].awaitTermination()

    crash_and_restart(run_job, 1)
    assert (payload_table.read().count(), read_message_ids(topic)) == (3, [1, 2, 3])
    assert queries[-1].lastProgress.numInputRows == 2


def test_appended_messages_keep_their_random_bucket(new_topic, run):
    source = append_to_topic(new_topic("enriched"), enriched(range(50)))
    output = new_topic("appended")
    flow.start_append(source, output, run).awaitTermination()
    initial_payloads = read_payloads(output)
    flow.start_append(
        append_to_topic(source, enriched(range(50))), output, run
    ).awaitTermination()
    assert read_payloads(output)[:50] == initial_payloads != read_payloads(output)[50:]


def test_random_buckets_differ_between_batches(new_topic, run):
    source = new_topic("enriched")
    output = new_topic("appended")
    for _ in range(2):
        append_to_topic(source, enriched(range(50)))
    flow.start_append(source, output, run).awaitTermination()
    buckets = [message["rand_value"] for message in read_payloads(output)]
    assert buckets[:50] != buckets[50:]


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (flow.start_counts, [(1, 2), (2, 2), (3, 3)]),
        (counters.start_unique_counts, [(1, 1), (1, 1), (2, 1)]),
    ],
)
def test_counters_publish_one_snapshot_per_batch_across_restart(
    new_topic, run, crash_and_restart, start, expected
):
    source = new_topic("enriched")
    output = new_topic("snapshots")
    for ids in ([1, 1, 2], [2], [1, 64]):
        append_to_topic(source, enriched(ids))
    crash_and_restart(lambda: start(source, output, run).awaitTermination(), 2)
    assert [tuple(snapshot.values()) for snapshot in read_payloads(output)] == expected


def test_rocksdb_state_is_restored_with_cluster_conf(
    spark, new_topic, run, monkeypatch
):
    source = new_topic("enriched")
    output = new_topic("snapshots")
    monkeypatch.setattr(session, "is_local", lambda _: False)
    with session.settings(spark, session.get_default_conf(spark)):
        for ids in ([1, 2], [3]):
            query = flow.start_counts(
                append_to_topic(source, enriched(ids)), output, run
            )
            query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert read_payloads(output)[-1] == {"even_counter": 1, "odd_counter": 2}


def test_job_failure_stops_entire_flow(new_topic, run, monkeypatch):
    raw, *outputs = map(new_topic, ("raw", "enriched", "appended", "snapshots"))
    monkeypatch.setattr(outputs[-1], "publish", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException, match="division by zero"):
        flow.run_flow(
            append_to_topic(raw, make_numbered_records([1])),
            *outputs,
            replace(run, drain=False),
        )


def test_flow_applies_batch_limit_to_all_jobs(new_topic, run):
    raw, enriched_topic, appended, snapshots = map(
        new_topic, ("raw", "enriched", "appended", "snapshots")
    )
    for ids in ([1], [2], [3]):
        append_to_topic(enriched_topic, enriched(ids))
    flow.run_flow(raw, enriched_topic, appended, snapshots, run)
    assert [len(topic.folder.segments()) for topic in (appended, snapshots)] == [3, 3]


def test_get_latest_snapshot_handles_clock_moving_backward(spark):
    snapshots = [
        make_record(n, {"even_counter": 1, "odd_counter": n}, seconds=-n)
        for n in range(3)
    ]
    assert flow.get_latest_snapshot(make_records_df(spark, snapshots)).first()[:2] == (
        1,
        2,
    )


def test_stop_file_applies_to_one_run_unless_touched_again(
    spark, new_topic, run, tmp_path
):
    path = tmp_path / "stop"
    stop_file = StopFile(spark, str(path), run)
    assert not stop_file()
    query = relays.start_copy(
        new_topic("raw"), new_topic("copy"), replace(run, drain=False)
    )
    path.touch()
    supervise([query], stop_file)
    assert not query.isActive
    assert path.exists() and not StopFile(spark, str(path), run)()
    os.utime(path, (1, 1))
    assert stop_file()


def test_sigterm_stops_query_without_terminating_process(new_topic, run):
    query = relays.start_copy(
        new_topic("raw"), new_topic("copy"), replace(run, drain=False)
    )
    original_handler = signal.getsignal(signal.SIGTERM)
    with Shutdown().on_signals() as shutdown:
        signal.raise_signal(signal.SIGTERM)
        supervise([query], shutdown)
    assert not query.isActive
    assert signal.getsignal(signal.SIGTERM) == original_handler


def test_interrupted_batch_commits_no_rows_and_is_replayed(new_topic, run):
    source = append_to_topic(new_topic("raw"), make_numbered_records([1, 2]))
    output = new_topic("copy")
    shutdown = Shutdown()

    def publish_during_shutdown(batch_df, label):
        Timer(1, shutdown.request).start()
        sleep_expr = expr("reflect('java.lang.Thread', 'sleep', 60000L)")
        output.publish(batch_df.withColumn("msg_key", sleep_expr), label)

    query = run.each_batch(source.read_stream(run), publish_during_shutdown)
    supervise([query], shutdown)
    assert (query.exception(), read_message_ids(output)) == (None, [])
    relays.start_copy(source, output, run).awaitTermination()
    assert read_message_ids(output) == [1, 2]


def test_supervise_raises_on_query_failure(new_topic, run):
    run = replace(run, drain=False)
    stream_df = append_to_topic(
        new_topic("raw"), make_numbered_records([1])
    ).read_stream(run)
    failing_df = stream_df.where(
        assert_true(col("msg_offset") < 0, "planned failure").isNull()
    )
    with pytest.raises(StreamingQueryException, match="planned failure"):
        supervise([new_topic("copy").publish_stream(failing_df, run)], lambda: False)


def test_copy_defaults_to_latest_and_resumes_from_checkpoint(new_topic, run):
    source = append_to_topic(new_topic("raw + more"), make_numbered_records([1]))
    output = new_topic("copy")
    relays.start_copy(source, output, replace(run, start=None)).awaitTermination()
    for message_id, start in ((2, "latest"), (3, "earliest")):
        append_to_topic(source, make_numbered_records([message_id]))
        relays.start_copy(source, output, replace(run, start=start)).awaitTermination()
    assert read_message_ids(output) == [2, 3]


@pytest.mark.parametrize("unopened_files", [1, 100])
def test_copy_from_latest_reads_new_files_in_existing_partitions(
    spark, new_topic, run, monkeypatch, unopened_files
):
    monkeypatch.setattr(topics, "UNOPENED_FILES", unopened_files)
    source = new_topic("raw")
    output = new_topic("copy")

    def append_record(message_id, day):
        df = make_records_df(spark, make_numbered_records([message_id])).coalesce(1)
        df.write.mode("append").parquet(f"{source.path}/day={day}")

    for message_id in (1, 2, 3):
        append_record(message_id, day=1)
    query = relays.start_copy(source, output, replace(run, start="latest", drain=False))
    append_record(4, day=1)
    query.processAllAvailable()
    query.stop()
    append_record(5, day=1)
    append_record(6, day=2)
    relays.start_copy(source, output, replace(run, start="latest")).awaitTermination()
    assert read_message_ids(output) == [4, 5, 6]


def test_catch_up_reads_incrementally_without_staging_payloads(
    spark, new_topic, tmp_path
):
    source = append_to_topic(new_topic("raw"), make_numbered_records([1, 2, 5]))
    state_dir = tmp_path / "state"
    table = catch_up.batch_table(spark, str(tmp_path / "batches"))
    catch_up.catch_up(source, table, str(state_dir), 2)
    append_to_topic(
        source,
        [
            *make_numbered_records([5, 6]),
            make_record(0, partition=1),
            make_record(4, partition=1),
        ],
    )
    catch_up.catch_up(source, table, str(state_dir), 2)

    expected = [(0, 1, 0), (0, 2, 0), (0, 5, 1), (0, 6, 2), (1, 0, 2), (1, 4, 3)]
    assert to_sorted_rows(table.read().drop("value")) == expected
    assert not any(
        b"message_id" in file.read_bytes() for file in state_dir.rglob("*.parquet")
    )
    with pytest.raises(catch_up.OutOfOrderOffsets):
        catch_up.catch_up(
            append_to_topic(source, make_numbered_records([3])),
            table,
            str(state_dir),
            2,
        )


def test_catch_up_publishes_all_batches_in_one_write_per_run(
    spark, new_topic, tmp_path
):
    offsets = [0, 1, 1022, 1023, 1024, 1025, 5000, 2**40, 2**40 + 1, 2**50]
    source = append_to_topic(
        new_topic("raw"), [make_record(offset, seconds=0) for offset in offsets] * 2
    )
    table = catch_up.batch_table(spark, str(tmp_path / "batches"))
    for _ in range(2):
        catch_up.catch_up(source, table, str(tmp_path / "state"), 3)

    expected = [(0, offset, index // 3) for index, offset in enumerate(offsets)]
    assert to_sorted_rows(table.read().drop("value")) == expected
    assert len([*tmp_path.glob("batches/[0-9]*")]) == 1


def test_catch_up_respects_batch_limit_across_restart(
    spark, new_topic, tmp_path, crash_and_restart
):
    records = [make_record(n * 3, partition=p) for n in range(5) for p in (1, 0)]
    source = append_to_topic(new_topic("raw"), records[::-1] * 2)
    table = catch_up.batch_table(spark, str(tmp_path / "batches"))
    crash_and_restart(
        lambda: catch_up.catch_up(source, table, str(tmp_path / "state"), 3), 2
    )
    assert [row[-1] for row in to_sorted_rows(table.read())] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        2,
        3,
    ]


@pytest.fixture
def table_after(spark, new_topic, run, tmp_path, crash_and_restart):
    """Provide a helper that runs a job, replays its second batch and returns the output rows."""

    def run_batches(start_query, open_table, *batches, **options):
        source = new_topic("source")
        table = open_table(spark, str(tmp_path / "table"))
        for records in batches:
            append_to_topic(source, records)
        crash_and_restart(
            lambda: start_query(source, table, run, **options).awaitTermination(), 2
        )
        return to_sorted_rows(table.read())

    return run_batches


def test_stale_record_does_not_overwrite_newer_value_or_tombstone(table_after):
    rows = table_after(
        senders.start_latest_by_key,
        senders.latest_table,
        [make_record(5, "new", key="kept"), make_record(1, "here", key="gone")],
        [make_record(6, None, key="gone")],
        [
            make_record(2, "old", key="kept", seconds=99),
            make_record(3, "back", key="gone"),
        ],
    )
    assert rows == [(0, "kept", 5, naive_timestamp_at(0), "new")]


def test_late_record_merges_two_bursts(table_after):
    rows = table_after(
        senders.start_sender_bursts,
        senders.burst_table,
        [
            make_record(0, "a", key="k", seconds=100),
            make_record(1, "a", key="k", seconds=1900.000001),
        ],
        [make_record(2, "a", key="k", seconds=1300)],
        [
            make_record(3, "a", key="k", seconds=700),
            make_record(4, None, key="k", seconds=50),
        ],
    )
    isolated_ts = naive_timestamp_at(1900.000001)
    assert rows == [
        ("k", naive_timestamp_at(50), naive_timestamp_at(1300), 4, 3),
        ("k", isolated_ts, isolated_ts, 1, 1),
    ]


def test_burst_extends_across_day_boundaries_in_both_directions(table_after):
    day_seconds = 86_400
    batches = (
        [make_record(0, "a", key="k", seconds=days * day_seconds)]
        for days in (0.5, 1.5, -0.5, 9)
    )
    rows = table_after(
        senders.start_sender_bursts, senders.burst_table, *batches, gap_micros=DAY
    )
    assert [row[1:4] for row in rows] == [
        (
            naive_timestamp_at(-0.5 * day_seconds),
            naive_timestamp_at(1.5 * day_seconds),
            3,
        ),
        (naive_timestamp_at(9 * day_seconds), naive_timestamp_at(9 * day_seconds), 1),
    ]


def test_sender_progress_keeps_max_id_after_sequence_reset(table_after):
    rows = table_after(
        senders.start_sender_progress,
        senders.progress_table,
        [make_record(0, {"message_id": 7}, key="k", seconds=1)],
        [make_record(2, {"message_id": 1}, key="k", seconds=3)],
        [make_record(1, {"message_id": 8}, key="k", seconds=2)],
    )
    assert rows == [("k", 3, naive_timestamp_at(3), 8, 1)]


def test_alerts_count_each_batch_once(table_after):
    batches = (
        make_numbered_records(range(17)),
        [make_record(0, "bad")] * 2,
        [make_record(0, None)],
    )
    rows = table_after(
        counters.start_bad_message_alerts, counters.alert_table, *batches
    )
    assert rows == [
        (naive_timestamp_at(window_start), 20, 3, True)
        for window_start in (-2700, -1800, -900, 0)
    ]


def test_late_record_updates_its_minute_window(table_after):
    even, odd = {"is_even": True}, {"is_even": "no"}
    rows = table_after(
        counters.start_minute_counts,
        counters.minute_table,
        [make_record(0, even)],
        [make_record(1, even, seconds=864_000)],
        [make_record(2, odd, seconds=59), make_record(3, None)],
    )
    assert rows == [
        (naive_timestamp_at(0), 1, 1, 1),
        (naive_timestamp_at(864_000), 1, 0, 0),
    ]


def test_late_record_does_not_update_closed_hourly_window(table_after):
    batches = (
        [make_record(0, {"is_even": True}, seconds=s)]
        for s in (4100, 3599, 4300, 4400, 5)
    )
    rows = table_after(
        counters.start_closed_hours, counters.closed_hour_table, *batches
    )
    assert rows == [(naive_timestamp_at(0), 1, 1, 0)]


def test_hot_key_is_not_evicted_by_many_rare_keys(table_after):
    def make_batch(batch_id, hot_count):
        keys = ["hot"] * hot_count + [f"{batch_id}-{n}" for n in range(300 - hot_count)]
        return [make_record(0, key=key) for key in keys]

    batches = [make_batch(0, 1), make_batch(1, 100), make_batch(2, 0)]
    [(key, estimate)] = table_after(
        senders.start_hot_keys, senders.hot_key_table, *batches, share=0.1, counters=20
    )
    assert key == "hot"
    assert 101 - 900 / 21 <= estimate <= 101


def test_deliveries_are_matched_regardless_of_arrival_order(
    spark, new_topic, run, tmp_path
):
    raw = new_topic("raw")
    enriched_topic = new_topic("enriched")
    table = watch.answer_table(spark, str(tmp_path / "table"))

    def process_messages(topic, *messages):
        append_to_topic(
            topic,
            [make_record(o, {"message_id": n}, seconds=s) for o, n, s in messages],
        )
        watch.start_delivery_monitor(raw, enriched_topic, table, run).awaitTermination()
        return to_sorted_rows(table.read().drop("partition_id", "msg_offset"))

    assert (
        process_messages(enriched_topic, (0, 1, 1199), (1, 1, 1199.000001), (2, 1, 598))
        == []
    )
    assert process_messages(raw, (0, 1, 599), (1, 2, 0)) == [
        (1, 1, naive_timestamp_at(1199)),
        (2, 0, None),
    ]
    updated_rows = process_messages(
        enriched_topic, (3, 2, 600), (4, 1, 599), (0, 1, 1199)
    )
    assert updated_rows == [
        (1, 2, naive_timestamp_at(599)),
        (2, 1, naive_timestamp_at(600)),
    ]


def test_routing_recovers_from_crash_between_sink_writes(
    new_topic, run, crash_and_restart
):
    source = new_topic("enriched")
    outputs = {name: new_topic(name) for name in relays.ROUTES}
    append_to_topic(
        append_to_topic(source, enriched([1, 2])),
        [*enriched([3, 4]), *make_numbered_records([5])],
    )
    crash_and_restart(
        lambda: relays.start_routing(source, outputs, run).awaitTermination(), 4
    )
    assert [read_message_ids(output) for output in outputs.values()] == [
        [2, 4],
        [1, 3],
        [5],
    ]


def test_validation_recovers_from_crash_between_sink_writes(
    spark, new_topic, run, tmp_path, crash_and_restart
):
    source = append_to_topic(new_topic("enriched"), enriched([1]))
    append_to_topic(source, [*enriched([2]), make_record(3, "?")])
    typed = relays.typed_table(spark, str(tmp_path / "typed"))
    quarantine = relays.quarantine_table(spark, str(tmp_path / "quarantine"))
    crash_and_restart(
        lambda: relays.start_validation(
            source, typed, quarantine, run
        ).awaitTermination(),
        3,
    )
    assert to_sorted_rows(typed.read()) == [(0, 1, 1, False, 2), (0, 2, 2, True, 3)]
    assert to_sorted_rows(quarantine.read()) == [
        (0, 3, "malformed", None, None, None, "?")
    ]


def test_fan_in_publishes_only_first_occurrence_of_each_payload(
    spark, new_topic, run, tmp_path, crash_and_restart
):
    primary, manual, output = map(new_topic, ("primary", "manual", "merged"))
    seen_table = relays.sighting_table(spark, str(tmp_path / "seen"))

    def run_job():
        relays.start_fan_in(primary, manual, output, seen_table, run).awaitTermination()

    append_to_topic(primary, [*make_numbered_records([1, 1, 2]), make_record(9, None)])
    run_job()
    assert read_message_ids(output) == [1, 2]
    append_to_topic(
        append_to_topic(manual, make_numbered_records([2, 3])),
        make_numbered_records([3]),
    )
    crash_and_restart(run_job, 1)
    assert read_message_ids(output) == [1, 2, 3]
    assert [origin for _, origin in to_sorted_rows(seen_table.read())] == [
        "primary",
        "both",
        "manual",
    ]


@pytest.mark.parametrize("max_columns", [100, 2])
def test_landing_table_evolves_schema_without_data_loss(
    spark, new_topic, run, tmp_path, crash_and_restart, max_columns
):
    source = append_to_topic(
        new_topic("raw"),
        [make_record(0, {"n": 1, "gone": None}), make_record(1, "plain text")],
    )
    append_to_topic(
        source,
        [make_record(2, {"n": "é🙂", "N": 0.5}), make_record(3, {"n": 2, "a:`b": [1]})],
    )
    table = landing.EvolvingTable(spark, str(tmp_path / "table"), max_columns)
    quarantine = landing.reject_table(spark, str(tmp_path / "quarantine"))

    crash_and_restart(
        lambda: landing.start_landing(
            source, table, quarantine, run
        ).awaitTermination(),
        5,
    )

    assert table.columns()[:2] == [
        ("n_bigint_0", "n", "bigint"),
        ("N_double_1", "N", "double"),
    ]
    typed_df = table.read().select("msg_offset", "n_bigint_0", "N_double_1")
    assert to_sorted_rows(typed_df) == [(0, 1, None), (2, None, 0.5), (3, 2, None)]
    assert to_sorted_rows(table.profile()) == [
        ("N", "double", 1, 2, None, 0.5),
        ("a:`b", "json", 1, 2, None, None),
        ("n", "bigint", 2, 1, 3, None),
        ("n", "string", 1, 2, 2, None),
    ]
    assert to_sorted_rows(quarantine.read().select("value")) == [(b"plain text",)]


def test_landing_materializes_raw_payloads_only_for_rejected_rows(
    spark, new_topic, run, tmp_path, monkeypatch
):
    source = append_to_topic(
        new_topic("raw"), [make_record(0, {"n": 1}), make_record(1, "plain text")]
    )
    materialized_payloads = []
    table = landing.EvolvingTable(spark, str(tmp_path / "table"))
    quarantine = landing.reject_table(spark, str(tmp_path / "quarantine"))

    def spy_computed_once(batch_df):
        materialized_payloads.extend(to_sorted_rows(batch_df.select("value").dropna()))
        return computed_once(batch_df)

    monkeypatch.setattr(landing, "computed_once", spy_computed_once)
    landing.start_landing(source, table, quarantine, run).awaitTermination()

    assert materialized_payloads == [(b"plain text",)]
    assert to_sorted_rows(table.read().select("msg_offset", "n_bigint_0")) == [(0, 1)]
    assert to_sorted_rows(quarantine.read()) == to_sorted_rows(
        source.read().where("msg_offset = 1")
    )


@pytest.fixture
def landed(spark, new_topic, run, tmp_path):
    """Provide a helper that ingests records into an EvolvingTable and reopens it for reading."""

    def ingest(records, max_columns=landing.MAX_COLUMNS):
        table = landing.EvolvingTable(spark, str(tmp_path / "table"), max_columns)
        quarantine = landing.reject_table(spark, str(tmp_path / "quarantine"))
        landing.start_landing(
            append_to_topic(new_topic("raw"), records), table, quarantine, run
        ).awaitTermination()
        return landing.EvolvingTable(spark, str(tmp_path / "table"))

    return ingest


def test_profile_reads_each_row_once(spark, landed, monkeypatch):
    table = landed(make_numbered_records(range(5)))
    original_read = AppendTable.read
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        AppendTable, "read", lambda self: original_read(self).where(count_row_udf())
    )
    assert to_sorted_rows(table.profile()) == [("message_id", "bigint", 5, 0, 10, None)]
    assert rows_read.value == 5


@pytest.mark.parametrize("max_columns", [100, 1, 0])
def test_profile_is_exact_across_typed_columns_and_overflow(landed, max_columns):
    # Synthetic edge-case payloads.
    edge_case = make_record(
        0, '{"n": 9223372036854775807, "x": -1e999, "": "", "on": false, "no": null}'
    )
    assert (
        to_sorted_rows(
            landed([make_record(1), make_record(2, "{}")], max_columns).profile()
        )
        == []
    )
    landed([edge_case, edge_case], max_columns)
    assert to_sorted_rows(
        landed([edge_case, make_record(3, {"on": True, "x": {}})]).profile()
    ) == [
        ("", "string", 3, 2, 0, None),
        ("n", "bigint", 3, 2, 3 * (2**63 - 1), None),
        ("on", "boolean", 4, 1, 1, None),
        ("x", "double", 3, 2, None, float("-inf")),
        ("x", "json", 1, 4, None, None),
    ]


def test_profile_covers_all_columns_of_wide_table(landed):
    table = landed(
        [make_record(0, {f"f{n:02d}": n for n in range(40)}), make_record(1, "{}")]
    )
    assert to_sorted_rows(table.profile()) == [
        (f"f{n:02d}", "bigint", 1, 1, n, None) for n in range(40)
    ]


def test_profile_excludes_column_added_by_failed_write(landed, monkeypatch):
    table = landed([make_record(0, {"n": 1})])
    monkeypatch.setattr(AppendTable, "append", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        landed([make_record(1, {"later": 1})])
    assert len(table.columns()) == 2
    assert to_sorted_rows(table.profile()) == [("n", "bigint", 1, 0, 1, None)]


def test_feed_splits_large_batch_into_files_for_parallel_reads(spark, tmp_path):
    template_df = (
        make_records_df(spark, make_numbered_records([1]))
        .drop("msg_offset")
        .coalesce(1)
    )
    records_df = template_df.withColumn(
        "msg_offset", explode(expr("sequence(1L, 250000L)"))
    )
    feed = Feed(spark, str(tmp_path)).load(records_df, lit(0))
    feed.release(0)
    rows_per_file = [
        count
        for _, count in feed.topic.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 250_000 and max(rows_per_file) <= 100_000


def test_unique_counts_look_up_only_ids_in_current_batch(new_topic, run):
    source = append_to_topic(
        append_to_topic(new_topic("enriched"), enriched(range(3000))),
        enriched([5, 9000]),
    )
    output = new_topic("snapshots")
    counters.start_unique_counts(source, output, run).awaitTermination()
    totals = open_snapshot(source.spark, run.state_path("totals"))
    assert to_sorted_rows(totals.read()) == [(1501, 1500, 3000 + 2)]


@pytest.fixture
def state_rows_opened(monkeypatch):
    """Record the total row count of the files scanned by each BucketedTable read."""
    original_scan = BucketedTable._scan_parts
    row_counts = []

    def spy_scan_parts(table, parts):
        row_counts.append(original_scan(table, parts).count())
        return original_scan(table, parts)

    monkeypatch.setattr(BucketedTable, "_scan_parts", spy_scan_parts)
    return row_counts


def noon_messages(days):
    return [
        make_record(day, {"message_id": day}, key="k", seconds=(day + 0.5) * 86_400)
        for day in days
    ]


def test_very_late_delivery_scans_only_matching_event_log_buckets(
    spark, new_topic, run, tmp_path, state_rows_opened
):
    raw = append_to_topic(new_topic("raw"), noon_messages(range(30)))
    enriched_topic = new_topic("enriched")
    table = watch.answer_table(spark, str(tmp_path / "table"))
    watch.start_delivery_monitor(raw, enriched_topic, table, run).awaitTermination()
    append_to_topic(enriched_topic, noon_messages([0, 29]))
    watch.start_delivery_monitor(raw, enriched_topic, table, run).awaitTermination()
    assert state_rows_opened == [30, 4]
    assert to_sorted_rows(
        table.read().where("deliveries = 1").select("message_id")
    ) == [(0,), (29,)]


def test_delivery_monitor_looks_up_only_events_from_previous_batches(
    spark, new_topic, run, tmp_path, monkeypatch
):
    raw = append_to_topic(
        append_to_topic(new_topic("raw"), make_numbered_records([1, 2, 3])),
        make_numbered_records([3, 4]),
    )
    table = watch.answer_table(spark, str(tmp_path / "table"))
    original_join = watch.join_spread
    lookup_row_counts = []

    def spy_join(event_log_df, *args):
        lookup_row_counts.append(event_log_df.count())
        return original_join(event_log_df, *args)

    monkeypatch.setattr(watch, "join_spread", spy_join)
    watch.start_delivery_monitor(
        raw, new_topic("enriched"), table, run
    ).awaitTermination()
    assert lookup_row_counts == [0, 3]
    assert to_sorted_rows(table.read().select("message_id")) == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize("compact_after", [16, 2], ids=["in parts", "merged"])
def test_delivery_monitor_deduplicates_and_drops_rows_missing_id_or_timestamp(
    spark, new_topic, run, tmp_path, monkeypatch, crash_and_restart, compact_after
):
    monkeypatch.setattr(
        watch, "BucketedTable", partial(BucketedTable, compact_after=compact_after)
    )
    raw = new_topic("raw")
    enriched_topic = new_topic("enriched")
    table = watch.answer_table(spark, str(tmp_path / "table"))

    def append_records(topic, *offsets):
        # Inject synthetic nulls: partition at offset 7, timestamp at 8 and payload at 9.
        df = make_records_df(
            spark, [make_record(n, {"message_id": 1}, seconds=n // 2) for n in offsets]
        )
        null_offsets = {"partition_id": 7, "msg_ts": 8, "value": 9}
        nullified_cols = {
            name: when(col("msg_offset") != n, col(name))
            for name, n in null_offsets.items()
        }
        topic.store(df.withColumns(nullified_cols).coalesce(1))

    append_records(raw, 0, 0, 7, 7, 8, 9)
    append_records(enriched_topic, 2, 3, 2, 8, 9)
    append_records(raw, 0, 4, 8)
    append_records(enriched_topic, 3, 7, 7)
    crash_and_restart(
        lambda: watch.start_delivery_monitor(
            raw, enriched_topic, table, run
        ).awaitTermination(),
        3,
    )
    assert to_sorted_rows(table.read()) == [
        (None, 7, 1, 1, naive_timestamp_at(3)),
        (0, 0, 1, 3, naive_timestamp_at(1)),
        (0, 4, 1, 1, naive_timestamp_at(3)),
    ]


def test_very_late_record_scans_only_same_day_bursts(
    spark, new_topic, run, tmp_path, state_rows_opened
):
    source = append_to_topic(
        append_to_topic(new_topic("raw"), noon_messages(range(30))),
        noon_messages([0, 29]),
    )
    table = senders.burst_table(spark, str(tmp_path / "table"))
    senders.start_sender_bursts(source, table, run).awaitTermination()
    assert state_rows_opened == [0, 2]
    assert [row[3] for row in to_sorted_rows(table.read())] == [2, *[1] * 28, 2]
