"""Tests for failed and retried writes to tables, the archive, exports and partition writers."""

import json
from contextlib import contextmanager
from datetime import date
from itertools import count
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, floor, lit
from pyspark.sql.types import StructType

from msgflow.sinks import archive as archive_module
from msgflow.sinks.archive import Archive, CompactionMismatchError
from msgflow.sinks.json_lines import (
    CorruptExportError,
    export_json_lines,
    load_json_lines,
)
from msgflow.sinks.segments import SegmentFolder
from msgflow.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from msgflow.sinks.writers import ClientOutput, FolderClientOutput, RecordFileWriter
from msgflow.sources.paths import SharedPath
from msgflow.sources.tables import from_rows
from msgflow.sources.topics import FolderTopic
from tests.compare import to_sorted_rows
from tests.samples import (
    append_to_topic,
    make_records_df,
    read_message_ids,
    make_numbered_records,
    make_record,
)


@pytest.mark.parametrize(
    ("kind", "write", "expected"),
    [(AppendTable, "append", [(0,), (1,)]), (SnapshotTable, "replace", [(1,)])],
)
def test_writes_are_atomic_and_idempotent(spark, tmp_path, kind, write, expected):
    table = kind(spark, str(tmp_path / "a table, with+signs"), "id bigint")
    assert table.read().isEmpty()
    assert getattr(table, write)(spark.range(0, 1), "first")
    with pytest.raises(PySparkException):
        failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
        getattr(table, write)(failing_df, "second")
    assert to_sorted_rows(table.read()) == [(0,)]
    assert getattr(table, write)(spark.range(1, 2), "second")
    assert not getattr(table, write)(spark.range(5), "first")
    assert to_sorted_rows(table.read()) == expected


def test_segment_listing_refreshes_only_after_another_writer_commits(spark, tmp_path):
    first_writer, second_writer = (
        SegmentFolder(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.segments = Mock(wraps=first_writer.segments)
    for writer, label in (
        (first_writer, "a"),
        (first_writer, "b"),
        (first_writer, "a"),
        (second_writer, "c"),
        (first_writer, "c"),
        (first_writer, "d"),
    ):
        writer.append(lambda _: None, label)
    assert [segment[:2] for segment in second_writer.segments()] == list(
        enumerate("abcd")
    )
    assert first_writer.segments.call_count == 2


@pytest.mark.parametrize("compact_after", [2, 3, 64])
def test_keyed_table_rows_are_independent_of_compaction_frequency(
    spark, tmp_path, compact_after
):
    table = KeyedTable(
        spark, str(tmp_path), "key string, n int", ["key"], compact_after
    )
    schema = StructType.fromDDL("key string, n int, deleted boolean")
    batches = [
        [("a", 1, False), ("b", 1, False), (None, 1, False)],
        [("a", None, False), ("b", 2, True), ("c", 2, False)],
        [("c", 3, True), (None, 3, False)],
        [("b", 4, False)],
    ]
    for batch_id in (0, 1, 2, 3, 1):
        table.upsert(from_rows(spark, batches[batch_id], schema), str(batch_id))
    assert to_sorted_rows(table.read()) == [(None, 3), ("a", None), ("b", 4)]
    assert bool(table.superseded()) == (compact_after < 64)


def test_compaction_merges_only_newest_parts_of_changed_bucket(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id long", ["id"], 2, bucket=floor(col("id") / 10)
    )
    table.upsert(spark.range(20))
    unchanged_files = table.read([1]).inputFiles()
    for _ in range(3):
        table.upsert(spark.range(1))
    [compacted_file] = table.read([0]).inputFiles()
    for deleted_id in (3, 4):
        table.upsert(
            spark.range(deleted_id, deleted_id + 1).withColumn("deleted", lit(True))
        )

    assert table.read([1]).inputFiles() == unchanged_files
    assert len(files := table.read([0]).inputFiles()) == 2 and compacted_file in files
    assert to_sorted_rows(table.read()) == [(n,) for n in range(20) if n not in (3, 4)]


def count_files_per_day(base_dir):
    return [
        len([*day_dir.rglob("*.parquet")])
        for day_dir in sorted(base_dir.glob("archive/msg_day=*"))
    ]


@pytest.fixture
def archived(spark, new_topic, run, tmp_path):
    """Return a two-day archive of three overlapping batches and a function that appends a batch."""
    source = new_topic("source")
    archive = Archive(spark, str(tmp_path / "archive"))

    def append_batch(rows):
        append_to_topic(source, rows)
        archive.append_stream(source.read_stream(run), run).awaitTermination()

    for start_offset in (0, 20, 40):
        append_batch(
            [
                make_record(n, "same", seconds=n % 2 * 86400)
                for n in range(start_offset, start_offset + 30)
            ]
        )
    return archive, append_batch


def test_compaction_deduplicates_and_rewrites_only_changed_days(
    spark, archived, tmp_path
):
    archive, append_batch = archived
    distinct_rows = to_sorted_rows(archive.read().distinct())
    assert archive.compact() == [date(2025, 3, 3), date(2025, 3, 4)]
    assert to_sorted_rows(archive.read()) == distinct_rows
    assert count_files_per_day(tmp_path) == [1, 1]
    path = str(tmp_path / "archive")
    other_reader_counts = (
        spark.read.parquet(path).count(),
        FolderTopic(spark, path).read().count(),
    )
    assert {*other_reader_counts, pq.read_table(path).num_rows} == {len(distinct_rows)}
    assert archive.compact() == []

    append_batch([make_record(0, "same"), make_record(100, "late")])
    assert archive.compact(target_bytes=1500) == [date(2025, 3, 3)]
    assert count_files_per_day(tmp_path)[0] > 1
    assert archive.read().count() == len(distinct_rows) + 1
    assert archive.read([date(2025, 3, 4)]).count() == 35


def test_compaction_mismatch_leaves_archive_unchanged(archived, monkeypatch, tmp_path):
    archive, _ = archived
    original_file_counts = count_files_per_day(tmp_path)
    original_join = archive_module.join_lookup
    monkeypatch.setattr(
        archive_module, "join_lookup", lambda *args: original_join(*args).limit(69)
    )
    with pytest.raises(CompactionMismatchError):
        archive.compact()
    assert count_files_per_day(tmp_path) == original_file_counts
    assert archive.read().count() == 90


def test_day_filter_prunes_partitions(archived, tmp_path):
    # Corrupt the first day's files so that the query fails if it opens any of them.
    for file in tmp_path.glob("archive/msg_day=2025-03-03/*/*.parquet"):
        file.write_text("not Parquet")
    assert archived[0].read().where("msg_day = DATE '2025-03-04'").count() == 45


@contextmanager
def interrupted_at_move(number, monkeypatch):
    """Inject an OSError before the nth move of a day's part and assert that the block raises it."""
    original_publish_as = SharedPath.publish_as
    move_counter = count(1)

    def failing_publish_as(source, target):
        if "part=" in target.name and next(move_counter) == number:
            raise OSError("interrupted")
        original_publish_as(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(SharedPath, "publish_as", failing_publish_as)
        yield


@pytest.mark.parametrize("move", [1, 3, 5])
def test_interrupted_writes_do_not_lose_or_duplicate_records(
    spark, tmp_path, monkeypatch, move
):
    archive = Archive(spark, str(tmp_path / "archive"))
    batches = [
        make_records_df(spark, [make_record(n), make_record(n + 1, seconds=86400)])
        for n in (0, 2)
    ]
    archive.append(batches[0], "first")
    with interrupted_at_move(2, monkeypatch):
        archive.append(batches[1], "second")
    assert archive.read().count() == 2
    archive.append(batches[1], "second")
    with interrupted_at_move(move, monkeypatch):
        archive.compact()
    assert to_sorted_rows(archive.read().select("msg_offset")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    archive.compact()
    assert (
        count_files_per_day(tmp_path),
        pq.read_table(tmp_path / "archive").num_rows,
    ) == ([1, 1], 4)


@pytest.mark.parametrize(
    ("extra_line", "message"),
    [
        (
            '{"partition_id":0,"msg_offset":9,"msg_ts":"2025-03-03T00:00:00.000000Z"}',
            "exported 3",
        ),
        ('{"partition_id":0,"msg_offs', "FAILED_READ_FILE|MALFORMED"),
    ],
)
def test_load_rejects_corrupt_export(spark, tmp_path, extra_line, message):
    export_dir = tmp_path / "lines"
    assert (
        export_json_lines(
            make_records_df(spark, make_numbered_records(range(3))), str(export_dir)
        )
        == 3
    )
    (export_dir / "stray.json").write_text(extra_line)
    with pytest.raises(Exception, match=message):
        load_json_lines(spark, str(export_dir))


def test_load_rejects_incomplete_export(spark, tmp_path):
    with pytest.raises(CorruptExportError, match="did not finish"):
        load_json_lines(spark, str(tmp_path))


def recording_writer_factory(log_dir):
    """Return a writer class that logs its calls to a file and raises on the payload "bad"."""

    class RecordingWriter:
        def __init__(self, label, partition):
            self.path = log_dir / f"{label}-{partition}.json"
            self.calls = []

        def send(self, payloads):
            self.calls += [payload.decode() for payload in payloads.to_pylist()]
            if "bad" in self.calls:
                raise OSError("refused")

        def flush(self):
            self.calls.append("flush")

        def close(self):
            self.path.write_text(json.dumps([*self.calls, "close"]))

    return RecordingWriter


def test_each_partition_writer_is_flushed_and_closed(spark, tmp_path):
    messages_df = spark.range(4, numPartitions=2).select(
        col("id").cast("string").alias("value")
    )
    ClientOutput(recording_writer_factory(tmp_path)).publish(messages_df, "batch")
    call_logs = {path.stem: json.loads(path.read_text()) for path in tmp_path.iterdir()}
    assert call_logs == {
        "batch-0": ["0", "1", "flush", "close"],
        "batch-1": ["2", "3", "flush", "close"],
    }


def test_send_error_propagates_and_closes_writer_without_flush(spark, tmp_path):
    with pytest.raises(PySparkException, match="refused"):
        df = make_records_df(spark, [make_record(0, "bad")]).coalesce(1)
        ClientOutput(recording_writer_factory(tmp_path)).publish(df, "batch")
    assert json.loads((tmp_path / "batch-0.json").read_text()) == ["bad", "close"]


def test_task_retry_writes_no_duplicates(spark, new_topic):
    class RetriedTaskWriter:
        """Simulates a task attempt that is lost after completing, followed by its retry."""

        def __init__(self, *args):
            self.attempts = [RecordFileWriter(*args), RecordFileWriter(*args)]

        def __getattr__(self, name):
            return lambda *args: [
                getattr(attempt, name)(*args) for attempt in self.attempts
            ]

    topic = new_topic("manual topic")
    FolderClientOutput(topic, RetriedTaskWriter).publish(
        make_records_df(spark, make_numbered_records(range(5))).repartition(2)
    )
    assert read_message_ids(topic) == [0, 1, 2, 3, 4]
