"""Tests for table schemas, the generator, folder topics, and Spark Kafka connector usage."""

import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnotnull
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
)
from pyspark.sql.datasource import WriterCommitMessage as Written
from pyspark.sql.streaming import DataStreamReader

from msgflow import session
from msgflow.sources import generator, paths, schemas
from msgflow.sources.tables import (
    SchemaMismatch,
    from_rows,
    name_values,
    read_parquet_with_schema,
)
from msgflow.sources.topics import FolderTopic, KafkaTopic, open_topic, origin_headers
from tests.compare import to_sorted_rows
from tests.samples import (
    START,
    append_to_topic,
    make_records_df,
    read_message_ids,
    make_numbered_records,
    make_record,
)

KAFKA_ROW_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# Dummy address; the tests never connect to it.
ADDRESS = "kafka://one:9092,two:9092/numbers?minPartitions=4"


def test_inline_rows_use_explicit_schema_and_custom_column_name(spark):
    rows = [("one",), ("two",), (None,)]
    df = from_rows(spark, rows, schemas.SINGLE_TEXT_SCHEMA)
    assert (df.schema, df.collect()) == (schemas.SINGLE_TEXT_SCHEMA, rows)
    assert name_values(df.toDF("value"), "a.b c").columns == ["a.b c"]


@pytest.mark.parametrize(
    ("column", "problem"),
    [("my_col", "my_col is bigint, not string"), ("x", "my_col is missing")],
)
def test_rejects_source_with_schema_mismatch(spark, tmp_path, run, column, problem):
    path = str(tmp_path / "table")
    spark.range(1).toDF(column).write.parquet(path)
    with pytest.raises(SchemaMismatch, match=problem):
        read_parquet_with_schema(spark, path, schemas.SINGLE_TEXT_SCHEMA)
    with pytest.raises(SchemaMismatch, match="msg_offset is missing"):
        FolderTopic(spark, path).read_stream(run)


def test_generator_sleeps_between_chunks(new_topic, monkeypatch):
    topic, sleep_calls = new_topic("raw"), []
    fake_time = SimpleNamespace(
        sleep=lambda seconds: sleep_calls.append((seconds, read_message_ids(topic)))
    )
    monkeypatch.setattr(generator, "time", fake_time)
    generator.generate(topic, count=5, chunk_size=2)
    assert sleep_calls == [(2, [1, 2]), (2, [1, 2, 3, 4])]
    assert read_message_ids(topic) == [1, 2, 3, 4, 5]
    assert topic.read().where(isnotnull("msg_key")).isEmpty()


def test_publish_assigns_unique_partition_offsets(spark, new_topic):
    topic = new_topic("raw")
    for ids in (range(20), range(20, 40)):
        topic.publish(make_records_df(spark, make_numbered_records(ids)).repartition(3))
    assert topic.read().select(*schemas.POSITION_COLUMNS).distinct().count() == 40


def test_single_file_can_be_streamed_as_topic(spark, stored_dir, new_topic, run):
    source = FolderTopic(spark, f"{stored_dir}/mirror_records.parquet")
    output = new_topic("copy")
    output.publish_stream(source.read_stream(run), run).awaitTermination()
    assert output.read().count() == source.read().count() > 0


def test_cluster_requires_checkpoint_dir():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=fake_sc, conf={})
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        paths.create_work_dir(cluster_session, "anything")
    assert any(
        "RocksDB" in value
        for value in session.get_default_conf(cluster_session).values()
    )


def test_scratch_folder_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with paths.scratch_folder(spark, "test") as scratch_dir:
        assert scratch_dir.startswith("file:" + spark.conf.get("spark.checkpoint.dir"))
        assert paths.SharedPath(spark, scratch_dir).exists()
    assert not paths.SharedPath(spark, scratch_dir).exists()


def test_open_topic_selects_topic_type_from_address(spark, tmp_path):
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    assert isinstance(open_topic(spark, ADDRESS), KafkaTopic)
    with pytest.raises(ValueError, match="expected kafka://host:port/topic"):
        open_topic(spark, "kafka://one:9092")


@pytest.fixture
def connector(spark, monkeypatch):
    """Register a fake Kafka connector that returns its options on read and logs writes to a file."""
    sent_at, row_schema = START, KAFKA_ROW_SCHEMA

    class Connector(DataSource, DataSourceReader, DataSourceWriter):
        def schema(self):
            return row_schema

        def reader(self, schema):
            return self

        def writer(self, schema, overwrite):
            return self

        def streamWriter(self, schema, overwrite):
            class FakeStreamWriter(DataSourceStreamWriter):
                write = staticmethod(self.write)

            return FakeStreamWriter()

        def read(self, partition):
            yield b"sender", json.dumps(
                dict(self.options)
            ).encode(), "numbers", 3, 7, sent_at, 1

        def write(self, rows):
            sent_messages = [
                (self.options["topic"], row.asDict(recursive=True)) for row in rows
            ]
            json_text = json.dumps(sent_messages, default=lambda raw: raw.decode())
            Path(self.options["journal"]).write_text(json_text)
            return Written()

    spark.dataSource.register(Connector)
    monkeypatch.setattr(KafkaTopic, "FORMAT", Connector.name())


def test_kafka_batch_read_covers_all_offsets_with_record_schema(spark, connector):
    df = open_topic(spark, ADDRESS).read()
    assert df.schema == schemas.RECORD_SCHEMA
    [(*metadata, options, sent_at, ts_type)] = to_sorted_rows(df)
    assert metadata == [7, 3, "numbers", b"sender"]
    assert (sent_at, ts_type) == (START.replace(tzinfo=None), 1)
    assert json.loads(options) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "minpartitions": "4",
        "subscribe": "numbers",
        "startingoffsets": "earliest",
        "endingoffsets": "latest",
    }


def test_kafka_publish_sends_keys_values_and_headers(spark, connector, tmp_path):
    journal_path = tmp_path / "sent.json"
    df = make_records_df(spark, [make_record(5, "text", key="sender")]).coalesce(1)
    open_topic(spark, f"{ADDRESS}&journal={journal_path}").publish(
        df.select("*", origin_headers())
    )
    headers = [
        {"key": "partition_id", "value": "0"},
        {"key": "msg_offset", "value": "5"},
    ]
    message = {"key": "sender", "value": "text", "headers": headers}
    assert json.loads(journal_path.read_text()) == [["numbers", message]]


def test_kafka_stream_publishes_only_new_records_after_restart(
    spark, connector, new_topic, run, tmp_path
):
    journal_path = tmp_path / "sent.json"
    source = new_topic("raw")
    output = open_topic(spark, f"{ADDRESS}&journal={journal_path}")
    for payload in ("first", "second"):
        append_to_topic(source, [make_record(0, payload, key="sender")])
        output.publish_stream(source.read_stream(run), run).awaitTermination()
        assert json.loads(journal_path.read_text()) == [
            ["numbers", {"key": "sender", "value": payload}]
        ]


def test_kafka_stream_uses_configured_starting_offsets_and_batch_limit(
    spark, run, monkeypatch
):
    captured_options = {}

    def capture_options(reader, **options):
        captured_options.update(options)
        return reader

    monkeypatch.setattr(DataStreamReader, "options", capture_options)
    monkeypatch.setattr(
        DataStreamReader,
        "option",
        lambda reader, key, value: capture_options(reader, **{key: value}),
    )
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _: spark.createDataFrame([], KAFKA_ROW_SCHEMA)
    )
    open_topic(spark, ADDRESS).read_stream(
        replace(run, start="latest", batch_limit=100)
    )
    assert captured_options["subscribe"] == "numbers"
    assert (
        captured_options["startingOffsets"],
        captured_options["maxOffsetsPerTrigger"],
    ) == ("latest", 100)
    open_topic(spark, ADDRESS).read_stream(replace(run, offsets={0: 5, 2: 7}))
    assert json.loads(captured_options["startingOffsets"]) == {
        "numbers": {"0": 5, "1": -2, "2": 7}
    }
