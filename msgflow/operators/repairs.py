"""Idempotent jobs that redrive invalid messages and redeliver missing ones."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    regexp_extract,
    repeat,
    rtrim,
    struct,
    transform,
    when,
)

from msgflow.functions import json_objects, json_values
from msgflow.functions.text import utf8_text
from msgflow.operators import parsing
from msgflow.operators.enrichment import enrich_open
from msgflow.operators.joins import join_lookup
from msgflow.operators.maintenance import records_without_id
from msgflow.operators.sketches import IdFilter
from msgflow.sinks.tables import AppendTable
from msgflow.sources.paths import scratch_folder, stored, create_work_dir
from msgflow.sources.schemas import POSITION_COLUMNS, RECORD_SCHEMA
from msgflow.sources.topics import ORIGIN_SCHEMA, Topic, origin_headers

RETRY_HEADERS_SCHEMA = f"{ORIGIN_SCHEMA}, repairs string"

_ID_FIELD = "message_id"
_MAX_LONG_DIGITS = 19
_NUMBER_PATTERN = r"\A(-?)(\d+)\.?(\d*)[eE]?([-+]?\d*)\z"


class RedeliveryError(RuntimeError):
    """Raised when a sink is still missing ids after redelivery."""


def coerce_to_bigint(json: Column) -> Column:
    """Losslessly cast a JSON digit string, or an integral number in any notation, to bigint."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(json, _NUMBER_PATTERN, n) for n in range(1, 5)
    )
    trimmed_digits = rtrim(concat(integer_part, fraction), lit("0"))
    significant_digits = ltrim(trimmed_digits, lit("0"))
    exponent_value = (
        when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    )
    trailing_zeros = exponent_value + length(integer_part) - length(trimmed_digits)
    integer_text = concat(
        sign, significant_digits, repeat(lit("0"), trailing_zeros.cast("int"))
    )
    string_value = json_values.as_string(json)
    return (
        when(json_values.is_integer(string_value), string_value)
        .when(~json_values.is_number(json), None)
        .when(significant_digits == "", "0")
        .when(trailing_zeros.between(0, _MAX_LONG_DIGITS), integer_text)
        .try_cast("long")
    )


def with_repairs(records: DataFrame) -> DataFrame:
    """Repair records without an id, adding ``message_id``, ``repairs`` and ``repaired`` columns.

    Three repairs are tried in order. ``unwrap`` extracts the object from a single-element array.
    ``rename`` uses a case-insensitive match for the id field, if there is exactly one. ``retype``
    casts the id with :func:`coerce_to_bigint`. The columns are null if no unambiguous id is found.
    """
    text = utf8_text("value")
    elements = col("found")
    id_field = col("id_field")
    # Wrap in an outer array to detect trailing content: it either fails to parse or adds an element.
    outer_elements = json_objects.extract_elements(concat(lit("["), text, lit(",0]")))
    is_array = text.rlike(r"\A\s*\[") & (array_size(outer_elements) == 2)
    df = parsing.with_column_evaluated_once(
        records, "found", when(is_array, json_objects.extract_elements(text))
    )
    unwrapped = when(
        (array_size(elements) == 1) & get(elements, 0).startswith("{"), get(elements, 0)
    )
    df = df.withColumn("unwrap", unwrapped.isNotNull())
    df = parsing.with_column_evaluated_once(
        df, "members", json_objects.members(coalesce(unwrapped, text))
    )

    exact_matches = F.filter("members", lambda member: member["name"] == _ID_FIELD)
    candidates = F.filter(
        "members", lambda member: member["name"].rlike(rf"(?i)\A{_ID_FIELD}\z")
    )
    best_match = coalesce(
        get(exact_matches, 0), when(array_size(candidates) == 1, get(candidates, 0))
    )
    df = parsing.with_column_evaluated_once(df, "id_field", best_match)
    df = parsing.with_column_evaluated_once(
        df, _ID_FIELD, coerce_to_bigint(id_field["json"])
    )

    def serialize_member(member: Column) -> Column:
        original_json = concat_ws(
            ":",
            json_values.to_json_string(member["name"]),
            coalesce(member["json"], lit("null")),
        )
        id_json = concat(lit(f'"{_ID_FIELD}":'), col(_ID_FIELD).cast("string"))
        return when(member["name"] == id_field["name"], id_json).otherwise(
            original_json
        )

    applied_repairs = concat_ws(
        ",",
        when(col("unwrap"), "unwrap"),
        when(id_field["name"] != _ID_FIELD, "rename"),
        when(~json_values.is_integer(id_field["json"]), "retype"),
    )
    members_json = array_join(transform("members", serialize_member), ",")
    return df.select(
        *records.columns,
        _ID_FIELD,
        when(isnotnull(_ID_FIELD), applied_repairs).alias("repairs"),
        when(isnotnull(_ID_FIELD), concat(lit("{"), members_json, lit("}"))).alias(
            "repaired"
        ),
    )


class Quarantine:
    """Dead-letter store for raw records without a valid id.

    ``admitted`` holds all quarantined records; ``remaining`` holds those that cannot be repaired.
    Each run appends new records as one numbered batch and then processes it. Every write carries
    the batch label, so after a crash the next run completes the batch without creating duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.admitted = AppendTable(spark, f"{path}/admitted", RECORD_SCHEMA)
        self.remaining = AppendTable(spark, f"{path}/remaining", RECORD_SCHEMA)

    def redrive(self, records: DataFrame, retry_topic: Topic) -> None:
        """Publish repaired records with their key, timestamp and ``RETRY_HEADERS_SCHEMA`` headers."""
        self._work_off(retry_topic)
        new_df = records_without_id(records).join(
            self.admitted.read(), [*POSITION_COLUMNS], "left_anti"
        )
        self.admitted.append(new_df)
        self._work_off(retry_topic)

    def _work_off(self, retry_topic: Topic) -> None:
        for label, batch_df in self.admitted.writes_missing_from(self.remaining):
            results_df = with_repairs(batch_df)
            repaired_df = results_df.where(isnotnull(_ID_FIELD)).select(
                "msg_key",
                col("repaired").alias("value"),
                struct("msg_ts", "ts_type").alias("sent"),
                origin_headers("repairs"),
            )
            retry_topic.publish(repaired_df, label)
            self.remaining.append(results_df.where(isnull(_ID_FIELD)), label)


class ResumableSink(NamedTuple):
    """An enrich job sink: the records already delivered and the topic for further output."""

    delivered: DataFrame
    output: Topic


def redeliver_missing(raw_df: DataFrame, sinks: Sequence[ResumableSink]) -> None:
    """Enrich and publish the latest raw record for every id missing from each sink.

    The output topic counts as part of its sink, so reruns create no duplicates, even after a
    failure between two sinks. Messages carry their origin as headers. Each sink is verified
    after publishing, and :class:`RedeliveryError` is raised if an id is still missing.
    """
    spark = raw_df.sparkSession
    with scratch_folder(spark, "redeliver") as temp_dir:
        sent_df = stored(
            parsing.filter_valid_ids(raw_df).select(
                _ID_FIELD, "msg_ts", *POSITION_COLUMNS
            ),
            temp_dir,
        )
        for sink_index, sink in enumerate(sinks):
            delivered_ids, output_ids = (
                IdFilter(spark, create_work_dir(spark, "ids", temp_dir))
                for _ in range(2)
            )
            delivered_ids.build(parsing.filter_valid_ids(sink.delivered))
            missing_df = stored(delivered_ids.absent(sent_df), temp_dir)

            output_ids.build(parsing.filter_valid_ids(sink.output.read()))
            latest = F.max(struct("msg_ts", *POSITION_COLUMNS)).alias("latest")
            pending_df = (
                output_ids.absent(missing_df)
                .groupBy(_ID_FIELD)
                .agg(latest)
                .select("latest.*")
            )
            payloads_df = join_lookup(
                raw_df.select(*POSITION_COLUMNS, "value"),
                pending_df.drop("msg_ts"),
                POSITION_COLUMNS,
            )
            sink.output.publish(
                enrich_open(payloads_df.distinct().select("value", origin_headers()))
            )

            output_ids.build(parsing.filter_valid_ids(sink.output.read()))
            if row := output_ids.absent(missing_df).first():
                raise RedeliveryError(
                    f"id {row.message_id} has not reached output {sink_index + 1}"
                )
