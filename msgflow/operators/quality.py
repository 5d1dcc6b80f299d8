"""Data quality reports that count malformed and invalid messages by cause."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from msgflow.functions import json_values, messages
from msgflow.functions.clock import HOUR, bucket_start
from msgflow.functions.text import utf8_text
from msgflow.operators import parsing
from msgflow.operators.records import count_records, deduplicate_records
from msgflow.sources.schemas import ENRICHED_PAYLOAD_SCHEMA


def _with_share(counts: DataFrame, *group_cols: str) -> DataFrame:
    group_total = F.sum("records").over(Window.partitionBy(*group_cols))
    return counts.withColumn("share", col("records") / group_total)


def quality_by_hour(records: DataFrame) -> DataFrame:
    """Count records by topic, hour and kind: ``ok``, or the first reason there is no valid id."""
    kind = (
        when(json_values.as_long(col("id")).isNotNull(), "ok")
        .when(isnotnull("id"), "id_unusable")
        .when(col("is_object"), "id_absent")
        .when(parsing.is_malformed(), "not_object")
        .when(isnotnull("value"), "blank")
        .otherwise("null")
    )
    classified = parsing.with_fields(records, {"id": "message_id"}).withColumns(
        {"hour_start": bucket_start("msg_ts", HOUR), "kind": kind}
    )
    group_cols = ["topic", "hour_start"]
    return _with_share(count_records(classified, [*group_cols, "kind"]), *group_cols)


def parse_loss(
    records: DataFrame, schema: StructType = ENRICHED_PAYLOAD_SCHEMA
) -> DataFrame:
    """Count records by schema field and parse outcome: ``kept``, or why the value became null."""

    def classify_field(raw_json: Column, data_type: DataType) -> Column:
        return (
            when(~col("is_object"), "no_object")
            .when(raw_json.isNull(), "absent")
            .when(json_values.get_reader(data_type)(raw_json).isNotNull(), "kept")
            .when(
                json_values.is_integer(raw_json) & isinstance(data_type, IntegralType),
                "too_wide",
            )
            .when(json_values.is_string(raw_json), "quoted")
            .otherwise("other_type")
        )

    classifiers = {
        field.name: partial(classify_field, data_type=field.dataType)
        for field in schema
    }
    counts = (
        count_records(parsing.with_typed_fields(records, **classifiers), schema.names)
        .unpivot("records", schema.names, "field_name", "outcome")
        .groupBy("field_name", "outcome")
        .agg(F.sum("records").alias("records"))
    )
    return _with_share(counts, "field_name")


def rule_violations(records: DataFrame) -> DataFrame:
    """Validate each enriched record's id, flag and successor, returning one row per violation."""
    message_id, flag, next_message_id = map(col, ENRICHED_PAYLOAD_SCHEMA.names)
    flag_violation = (
        when(message_id.isNull(), "no_id")
        .when(flag.isNull(), "no_flag")
        .when(flag != messages.parity(message_id), "wrong_parity")
    )
    successor_violation = (
        when(message_id.isNull(), lit(None))
        .when(next_message_id.isNull(), "no_successor")
        .when(
            ~next_message_id.eqNullSafe(messages.successor(message_id)),
            "wrong_successor",
        )
    )
    parsed = parsing.with_typed_fields(
        records,
        message_id=json_values.as_long,
        is_even=json_values.as_boolean,
        next_message_id=json_values.as_long,
    )
    violations = parsed.withColumn(
        "violation", explode(array(flag_violation, successor_violation))
    )
    return deduplicate_records(
        violations.dropna(subset="violation"), "violation", "message_id"
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return records whose payload (included as ``text``) is not null, blank or a JSON object."""
    malformed = parsing.with_fields(records, {}).where(parsing.is_malformed())
    return deduplicate_records(
        malformed, "msg_key", "msg_ts", utf8_text("value").alias("text")
    )


def mask_digits(text: Column) -> Column:
    """Replace each run of ASCII digits with a single ``#``."""
    return regexp_replace(text, "[0-9]+", "#")


def malformed_record_aggregates() -> list[Column]:
    """Return aggregates over :func:`get_malformed_records` that help trace errors to senders."""
    return [
        count("*").alias("records"),
        count_distinct("msg_key").alias("senders"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
        F.min("text").alias("example"),
    ]


def malformed_patterns(records: DataFrame) -> DataFrame:
    """Summarize malformed payloads, grouped by their text with digits masked."""
    pattern = mask_digits(col("text")).alias("pattern")
    return (
        get_malformed_records(records)
        .groupBy(pattern)
        .agg(*malformed_record_aggregates())
    )
