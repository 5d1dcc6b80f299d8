"""Message pipeline transformations: enrichment, derived columns and parity counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    overlay,
    size,
    sort_array,
    substr,
    timestamp_micros,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from msgflow import session
from msgflow.functions import json_objects, json_values, messages
from msgflow.functions.clock import BATCH_INTERVAL, bucket_number
from msgflow.functions.text import payload_text, utf8_text
from msgflow.operators import ordered, parsing
from msgflow.operators.records import deduplicate_records
from msgflow.sources.inference import read_inferred
from msgflow.sources.schemas import (
    CORRUPT_FIELD,
    ENRICHED_PAYLOAD_SCHEMA,
    POSITION_COLUMNS,
)

ENRICHED_FIELDS = tuple(ENRICHED_PAYLOAD_SCHEMA.names)

APPENDED_PAYLOAD_SCHEMA = (
    StructType(list(ENRICHED_PAYLOAD_SCHEMA))
    .add("rand_value", "integer")
    .add("mod_ten_fact", "long")
    .add("ind_even_up_low", "string")
)


def _enrichment_columns(message_id: Column) -> dict[str, Column]:
    return {
        "is_even": messages.parity(message_id),
        "next_message_id": messages.successor(message_id),
    }


def _enrich_ids(ids: DataFrame) -> DataFrame:
    enriched = ids.withColumns(_enrichment_columns(col("message_id")))
    return enriched.withColumn("value", messages.json_message(*ENRICHED_FIELDS))


def enrich_declared(records: DataFrame) -> DataFrame:
    """Replace each payload with only its id, parity and successor. This is the cheapest mode."""
    return _enrich_ids(parsing.with_message_id(records)).select(*records.columns)


def enrich_history(records: DataFrame) -> DataFrame:
    """Return one row per distinct record with id, parity and successor, as columns and as JSON."""
    ids = deduplicate_records(parsing.with_message_id(records), "message_id")
    return _enrich_ids(ids).select(*POSITION_COLUMNS, *ENRICHED_FIELDS, "value")


def enrich_open(records: DataFrame) -> DataFrame:
    """Add parity and successor to each payload, preserving the producer's other fields.

    Each payload is rewritten independently, so unlike with schema inference, its output never
    depends on other messages in the batch. Null fields are dropped. Text that is not a JSON object
    is passed through in the ``_corrupt_record`` field.
    """
    added_columns = _enrichment_columns(col("message_id"))
    parsed = parsing.with_message_id(records).withColumn("names", parsing.field_names())
    added_json = messages.json_message(
        when(parsing.is_malformed(), utf8_text("value")).alias(CORRUPT_FIELD),
        *(value.alias(name) for name, value in added_columns.items()),
    )
    payload = concat(_json_object_prefix([*added_columns]), substr(added_json, lit(2)))
    return parsed.withColumn("value", payload).select(*records.columns)


def _json_object_prefix(replaced_fields: list[str]) -> Column:
    """Return a parsed payload as an unclosed object (``{"a":1,``), minus null and replaced fields."""

    def serialize_member(member: Column) -> Column:
        json = json_values.with_emoji_unescaped(member["json"])
        pair = concat(
            json_values.to_json_string(member["name"]), lit(":"), json, lit(",")
        )
        return when(~member["name"].isin(replaced_fields), pair)

    serialized_members = transform(
        json_objects.members(utf8_text("value")), serialize_member
    )
    # Fast path: usually no field is dropped, so reuse the original text up to its closing brace.
    no_name_conflicts = size(array_except("names", lit(replaced_fields))) == size(
        "names"
    )
    can_reuse_raw = col("is_plain") & no_name_conflicts
    raw = col("value").cast("binary")
    raw_prefix = overlay(raw, lit(b","), length(raw)).cast("string")
    return when(can_reuse_raw, raw_prefix).otherwise(
        concat_ws("", lit("{"), serialized_members)
    )


def with_enriched_fields(enriched: DataFrame) -> DataFrame:
    """Add the three enriched payload fields as columns, plus the payload's sorted ``field_names``."""
    parsed = parsing.with_typed_fields(
        enriched,
        message_id=json_values.as_long,
        is_even=json_values.as_boolean,
        next_message_id=json_values.as_long,
    )
    return parsed.withColumn(
        "field_names", array_join(sort_array(parsing.field_names()), ",")
    )


def enrich_inferred(batch: DataFrame) -> DataFrame:
    """Enrich one batch using the schema Spark infers from it. Streaming input is not supported.

    This is for consumers that rely on inference behavior: a field with mixed types is widened
    across the batch, a top-level array yields one message per element, and null or blank payloads
    are dropped. If ids are widened to string or double, parity and successor are computed on
    doubles, so an id beyond 53 bits is rounded and always counts as even.
    """
    with session.settings(batch.sparkSession, {"spark.sql.caseSensitive": "true"}):
        parsed = read_inferred(batch.select(payload_text()).dropna())
        id_type = (
            parsed.schema["message_id"].dataType
            if "message_id" in parsed.columns
            else None
        )
        if isinstance(id_type, NumericType):
            numeric_id = col("message_id")
        elif isinstance(id_type, StringType):
            numeric_id = col("message_id").try_cast("double")
        else:
            numeric_id = lit(None).cast("long")
        return parsed.withColumns(_enrichment_columns(numeric_id)).select(
            messages.json_message("*")
        )


def derive_columns(records: DataFrame, seed: int | None = None) -> DataFrame:
    """Build the append job's output: declared fields, three derived ones, and all six as ``value``."""
    derived = parsing.with_declared_fields(records, ENRICHED_PAYLOAD_SCHEMA).select(
        *ENRICHED_FIELDS,
        messages.random_bucket(seed).alias("rand_value"),
        messages.digit_factorial(col("message_id")).alias("mod_ten_fact"),
        messages.alternating_flag(col("is_even")).alias("ind_even_up_low"),
    )
    return derived.select("*", messages.json_message(*APPENDED_PAYLOAD_SCHEMA.names))


def parity_totals(records: DataFrame) -> DataFrame:
    """Build the count job's output: counts of rows flagged even and odd, as columns and as JSON.

    Every row is counted, including redeliveries. Empty input produces no rows.
    """
    return _aggregate_parity_totals(parsing.with_parity_flag(records), col("flag"))


def compute_expected_totals(raw: DataFrame) -> DataFrame:
    """Compute the expected :func:`parity_totals` result for these raw rows after enrichment."""
    return _aggregate_parity_totals(
        parsing.with_message_id(raw), messages.parity(col("message_id"))
    )


def _aggregate_parity_totals(df: DataFrame, is_even: Column) -> DataFrame:
    totals = df.agg(count("*").alias("rows"), *messages.parity_counters(is_even))
    counters = ("even_counter", "odd_counter")
    return totals.where(col("rows") > 0).select(
        *counters, messages.json_message(*counters)
    )


def parity_history(records: DataFrame, batch_micros: int = BATCH_INTERVAL) -> DataFrame:
    """Reconstruct the snapshots the count job would have published, one per event-time batch."""
    batch_counts = (
        parsing.with_parity_flag(records)
        .groupBy(bucket_number("msg_ts", batch_micros).alias("batch"))
        .agg(
            count_if("flag").alias("even_added"),
            count_if(~col("flag")).alias("odd_added"),
        )
    )
    counters = {
        f"{parity}_counter": ordered.total(f"{parity}_added")
        for parity in ("even", "odd")
    }
    history = ordered.with_running_aggregates(
        batch_counts, counters, keys=[], order=col("batch"), block_bits=12
    )
    batch_start = timestamp_micros(col("batch") * batch_micros).alias("batch_start")
    return history.select(batch_start, "even_added", "odd_added", *counters)
