"""JSON payload parsing for batch and streaming DataFrames.

Each ``with_*`` function parses the payload once and adds columns, producing *parsed* rows.
Duplicate keys resolve to their last value, and a payload that is not a JSON object has no fields.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    col,
    explode,
    isnotnull,
    isnull,
    json_object_keys,
    size,
    when,
)
from pyspark.sql.types import StructType

from msgflow.functions import json_objects, json_plain, json_values
from msgflow.functions.text import is_blank, utf8_text
from msgflow.operators.records import deduplicate_records
from msgflow.sources.schemas import POSITION_COLUMNS


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter that uses it, which
    would parse each payload several times. It cannot push those filters through a generator.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def with_fields(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add ``is_object``, ``is_plain`` and the field's raw JSON for each ``column: name`` pair."""
    names = list(dict.fromkeys(columns.values()))
    packed = col("_cut")
    extracted = col("_fields")
    df = df.withColumn("_cut", json_plain.extract_packed(plain_text(), names))
    df = df.withColumn("is_plain", json_plain.is_extracted(packed, names))
    values = when(col("is_plain"), json_plain.values(packed, names))
    values = values.otherwise(json_objects.fields(utf8_text("value"), names))

    raw_fields = {
        column: extracted[names.index(name)] for column, name in columns.items()
    }
    field_cols = {
        column: when(raw_json != "", raw_json)
        for column, raw_json in raw_fields.items()
    }
    return (
        with_column_evaluated_once(df, "_fields", values)
        .withColumns({"is_object": isnotnull(extracted), **field_cols})
        .drop("_cut", "_fields")
    )


def with_typed_fields(
    df: DataFrame, **readers: Callable[[Column], Column]
) -> DataFrame:
    """Add a typed column for each named field, converted by its ``json_values`` reader."""
    parsed = with_fields(df, {name: name for name in readers})
    return parsed.withColumns(
        {name: reader(col(name)) for name, reader in readers.items()}
    )


def with_message_id(df: DataFrame) -> DataFrame:
    """Add the ``message_id`` field, or null if it is not an unquoted 64-bit integer."""
    return with_typed_fields(df, message_id=json_values.as_long)


def filter_valid_ids(df: DataFrame) -> DataFrame:
    """Add ``message_id`` and keep only rows with a valid id."""
    return with_message_id(df).where(col("message_id").isNotNull())


def with_parity_flag(df: DataFrame) -> DataFrame:
    """Add ``flag``, parsed from any supported representation of ``is_even``, or null."""
    return with_typed_fields(df, is_even=json_values.as_flag).withColumnRenamed(
        "is_even", "flag"
    )


def with_declared_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's fields as typed columns; missing or invalid ones do not affect the rest."""
    return with_typed_fields(
        df, **{field.name: json_values.get_reader(field.dataType) for field in schema}
    )


def with_parse_status(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the columns of :func:`with_declared_fields` plus a schema validation ``status``.

    The status is the first match among ``empty``, ``malformed``, ``wrong_type``, ``incomplete``
    and ``ok``.
    """
    raw_cols = {f"_json_{index}": field for index, field in enumerate(schema)}
    parsed = with_fields(
        df, {column: field.name for column, field in raw_cols.items()}
    ).withColumns(
        {
            field.name: json_values.get_reader(field.dataType)(col(column))
            for column, field in raw_cols.items()
        }
    )
    type_mismatches = (
        isnotnull(column) & isnull(field.name) for column, field in raw_cols.items()
    )
    status = (
        when(is_malformed(), "malformed")
        .when(~col("is_object"), "empty")
        .when(reduce(or_, type_mismatches), "wrong_type")
        .when(reduce(or_, map(isnull, raw_cols)), "incomplete")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop(*raw_cols)


def with_members(df: DataFrame) -> DataFrame:
    """Add ``members``, all fields as structs of ``name`` and ``json``, deduplicated by name."""
    text, names = plain_text(), col("members")
    df = df.withColumn(
        "members", when(json_plain.is_plain(text), json_plain.extract_all_names(text))
    )
    entries = arrays_zip(
        names.alias("name"), json_plain.extract_all_values(text).alias("json")
    )
    fast_path = when(size(array_distinct(names)) == array_size(names), entries)
    return with_column_evaluated_once(
        df, "members", fast_path.otherwise(json_objects.members(utf8_text("value")))
    )


def plain_text() -> Column:
    """Cast the payload to a string without UTF-8 validation, which plain payloads do not need."""
    return col("value").cast("string")


def field_names() -> Column:
    """Return a parsed row's top-level keys in order, including duplicates; null for non-objects."""
    object_keys = when(col("is_object"), json_object_keys(utf8_text("value")))
    return when(col("is_plain"), json_plain.extract_all_names(plain_text())).otherwise(
        object_keys
    )


def is_malformed() -> Column:
    """Check whether a parsed row's payload is non-blank but not a JSON object. Never null."""
    return ~col("is_object") & isnotnull("value") & ~is_blank(utf8_text("value"))


def extract_fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract the named top-level fields as strings, one row per record, without a schema."""
    # Field names are arbitrary, so use temporary aliases until the end to avoid column collisions.
    aliases = {f"_field_{index}": name for index, name in enumerate(names)}
    text_cols = (json_values.as_text(col(alias)).alias(alias) for alias in aliases)
    return deduplicate_records(with_fields(records, aliases), *text_cols).toDF(
        *POSITION_COLUMNS, *names
    )
