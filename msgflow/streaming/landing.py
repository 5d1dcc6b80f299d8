"""Ingest a JSON topic into a typed table whose schema evolves as producers change their payloads."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from msgflow.functions import json_values
from msgflow.operators.parsing import with_members
from msgflow.sinks.tables import AppendTable, SnapshotTable
from msgflow.sources.schemas import POSITION_COLUMNS, RECORD_SCHEMA
from msgflow.sources.tables import from_rows
from msgflow.sources.topics import Topic
from msgflow.streaming.runs import StreamRun, computed_once

# Prevents unbounded schema growth when producers use ids as field names.
MAX_COLUMNS = 1000

# Spark's codegen supports aggregates of up to 100 fields, and profiling a column uses up to three.
SUMMED_COLUMNS = 30

_ENVELOPE_COLUMNS = (*POSITION_COLUMNS, "msg_ts", "ts_type")

_SUMMARY_SCHEMA = "key string, filled bigint, amount decimal(38,0), number double"

# Maps each JSON value type (`kind`) to its Spark column type and parser.
_FIELD_TYPES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "bigint": ("long", json_values.as_long),
    "double": ("double", json_values.as_double),
    "boolean": ("boolean", json_values.as_boolean),
    "string": ("string", json_values.as_string),
    "json": ("string", json_values.with_emoji_unescaped),
}


class FieldColumn(NamedTuple):
    """A mapping from a JSON field name and value type to a table column."""

    column: str
    field_name: str
    kind: str

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.field_name}"


def _field_value_map() -> Column:
    """Build a map from :attr:`FieldColumn.key` to JSON text for a parsed row's non-null fields."""

    def to_map_entry(member: Column) -> Column:
        kind = json_values.kind(member["json"])
        kind = when(kind.isin("struct", "array"), "json").otherwise(kind)
        return struct(concat(kind, lit(":"), member["name"]), member["json"])

    non_null_members = F.filter("members", lambda member: member["json"].isNotNull())
    return map_from_entries(transform(non_null_members, to_map_entry))


class EvolvingTable:
    """A table with one typed column for each field name and value type seen so far.

    Existing files are never rewritten; they return null for columns added later. Once the table
    reaches ``max_columns``, additional fields are stored as JSON in the ``overflow`` map column.
    """

    def __init__(self, spark: SparkSession, path: str, max_columns: int = MAX_COLUMNS):
        self.spark = spark
        self._path = path
        self._max_columns = max_columns
        catalog_schema = "place int, column string, field_name string, kind string"
        self._catalogue = SnapshotTable(spark, f"{path}/columns", catalog_schema)

    def columns(self) -> list[FieldColumn]:
        """Return the field-to-column mappings in the order they were added."""
        return [
            FieldColumn(*row[1:]) for row in sorted(self._catalogue.read().collect())
        ]

    def read(self) -> DataFrame:
        return self._rows(self.columns()).read()

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append records with a ``fields`` map, registering any new columns first."""
        columns = self._widened(df)
        fields = F.col("fields")
        typed_cols = (
            _FIELD_TYPES[col.kind][1](fields[col.key]).alias(col.column)
            for col in columns
        )
        unmapped = map_filter(
            fields, lambda key, _: ~key.isin([col.key for col in columns])
        )
        overflow = when(lit(len(columns) >= self._max_columns), unmapped).alias(
            "overflow"
        )
        return self._rows(columns).append(
            df.select(*_ENVELOPE_COLUMNS, *typed_cols, overflow), label
        )

    def profile(self) -> DataFrame:
        """Return non-null and null counts, plus a total or maximum, for each field and value type.

        ``total`` is the sum of integers, the count of true values or the total string length.
        One eager scan counts the rows and aggregates the first ``SUMMED_COLUMNS`` columns. A second
        scan reads only any remaining columns and ``overflow``, exploded to one row per value.
        """
        columns = self.columns()
        df = self._rows(columns).read()
        remaining_entries = [
            when(
                isnotnull(col.column),
                _profile_entry(lit(col.key), col.kind, F.col(col.column)),
            )
            for col in columns[SUMMED_COLUMNS:]
        ]

        def summarize_column(col: FieldColumn) -> Column:
            key, value = lit(col.key), F.col(col.column)
            entry = _profile_entry(key, col.kind, value)
            amount = F.sum(entry["amount"].cast("decimal(38,0)"))
            return struct(key, count(value), amount, F.max(entry["number"]))

        def profile_overflow(entry: Column) -> Column:
            key, json_text = entry["key"], entry["value"]
            return coalesce(
                *(
                    when(
                        key.startswith(f"{kind}:"),
                        _profile_entry(key, kind, parse(json_text)),
                    )
                    for kind, (_, parse) in _FIELD_TYPES.items()
                )
            )

        counts = count("*"), count_if(size("overflow") > 0)
        aggregated_df = df.agg(
            *counts, *map(summarize_column, columns[:SUMMED_COLUMNS])
        )
        row_count, overflow_row_count, *summaries = aggregated_df.first()
        stats_df = from_rows(self.spark, summaries, StructType.fromDDL(_SUMMARY_SCHEMA))
        stats_df = stats_df.where(F.col("filled") > 0)
        if remaining_entries or overflow_row_count:
            overflow = coalesce(
                transform(map_entries("overflow"), profile_overflow), array()
            )
            exploded = inline(
                array_compact(concat(array(*remaining_entries), overflow))
            )
            stats_df = stats_df.unionByName(df.select(exploded, lit(1).alias("filled")))
        kind, name = (split("key", ":", 2)[index] for index in range(2))
        return stats_df.groupBy(name.alias("field_name"), kind.alias("kind")).agg(
            F.sum("filled").alias("filled_rows"),
            (row_count - F.sum("filled")).alias("null_rows"),
            F.sum("amount").alias("total"),
            F.max("number").alias("max_number"),
        )

    def _rows(self, columns: list[FieldColumn]) -> AppendTable:
        schema = StructType([RECORD_SCHEMA[name] for name in _ENVELOPE_COLUMNS])
        for col in columns:
            schema.add(col.column, _FIELD_TYPES[col.kind][0])
        schema.add("overflow", MapType(StringType(), StringType()))
        return AppendTable(self.spark, f"{self._path}/rows", schema)

    def _widened(self, df: DataFrame) -> list[FieldColumn]:
        """Register columns for new fields in ``df``, most frequent first; return all columns."""
        columns = self.columns()
        keys_df = df.select(explode(map_keys("fields")).alias("key"))
        counts_df = (
            keys_df.where(~F.col("key").isin([col.key for col in columns]))
            .groupBy("key")
            .count()
        )
        remaining_capacity = max(self._max_columns - len(columns), 0)
        if (
            new_keys := counts_df.orderBy(desc("count"), "key")
            .limit(remaining_capacity)
            .collect()
        ):
            for key, _ in new_keys:
                kind, _, name = key.partition(":")
                # The index suffix disambiguates names that differ only in case or special characters.
                sanitized_name = re.sub("[^0-9A-Za-z]+", "_", name)[:40]
                columns.append(
                    FieldColumn(f"{sanitized_name}_{kind}_{len(columns)}", name, kind)
                )
            catalog_rows = [(ordinal, *col) for ordinal, col in enumerate(columns)]
            catalog_df = from_rows(self.spark, catalog_rows, self._catalogue.schema)
            self._catalogue.replace(catalog_df.coalesce(1))
        return columns


def _profile_entry(key: Column, kind: str, value: Column) -> Column:
    """Build a struct with one value's contribution to the profile of its field and value type."""
    amount = {"bigint": value, "boolean": value, "string": length(value)}.get(
        kind, lit(None)
    )
    number = value if kind == "double" else lit(None)
    return struct(
        key.alias("key"),
        amount.cast("long").alias("amount"),
        number.cast("double").alias("number"),
    )


def reject_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the quarantine table for :func:`start_landing`: raw records with no JSON object."""
    return AppendTable(spark, path, RECORD_SCHEMA)


def start_landing(
    source: Topic, table: EvolvingTable, quarantine: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append records whose payload is a JSON object to ``table``, and quarantine the rest."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with computed_once(batch_df):
            table.append(batch_df.where(isnotnull("fields")), label)
            quarantine.append(batch_df.where(isnull("fields")), label)

    parsed_df = with_members(source.read_stream(run))
    # Only quarantined rows need the raw key and payload, so avoid caching them for valid rows.
    quarantine_cols = (
        when(isnull("members"), F.col(name)).alias(name)
        for name in RECORD_SCHEMA.names
        if name not in _ENVELOPE_COLUMNS
    )
    projected_df = parsed_df.select(
        *_ENVELOPE_COLUMNS, *quarantine_cols, _field_value_map().alias("fields")
    )
    return run.each_batch(projected_df, process_batch)
