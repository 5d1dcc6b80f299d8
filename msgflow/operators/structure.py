"""Schema inference, schema drift detection and flattening for payloads with unknown schemas."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode_outer,
    get,
    inline,
    lit,
    replace,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    when,
)

from msgflow.functions import json_objects, json_values
from msgflow.functions.clock import BATCH_INTERVAL, bucket_number
from msgflow.operators import ordered, parsing
from msgflow.operators.records import count_records, deduplicate_records
from msgflow.sources.paths import create_work_dir
from msgflow.sources.schemas import CORRUPT_FIELD, POSITION_COLUMNS

_LEVELS_PER_PASS = 4


def infer_schema(records: DataFrame) -> DataFrame:
    """Return each top-level field's observed types, inferred type, and first and last timestamps.

    Type widening follows schema inference rules: a mix of integers and other numbers widens to
    ``double``, and any other mix to ``string``.
    """
    fields_df = parsing.with_members(records).select(
        *POSITION_COLUMNS, "msg_ts", inline("members")
    )
    type_stats_df = count_records(
        fields_df.withColumn("kind", json_values.kind(col("json"))),
        ["name", "kind"],
        first_ts=ordered.min_aggregate("msg_ts"),
        last_ts=ordered.max_aggregate("msg_ts"),
    )
    field_stats_df = type_stats_df.groupBy(col("name").alias("field_name")).agg(
        array_join(sort_array(collect_set("kind")), ",").alias("kinds"),
        F.sum("records").alias("records"),
        F.sum(when(col("kind").isNull(), col("records")).otherwise(0)).alias(
            "null_values"
        ),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    observed_types = col("kinds")
    common_type = (
        when(observed_types == "bigint,double", "double")
        .when((observed_types == "") | observed_types.contains(","), "string")
        .otherwise(observed_types)
    )
    name_col, *stat_cols = field_stats_df.columns
    return field_stats_df.select(
        name_col, common_type.alias("inferred_type"), *stat_cols
    )


def schema_drift(records: DataFrame, batch_micros: int = BATCH_INTERVAL) -> DataFrame:
    """Return the batches whose inferred field names or id type differ from the previous batch.

    These are the points where a job that infers a schema per batch changes its output.
    """
    # Id types are ordered from narrowest to widest, so a batch takes its highest-ranked type.
    id_types = lit(["absent", "bigint", "double", "string"])
    id_json = col("id")
    id_rank = (
        when(id_json.isNull(), 0)
        .when(json_values.as_long(id_json).isNotNull(), 1)
        .when(json_values.is_number(id_json), 2)
        .otherwise(3)
    )
    field_names = when(parsing.is_malformed(), lit([CORRUPT_FIELD])).otherwise(
        parsing.field_names()
    )
    batch_fields_df = (
        parsing.with_fields(records, {"id": "message_id"})
        .withColumns(
            {"batch": bucket_number("msg_ts", batch_micros), "id_rank": id_rank}
        )
        .withColumn("name", explode_outer(field_names))
        .groupBy("batch", "name")
        .agg(F.max("id_rank").alias("id_rank"))
    )
    batch_schemas_df = batch_fields_df.groupBy("batch").agg(
        sort_array(collect_list("name")).alias("names"),
        get(id_types, F.max("id_rank")).alias("id_type"),
    )

    with_previous_df = ordered.with_running_aggregates(
        batch_schemas_df,
        {"previous": ordered.max_aggregate(struct("batch", "names", "id_type"))},
        keys=[],
        order=col("batch"),
        block_bits=12,
        exclusive=True,
    )
    previous_names = coalesce("previous.names", array().cast("array<string>"))
    previous_type = col("previous.id_type")
    has_drift = (col("names") != previous_names) | ~col("id_type").eqNullSafe(
        previous_type
    )
    return with_previous_df.where(has_drift).select(
        timestamp_micros(col("batch") * batch_micros).alias("batch_start"),
        "id_type",
        previous_type.alias("previous_id_type"),
        array_join(array_except("names", previous_names), ",").alias("added"),
        array_join(array_except(previous_names, "names"), ",").alias("removed"),
    )


def flatten(records: DataFrame) -> DataFrame:
    """Flatten each record's payload to one row per leaf, identified by its JSON pointer (RFC 6901).

    Payloads with no possible nesting are flattened lazily. The rest are exploded a few levels
    per pass, without a shuffle, until only leaves remain. Each pass is written to the shared
    checkpoint directory.
    """
    work_dir = create_work_dir(records.sparkSession, "leaves")
    may_be_nested = parsing.plain_text().rlike(r"(?s).[\[{]")
    leaf_dfs = [_explode_top_level(records.where(~may_be_nested))]
    nodes_df = _explode_top_level(records.where(may_be_nested))
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes_df = _flatten_one_level(nodes_df)
        observation = Observation()
        path = f"{work_dir}/pass-{len(leaf_dfs)}"
        nodes_df.observe(
            observation, count_if(_has_children()).alias("nodes")
        ).write.parquet(path)
        checkpoint_df = records.sparkSession.read.schema(nodes_df.schema).parquet(path)
        leaf_dfs.append(checkpoint_df.where(~_has_children()))
        if not observation.get["nodes"]:
            return _infer_leaf_types(reduce(DataFrame.union, leaf_dfs))
        nodes_df = checkpoint_df.where(_has_children())


def _has_children() -> Column:
    json = col("json")
    is_container = json.isNotNull() & (json.startswith("{") | json.startswith("["))
    return is_container & ~json.isin("{}", "[]")


def _explode_top_level(records: DataFrame) -> DataFrame:
    parsed_df = parsing.with_members(deduplicate_records(records, "value"))
    return _explode_children(parsed_df.withColumn("leaf_path", lit("")), col("members"))


def _flatten_one_level(nodes_df: DataFrame) -> DataFrame:
    """Explode objects and arrays into their children. Leaves pass through as one unnamed child."""
    json = col("json")

    def build_child(value: Column, name: Column) -> Column:
        return struct(name.cast("string").alias("name"), value.alias("json"))

    children = (
        when(~_has_children(), array(build_child(json, lit(None))))
        .when(
            json.startswith("["),
            transform(json_objects.extract_elements(json), build_child),
        )
        .otherwise(json_objects.members(json))
    )
    return _explode_children(nodes_df, children)


def _explode_children(nodes_df: DataFrame, children: Column) -> DataFrame:
    exploded_df = nodes_df.select(*POSITION_COLUMNS, "leaf_path", inline(children))
    escaped_name = replace(replace("name", lit("~"), lit("~0")), lit("/"), lit("~1"))
    return exploded_df.select(
        *POSITION_COLUMNS,
        concat_ws("/", "leaf_path", escaped_name).alias("leaf_path"),
        "json",
    )


def _infer_leaf_types(leaves_df: DataFrame) -> DataFrame:
    json = col("json")
    inferred_type = col("found")
    kind = (
        when(inferred_type == "bigint", "integer")
        .when(inferred_type == "double", "number")
        .when(inferred_type.isin("struct", "array"), "empty")
        .otherwise(coalesce(inferred_type, lit("null")))
    )
    is_text = inferred_type.isin("string", "bigint", "boolean")
    return leaves_df.withColumn("found", json_values.kind(json)).select(
        *POSITION_COLUMNS,
        "leaf_path",
        kind.alias("kind"),
        when(is_text, json_values.as_text(json)).alias("leaf_text"),
        when(inferred_type == "double", json_values.as_double(json)).alias(
            "leaf_number"
        ),
    )
