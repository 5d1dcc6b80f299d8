"""Payload profiling and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from msgflow.operators import parsing, quality, structure, templates
from msgflow.plans import inputs
from msgflow.plans import sql_terms as sql

EXTRACTED_FIELDS = ("is_even", "note", "meta", "tags")

# Index of the last occurrence of each field name in a parsed row's `names` list.
_LAST_PLACES = "[i FOR i IN range(1, len(names) + 1) IF NOT list_contains(names[i + 1:], names[i])]"


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``EXTRACTED_FIELDS`` from each enriched record as strings, without a schema."""
    return parsing.extract_fields(
        inputs.records(spark, data_dir, "enriched"), EXTRACTED_FIELDS
    )


EXTRACT_FIELDS_SQL = f"""
SELECT partition_id, msg_offset,
    {", ".join(f"{sql.field(name)}::JSON ->> '$' AS {name}" for name in EXTRACTED_FIELDS)}
FROM {sql.with_parsed_payload(sql.records("enriched"))}
"""


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each inbound field's inferred type, frequency, and first and last seen timestamps."""
    return structure.infer_schema(inputs.records(spark, data_dir, "inbound"))


INFER_PAYLOAD_SCHEMA_SQL = f"""
WITH fields AS (
    SELECT msg_ts, names[i] AS field_name, {sql.kind("vals[i]")} AS kind
    FROM (SELECT *, unnest({_LAST_PLACES}) AS i FROM {sql.with_parsed_payload(sql.records("inbound"))}))
SELECT field_name,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds, count(*) AS records,
    count(*) FILTER (kind IS NULL) AS null_values, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM fields GROUP BY field_name
"""


def schema_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten-second inbound batches whose inferred schema differs from the previous one."""
    return structure.schema_drift(inputs.records(spark, data_dir, "inbound"))


SCHEMA_DRIFT_BY_BATCH_SQL = f"""
WITH batches AS (
    SELECT {sql.time_bucket("msg_ts", "10 seconds")} AS batch_start,
        list_sort(list_distinct(flatten(list(
            if(doc IS NULL AND NOT blank, ['_corrupt_record'], names))))) AS fields,
        CASE WHEN count(id_kind) = 0 THEN 'absent' WHEN bool_and(id_kind = 'bigint') THEN 'bigint'
            WHEN bool_and(id_kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS id_type
    FROM (SELECT *, {sql.kind(sql.field("message_id"))} AS id_kind
        FROM {sql.with_parsed_payload(sql.rows("inbound"))})
    GROUP BY 1),
paired AS (
    SELECT *, lag(id_type) OVER in_time AS previous_id_type,
        coalesce(lag(fields) OVER in_time, []) AS previous
    FROM batches WINDOW in_time AS (ORDER BY batch_start))
SELECT batch_start, id_type, previous_id_type,
    array_to_string([f FOR f IN fields IF NOT list_contains(previous, f)], ',') AS added,
    array_to_string([f FOR f IN previous IF NOT list_contains(fields, f)], ',') AS removed
FROM paired WHERE fields <> previous OR id_type IS DISTINCT FROM previous_id_type
"""


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten inbound payloads to one row per JSON leaf so that any nested field can be queried."""
    return structure.flatten(inputs.records(spark, data_dir, "inbound"))


FLATTEN_PAYLOADS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT partition_id, msg_offset, '' AS leaf_path, json(doc)::VARCHAR AS node
    FROM {sql.with_parsed_payload(sql.records("inbound"))} WHERE doc IS NOT NULL
    UNION ALL
    SELECT partition_id, msg_offset,
        leaf_path || '/' || replace(replace(names[i], '~', '~0'), '/', '~1'), vals[i]
    FROM (SELECT *, unnest({_LAST_PLACES}) AS i
    FROM (SELECT *, (json_extract(node, '$.*') || json_extract(node, '$[*]'))::VARCHAR[] AS vals,
        json_keys(node) || range(json_array_length(node)::BIGINT)::VARCHAR[] AS names FROM nodes)))
SELECT partition_id, msg_offset, leaf_path,
    CASE found WHEN 'bigint' THEN 'integer' WHEN 'double' THEN 'number' WHEN 'struct' THEN 'empty'
        WHEN 'array' THEN 'empty' ELSE coalesce(found, 'null') END AS kind,
    CASE WHEN found IN ('string', 'bigint', 'boolean') THEN node::JSON ->> '$' END AS leaf_text,
    CASE WHEN found = 'double' THEN node::DOUBLE END AS leaf_number
FROM (SELECT *, {sql.kind("node")} AS found FROM nodes)
WHERE leaf_path <> '' AND (node IN ('{{}}', '[]') OR node[1] NOT IN ('{{', '['))
"""


def typed_parse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that the append job's declared schema parses as null, by field and cause."""
    return quality.parse_loss(inputs.records(spark, data_dir, "enriched"))


TYPED_PARSE_LOSS_SQL = f"""
WITH fields AS (
    SELECT doc, unnest(['message_id', 'is_even', 'next_message_id']) AS field_name,
        unnest([{sql.field("message_id")}, {sql.field("is_even")},
            {sql.field("next_message_id")}]) AS json,
        unnest([message_id IS NOT NULL, is_even IS NOT NULL, next_message_id IS NOT NULL]) AS fits
    FROM (SELECT *, {sql.DECLARED_COLUMNS} FROM {sql.with_parsed_payload(sql.records("enriched"))}))
SELECT field_name,
    CASE WHEN doc IS NULL THEN 'no_object' WHEN json IS NULL THEN 'absent' WHEN fits THEN 'kept'
        WHEN field_name <> 'is_even' AND regexp_full_match(json, '-?[0-9]+') THEN 'too_wide'
        WHEN json LIKE '"%' THEN 'quoted' ELSE 'other_type' END AS outcome,
    count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS share
FROM fields GROUP BY 1, 2
"""


def payload_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound and enriched records by hour and payload validation result."""
    return quality.quality_by_hour(
        inputs.read_topics(spark, data_dir, "inbound", "enriched")
    )


PAYLOAD_QUALITY_BY_HOUR_SQL = " UNION ALL ".join(f"""
    SELECT '{topic}' AS topic, hour_start, kind, count(*) AS records,
        count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
    FROM (SELECT date_trunc('hour', msg_ts) AS hour_start,
            CASE WHEN text IS NULL THEN 'null' WHEN blank THEN 'blank'
                WHEN doc IS NULL THEN 'not_object'
                WHEN {sql.field("message_id")} IS NULL THEN 'id_absent'
                WHEN id IS NULL THEN 'id_unusable' ELSE 'ok' END AS kind
        FROM {sql.with_parsed_payload(sql.records(topic))})
    GROUP BY hour_start, kind""" for topic in ("inbound", "enriched"))


def enrichment_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enriched records whose ``is_even`` or ``next_message_id`` conflicts with their id."""
    return quality.rule_violations(inputs.records(spark, data_dir, "enriched"))


ENRICHMENT_RULE_AUDIT_SQL = f"""
SELECT * FROM (
    SELECT partition_id, msg_offset, unnest(CASE WHEN id IS NULL THEN ['no_id'] ELSE [
        CASE WHEN stated IS NULL THEN 'no_flag' WHEN stated <> (id % 2 = 0) THEN 'wrong_parity' END,
        CASE WHEN successor IS NULL THEN 'no_successor'
            WHEN successor <> id::HUGEINT + 1 THEN 'wrong_successor' END] END) AS violation,
        id AS message_id
    FROM (SELECT *, {sql.boolean(sql.field("is_even"))} AS stated,
            {sql.integer(sql.field("next_message_id"))} AS successor
        FROM {sql.with_parsed_payload(sql.records("enriched"))}))
WHERE violation IS NOT NULL
"""


def malformed_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group malformed inbound payloads by pattern after masking their numbers."""
    return quality.malformed_patterns(inputs.records(spark, data_dir, "inbound"))


MALFORMED_PATTERNS_SQL = f"""
SELECT regexp_replace(text, '[0-9]+', '#', 'g') AS pattern, count(*) AS records,
    count(DISTINCT msg_key) AS senders, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
    min(text) AS example
FROM {sql.with_parsed_payload(sql.records("inbound"))} WHERE doc IS NULL AND NOT blank GROUP BY 1
"""


def malformed_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster malformed inbound payloads into templates, replacing variable tokens with ``<*>``."""
    return templates.fault_families(inputs.records(spark, data_dir, "inbound"))
