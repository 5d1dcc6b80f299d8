"""Shared SQL for the DuckDB reference queries: decoding text and parsing JSON, ids and flags."""

# Regexes over hex digits: a valid UTF-8 sequence, and the longest prefix of a truncated one.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_START = f"(?:E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_START = f"(?:F0[9AB].|F[123]{_CONTINUATION_BYTE}|F48.)"
_VALID_UTF8_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_START}{_CONTINUATION_BYTE}|{_FOUR_BYTE_START}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_UTF8_SEQUENCE = (
    f"{_THREE_BYTE_START}|{_FOUR_BYTE_START}(?:{_CONTINUATION_BYTE})?|.."
)


def text(blob: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"""coalesce(try(decode({blob})), array_to_string(list_transform(
        regexp_extract_all(hex({blob}), '{_VALID_UTF8_SEQUENCE}|{_INVALID_UTF8_SEQUENCE}'),
        lambda part: coalesce(try(decode(unhex(part))), chr(65533))), ''))"""


def field(name: str) -> str:
    """Extract a field's last occurrence in a parsed row as JSON text; null if missing or null."""
    return f"nullif(list_reverse(vals)[list_position(list_reverse(names), '{name}')], 'null')"


def integer(json: str, sql_type: str = "BIGINT") -> str:
    return f"if(regexp_full_match({json}, '-?[0-9]+'), try_cast({json} AS {sql_type}), NULL)"


def boolean(json: str) -> str:
    return f"CASE {json} WHEN 'true' THEN true WHEN 'false' THEN false END"


def kind(json: str) -> str:
    return f"""CASE WHEN {json} LIKE '"%' THEN 'string' WHEN {json} LIKE '{{%' THEN 'struct'
        WHEN {json} LIKE '[%' THEN 'array' WHEN {json} IN ('true', 'false') THEN 'boolean'
        WHEN {integer(json)} IS NOT NULL THEN 'bigint' WHEN {json} <> 'null' THEN 'double' END"""


def time_bucket(timestamp: str, width: str) -> str:
    return f"time_bucket(INTERVAL '{width}', {timestamp}, TIMESTAMP '1970-01-01')"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp})) AS {timestamp}"


def rows(topic: str) -> str:
    """Build a subquery over a topic's rows, adding ``key_text``, ``text`` and ``value_bytes``."""
    return _with_decoded_text(f"{topic}_records")


def records(topic: str) -> str:
    """Build the same subquery as :func:`rows`, with redelivered records deduplicated."""
    return _with_decoded_text(f"(SELECT DISTINCT * FROM {topic}_records)")


def _with_decoded_text(source: str) -> str:
    return f"""(SELECT * REPLACE ({utc("msg_ts")}), {text("msg_key")} AS key_text,
        {text("value")} AS text, coalesce(octet_length(value), 0) AS value_bytes FROM {source})"""


def with_parsed_payload(source: str) -> str:
    """Add ``doc`` (the leading JSON object, or null), its ``names`` and ``vals``, and the
    ``blank``, ``id`` and ``flag`` columns.

    DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so they are rejected explicitly.
    """
    return rf"""(
    SELECT *, {integer(field("message_id"))} AS id,
        CASE WHEN word IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN word IN ('false', 'f', 'no', 'n', '0') THEN false END AS flag
    FROM (SELECT *, lower(trim({field("is_even")}::JSON ->> '$', E' \t\r\n')) AS word
    FROM (SELECT *, json_keys(doc) AS names, json_extract(doc, '$.*')::VARCHAR[] AS vals
    FROM (SELECT *, CASE WHEN NOT regexp_matches(
            regexp_replace(lenient, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf')
        THEN lenient END AS doc
    FROM (SELECT *, regexp_full_match(text, '[ \t\r\n]*') AS blank,
        CASE WHEN NOT regexp_matches(text, '^[ \t\r\n]*[{{]') THEN NULL
            WHEN json_valid(text) THEN text
            ELSE list_filter(
                list_transform(range(1, len(string_split(text, '}}'))),
                    lambda n: array_to_string(string_split(text, '}}')[:n], '}}') || '}}'),
                lambda head: json_valid(head))[1] END AS lenient
    FROM {source})))))"""


COMMITS = f"(SELECT * REPLACE ({utc('commit_ts')}) FROM offset_commits)"

LATEST_COMMITS = f"""(SELECT * FROM {COMMITS} QUALIFY row_number() OVER (
    PARTITION BY group_id, partition_id ORDER BY commit_ts DESC, committed_offset DESC) = 1)"""

PARITY_COUNTERS = (
    "count(*) FILTER (flag) AS even_counter, count(*) FILTER (NOT flag) AS odd_counter"
)

DECLARED_COLUMNS = f"""{integer(field("message_id"), "INTEGER")} AS message_id,
    {boolean(field("is_even"))} AS is_even,
    {integer(field("next_message_id"), "INTEGER")} AS next_message_id"""

ENRICHED_COLUMNS = """id AS message_id, coalesce(id % 2 = 0, false) AS is_even,
    try_cast(id::HUGEINT + 1 AS BIGINT) AS next_message_id"""

ENRICHED_JSON = """concat('{', '"message_id":' || id || ',',
    '"is_even":', coalesce(id % 2 = 0, false),
    ',"next_message_id":' || try_cast(id::HUGEINT + 1 AS BIGINT), '}')"""


def enrich_preserving_fields(parsed_source: str) -> str:
    """Add ``ENRICHED_COLUMNS``, ``written`` (a JSON object with all fields) and ``field_names``."""
    return f"""(
    SELECT *, array_to_string(list_sort([f[1] FOR f IN fields]), ',') AS field_names,
        '{{' || array_to_string([to_json(f[1]) || ':' || f[2] FOR f IN fields], ',') || '}}'
            AS written
    FROM (SELECT *, {ENRICHED_COLUMNS}, list_filter(
        coalesce([(names[i], vals[i]) FOR i IN range(1, len(names) + 1)
            IF NOT list_contains(names[i + 1:] || ['is_even', 'next_message_id'], names[i])], [])
        || [('_corrupt_record', if(doc IS NULL AND NOT blank, to_json(text)::VARCHAR, NULL)),
            ('is_even', is_even::VARCHAR), ('next_message_id', next_message_id::VARCHAR)],
        lambda f: f[2] <> 'null') AS fields
    FROM {parsed_source}))"""
