"""Schemaless parsing of arbitrary JSON objects using Spark's JSON parser.

Input counts as an object if it starts with a complete JSON object, ignoring leading whitespace.
Keys are case-sensitive, duplicate keys resolve to the last value, and no input raises an error.
Values are returned as JSON text, so ``"7"`` and ``7`` remain distinct; JSON null becomes SQL null.
Use :mod:`msgflow.functions.json_values` to convert them to typed values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from msgflow.functions.json_values import to_json_string

# _add_markers prefixes every key with a space, so no key can collide with this column name.
_CORRUPT_RECORD_COLUMN = "unparsed"

# Skips strings and integers up to the next value that is a number with a fraction or an exponent.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*[,\]}])"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def fields(text: Column, names: Sequence[str]) -> Column:
    """Return an array with the JSON value of each of the distinct ``names``.

    Missing fields are null. The whole result is null if the input is not an object.
    """
    marked_names = [" " + name.replace('"', '" ') for name in names]
    aliases = [f"slot{index}" for index, _ in enumerate(names)]

    def extract_values(record: Column) -> Column:
        values = array(*(record[alias] for alias in aliases)).cast("array<string>")
        is_object = record.isNotNull() & record[_CORRUPT_RECORD_COLUMN].isNull()
        return when(is_object, transform(values, _restore_json))

    # The cast renames fields by position, because struct field lookup is case-insensitive.
    parsed = _parse_object(
        text, _string_schema(*marked_names, _CORRUPT_RECORD_COLUMN)
    ).cast(_string_schema(*aliases, _CORRUPT_RECORD_COLUMN))
    return _evaluate_once(parsed, extract_values)


def members(text: Column) -> Column:
    """Return one (``name``, ``json``) struct per distinct key, or null for non-object input."""

    def restore_member(entry: Column) -> Column:
        name = _unmark_quotes(substr(entry["key"], lit(2)))
        return struct(name.alias("name"), _restore_json(entry["value"]).alias("json"))

    entries = map_entries(_parse_object(text, "map<string, string>"))
    return transform(_evaluate_once(entries, _deduplicate_keys), restore_member)


def extract_elements(json_array: Column) -> Column:
    """Return the elements of a JSON array, each as JSON text."""
    return transform(
        from_json(_add_markers(json_array), "array<string>", _STRICT_JSON_OPTIONS),
        _restore_json,
    )


def _parse_object(text: Column, schema: StructType | str) -> Column:
    # The parser is slowest on malformed input, so skip text that has no closing brace.
    def parse(json_text: Column) -> Column:
        return when(
            json_text.contains("}"),
            from_json(_add_markers(json_text), schema, _STRICT_JSON_OPTIONS),
        )

    return _evaluate_once(text, parse)


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(entries)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(entries)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once no matter how often ``fn`` references it."""
    return transform(array(value), fn)[0]


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _add_markers(text: Column) -> Column:
    """Add markers that preserve types and precision during parsing, without affecting validity.

    Spark's parser strips a string's quotes when reading values as text, so a space is inserted
    after every quote. It is harmless after a closing quote and identifies a string after an opening
    one. The parser also rounds fractional numbers to doubles, so these are encoded as strings
    prefixed with ``#``.
    """
    # Unicode-escaped quotes need a marker too, or unmarking could remove a real space.
    normalized = regexp_replace(text, r"(?<!\\)((?:\\\\)*+)[\\]u0022", r'$1\\"')
    fully_marked = regexp_replace(
        _mark_quotes(normalized), _NEXT_FLOAT_PATTERN, '$1"#$2"'
    )
    # Both regexes are slow and rarely match, so only apply them when they might.
    needs_regex = text.rlike(r"\d[.eE]") | text.contains("u0022")
    return when(needs_regex, fully_marked).otherwise(_mark_quotes(text))


def _mark_quotes(text: Column) -> Column:
    return replace(text, lit('"'), lit('" '))


def _unmark_quotes(marked_text: Column) -> Column:
    return replace(marked_text, lit('" '), lit('"'))


def _restore_json(value: Column) -> Column:
    """Convert a value parsed from marked text back to standard JSON."""
    content = substr(value, lit(2))
    return (
        when(value.startswith(" "), to_json_string(_unmark_quotes(content)))
        .when(value.startswith("#"), content)
        .when(
            value.contains('"#'),
            _unmark_quotes(regexp_replace(value, '"#([^"]*)"', "$1")),
        )
        .otherwise(_unmark_quotes(value))
    )
