"""Convert the JSON text returned by :mod:`msgflow.functions.json_objects` to typed values.

There is no type coercion: ``"7"`` and ``7.0`` are not integers. Values that do not fit the target
type become null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    get_json_object,
    lit,
    octet_length,
    regexp_extract_all,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)


def is_string(json: Column) -> Column:
    return json.startswith('"')


def is_number(json: Column) -> Column:
    # Of the characters that can start a JSON value, only "-" and digits sort in this range.
    return json.between("-", ":")


def is_integer(json: Column) -> Column:
    """Return whether the value is a number of any size with no fraction or exponent."""
    return json.rlike(r"\A-?[0-9]+\z")


def as_long(json: Column) -> Column:
    """Parse a 64-bit integer."""
    return _as_integer(json, "long")


def as_int(json: Column) -> Column:
    """Parse a 32-bit integer."""
    return when(octet_length(json) <= len(str(-(2**31))), _as_integer(json, "int"))


def _as_integer(json: Column, integer_type: str) -> Column:
    # A failed cast throws an exception internally, which is slow, so skip common non-integers.
    return when(is_number(json) & ~json.contains("."), json.try_cast(integer_type))


def as_double(json: Column) -> Column:
    """Parse any JSON number as a double."""
    return when(is_number(json), json.cast("double"))


def as_boolean(json: Column) -> Column:
    return when(json == "true", True).when(json == "false", False)


def as_string(json: Column) -> Column:
    """Return the unescaped content of a JSON string."""
    content = when(json.contains("\\"), get_json_object(json, "$"))
    return when(is_string(json), content.otherwise(btrim(json, lit('"'))))


def as_text(json: Column) -> Column:
    """Return the content of a string, or the JSON text of any other value."""
    return coalesce(as_string(json), with_emoji_unescaped(json))


def with_emoji_unescaped(json: Column) -> Column:
    """Unescape the surrogate pairs that Spark's parser emits for characters above U+FFFF."""

    def unescape_token(token: Column) -> Column:
        character = as_string(concat(lit('"'), token, lit('"')))
        return when(token.startswith(r"\uD"), character).otherwise(token)

    tokens = regexp_extract_all(json, lit(r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]+"), 0)
    unescaped = array_join(transform(tokens, unescape_token), "")
    return when(json.contains(r"\uD"), unescaped).otherwise(json)


def as_flag(json: Column) -> Column:
    """Parse a boolean leniently, as the counters do: true, t, yes, y, 1 or false, f, no, n, 0.

    Quotes, case and surrounding whitespace are ignored.
    """
    return coalesce(
        as_boolean(json), coalesce(as_string(json), json).try_cast("boolean")
    )


_READERS = {
    IntegerType(): as_int,
    LongType(): as_long,
    DoubleType(): as_double,
    BooleanType(): as_boolean,
    StringType(): as_string,
}


def get_reader(data_type: DataType) -> Callable[[Column], Column]:
    """Return the reader function for an int, bigint, double, boolean or string type."""
    if data_type not in _READERS:
        raise ValueError(
            f"a payload field cannot be declared as {data_type.simpleString()}"
        )
    return _READERS[data_type]


def kind(json: Column) -> Column:
    """Infer the type name of a JSON value, or return null for null input.

    The name is ``string``, ``struct``, ``array``, ``boolean``, ``bigint`` or ``double``.
    """
    return (
        when(is_string(json), "string")
        .when(json.startswith("{"), "struct")
        .when(json.startswith("["), "array")
        .when(json.isin("true", "false"), "boolean")
        .when(as_long(json).isNotNull(), "bigint")
        .when(json.isNotNull(), "double")
    )


def to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    return btrim(to_json(array(text)), lit("[]"))
