"""Text column expressions for key and payload decoding and alternating case."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
)

# The column function and the SQL function share this template, so they cannot drift apart.
_ALTERNATE_CASE_SQL = (
    "array_join(transform(split({text}, ''), "
    "(letter, place) -> if(place % 2 = 0, upper(letter), lower(letter))), '')"
)


def utf8_text(col_name: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid bytes with U+FFFD. Null stays null."""
    return make_valid_utf8(col(col_name).cast("string"))


def payload_text() -> Column:
    """Decode the record payload into the string column ``value``."""
    return utf8_text("value").alias("value")


def key_text() -> Column:
    """Decode the record key into the string column ``key_text``."""
    return utf8_text("msg_key").alias("key_text")


def payload_bytes() -> Column:
    """Return the payload size in bytes as ``value_bytes``; a tombstone has size 0."""
    return coalesce(octet_length("value"), lit(0)).cast("long").alias("value_bytes")


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or only spaces, tabs and line breaks. Null stays null."""
    return ~text.rlike(r"[^ \t\r\n]")


def alternate_case(col_name: str) -> Column:
    """Convert a string column to alternating case, uppercase first: ``false`` becomes ``FaLsE``.

    Positions are counted in code points. Each is converted separately, so a character that
    expands (ß to SS) does not affect the case of the characters after it.
    """
    quoted = "`" + col_name.replace("`", "``") + "`"
    return expr(_ALTERNATE_CASE_SQL.format(text=quoted))


def register_sql_functions(spark: SparkSession) -> None:
    """Register :func:`alternate_case` as the SQL function ``up_low_str``.

    Spark inlines SQL functions into the query plan, so no Python worker is needed.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION up_low_str(phrase STRING) RETURNS STRING RETURN "
        + _ALTERNATE_CASE_SQL.format(text="phrase")
    )
