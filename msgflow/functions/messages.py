"""Column expressions for message id arithmetic and JSON serialization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    count_if,
    factorial,
    lit,
    rand,
    struct,
    to_json,
    try_add,
    when,
)

RANDOM_BUCKETS = 100


def raw_message(message_id: Column) -> Column:
    """Build the JSON payload that a producer sends for a message id."""
    return concat(lit('{"message_id": '), message_id.cast("string"), lit("}"))


def json_message(*fields: Column | str) -> Column:
    """Serialize the fields as a compact JSON column named ``value``, omitting null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "true"}).alias("value")


def parity(message_id: Column) -> Column:
    """Return true for an even id and false for an odd or null id. The result is never null."""
    return coalesce(message_id % 2 == 0, lit(False))


def successor(message_id: Column) -> Column:
    """Return the next id, or null on overflow so that one extreme id cannot fail the stream."""
    return try_add(message_id, lit(1))


def digit_factorial(message_id: Column) -> Column:
    """Return the factorial of ``message_id % 10``, or null if the remainder is negative."""
    return factorial((message_id % 10).cast("int"))


def random_bucket(seed: int | None = None) -> Column:
    """Return a uniform random integer from 0 to 99, drawn independently for each row."""
    return (rand(seed) * RANDOM_BUCKETS).cast("int")


def alternating_flag(is_even: Column) -> Column:
    """Format a boolean in alternating case, using literals to avoid per-row case conversion."""
    return when(is_even, "TrUe").when(~is_even, "FaLsE")


def parity_name(flag: Column) -> Column:
    """Map a parity flag to ``even`` or ``odd``, or to ``unflagged`` if it is null."""
    return when(flag, "even").when(~flag, "odd").otherwise("unflagged")


def parity_counters(flag: Column) -> list[Column]:
    """Return the count aggregates ``even_counter``, ``odd_counter`` and ``unflagged``."""
    return [
        count_if(flag).alias("even_counter"),
        count_if(~flag).alias("odd_counter"),
        count_if(flag.isNull()).alias("unflagged"),
    ]
