"""Bitmaps that represent sets of bigints as rows of 64-bit words.

Offsets and ids are mostly sequential, so ``bit_or`` per word aggregates up to 64 distinct values,
and all their duplicates, into one row before a shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, call_function, lit, shiftright

WORD_BITS = 6


def word_index(number: Column | str) -> Column:
    """Return the index of the word containing ``number``, aliased as ``word``."""
    return shiftright(number, WORD_BITS).alias("word")


def bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``number`` set."""
    return call_function("shiftleft", lit(1).cast("long"), _bit_position(number))


def count_bits_from(bits: Column, number: Column) -> Column:
    """Count the set bits at or above the position of ``number`` within its word."""
    return bit_count(call_function("shiftrightunsigned", bits, _bit_position(number)))


def _bit_position(number: Column) -> Column:
    return number.bitwiseAND((1 << WORD_BITS) - 1).cast("int")
