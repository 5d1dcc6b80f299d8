"""Regex fast path for typical machine-generated JSON objects.

Input is *plain* if it is exactly one flat object on a single line, with no nulls or escape
sequences. One regex match validates this and extracts the requested values. All other input,
valid or not, falls back to :mod:`msgflow.functions.json_objects`, which takes twice as long.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

# Characters allowed unescaped in a string, most common range first. U+FFFD is excluded, so input
# with invalid bytes is never plain, and payloads need no UTF-8 validation before matching.
_STRING_CHARS_PATTERN = r"[\]-\x{D7FF}#-\[ !]*"
_VALUE_PATTERN = (
    rf'[1-9]\d*|"{_STRING_CHARS_PATTERN}"|true|false|-?(?:0|[1-9]\d*)\.\d+|-[1-9]\d*|0'
)
_MEMBER_PATTERN = r'"([^"]*)": *("[^"]*"|[^,}]*)'

# Plain JSON never contains a newline, so it is a safe delimiter for the extracted values.
_SEPARATOR = "\n"


def is_plain(text: Column) -> Column:
    return text.rlike(_build_plain_pattern([]))


def extract_packed(text: Column, names: Sequence[str]) -> Column:
    """Extract the last JSON value of each of the distinct ``names`` into one delimited string.

    Use :func:`is_extracted` to check for success and :func:`values` to unpack the result.
    """
    if not names:
        return when(is_plain(text), "}")
    if len(names) == 1:
        return regexp_extract(text, _build_plain_pattern(names), 1)
    replacement = _SEPARATOR.join(f"${index + 1}" for index in range(len(names) + 1))
    return regexp_replace(
        text, rf"(?s)\A(?:{_build_plain_pattern(names)}|.*)", replacement
    )


def is_extracted(packed: Column, names: Sequence[str]) -> Column:
    """Return whether extraction succeeded. Never null.

    The input must have been plain and, if only one field was requested, have contained it.
    """
    return (packed != "" if len(names) == 1 else packed.endswith("}")).eqNullSafe(True)


def values(packed: Column, names: Sequence[str]) -> Column:
    """Return an array with the JSON text of each field, or an empty string where it is missing."""
    return split(packed, _SEPARATOR) if len(names) > 1 else array(packed)


def extract_all_names(plain_json: Column) -> Column:
    """Return the field names of a plain JSON object in order, including duplicates."""
    return regexp_extract_all(plain_json, lit(_MEMBER_PATTERN), 1)


def extract_all_values(plain_json: Column) -> Column:
    """Return the values as JSON text, in the same order as :func:`extract_all_names`."""
    return regexp_extract_all(plain_json, lit(_MEMBER_PATTERN), 2)


def _build_plain_pattern(names: Sequence[str]) -> str:
    """Build a plain JSON regex capturing each named field's last value, then the closing brace."""
    field_alternatives = "".join(
        f'{_escape_name(name)}": *({_VALUE_PATTERN})|' for name in names
    )
    member_pattern = (
        f'"(?:{field_alternatives}{_STRING_CHARS_PATTERN}": *(?:{_VALUE_PATTERN}))'
    )
    # The possessive quantifier keeps matching linear and avoids a stack overflow.
    return rf"\A\{{(?:{member_pattern}(?:, *|\}}\z))++\z(?<=(\}}))"


def _escape_name(name: str) -> str:
    """Regex-escape a field name. Names that need JSON escaping are not plain and never match."""
    return "(?!)" if re.search(r'["\\\x00-\x1f]', name) else re.escape(name)
