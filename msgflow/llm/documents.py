"""Helpers for identifying documents and adding result columns to DataFrames of any schema.

A document table has a bigint ``doc_id`` and a ``text`` column. Each distinct pair of the two is one
document, so rows with the same id and text get the same result. Documents are ordered by id, nulls
last, with ties broken by a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

IDENTITY_COLUMNS = ["doc_order", "text_hash"]

_MAX_DOC_ORDER = 2**63 - 1


def build_identity_columns() -> list[Column]:
    """Build the ``IDENTITY_COLUMNS``, which are never null and sort in document order."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ORDER)).alias("doc_order"),
        xxhash64("text").alias("text_hash"),
    ]


def nest_rows(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unnest_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Reverse :func:`nest_rows` and add ``results``, replacing any columns with the same names."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in names),
        *(result.alias(name) for name, result in results.items()),
    )


def expand_struct(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the ``result`` struct as a top-level column."""
    return unnest_with_result(nest_rows(df, result.alias("result")))


def unnest_with_result(df: DataFrame) -> DataFrame:
    """Reverse :func:`nest_rows` and flatten the ``result`` struct into top-level columns."""
    fields = df.schema["result"].dataType.names
    return unnest_rows(df, **{name: col("result")[name] for name in fields})
