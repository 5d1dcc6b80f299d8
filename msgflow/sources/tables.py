"""Read, create and validate DataFrames with explicit schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


def check_schema(actual_schema: StructType, declared: StructType, source: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with the expected type.

    ``timestamp_ntz`` is accepted for ``timestamp`` because Parquet readers interpret it as UTC.
    """
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in declared:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected and (actual, expected) != (
            "timestamp_ntz",
            "timestamp",
        ):
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch(f"{source}: {'; '.join(errors)}")


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet file or directory.

    The source is validated first because Spark would silently fill missing columns with nulls.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def name_values(df: DataFrame, column_name: str) -> DataFrame:
    """Select only the ``value`` column and rename it to ``column_name``."""
    return df.select("value").withColumnRenamed("value", column_name)
