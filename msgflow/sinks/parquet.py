"""Shared Parquet writer configuration."""

from pyspark.sql import DataFrame, DataFrameWriter

# These columns are mostly unique, so Parquet would build a dictionary only to discard it.
_HIGH_CARDINALITY_COLUMNS = (
    "value",
    "msg_offset",
    "msg_ts",
    "message_id",
    "next_message_id",
)

PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in _HIGH_CARDINALITY_COLUMNS
}


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a configured Parquet writer. The path passed to ``save`` must not exist yet."""
    return df.write.format("parquet").options(**PARQUET_OPTIONS)
