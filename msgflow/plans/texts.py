"""Queries on plain text tables: explicit schemas, column renaming and alternating case."""

from pyspark.sql import DataFrame, SparkSession

from msgflow.functions.text import register_sql_functions
from msgflow.plans import inputs
from msgflow.sources.schemas import SINGLE_TEXT_SCHEMA
from msgflow.sources.tables import name_values, read_parquet_with_schema


def declared_schema_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the phrases table with an explicit schema of one nullable string column."""
    return read_parquet_with_schema(
        spark, inputs.table_path(data_dir, "phrases"), SINGLE_TEXT_SCHEMA
    )


DECLARED_SCHEMA_TABLE_SQL = "SELECT my_col FROM phrases"


def rename_value_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored payloads as a single column named ``my_col``."""
    return name_values(inputs.table(spark, data_dir, "stored_messages"), "my_col")


RENAME_VALUE_COLUMN_SQL = "SELECT value AS my_col FROM stored_messages"


def alternate_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each phrase to alternating case with the SQL function ``up_low_str``."""
    register_sql_functions(spark)
    phrases_df = inputs.table(spark, data_dir, "phrases")
    return phrases_df.selectExpr("phrase_id", "up_low_str(my_col) AS alternated")


# DuckDB's case mapping is one-to-one, so letters that expand to several characters are special-cased.
ALTERNATE_CASE_SQL = """
SELECT phrase_id, array_to_string(list_transform(regexp_extract_all(my_col, '(?s).'),
    lambda letter, n: CASE WHEN n % 2 = 1
        THEN CASE letter WHEN 'ß' THEN 'SS' WHEN 'ﬁ' THEN 'FI' ELSE upper(letter) END
        ELSE CASE letter WHEN 'İ' THEN 'i' || chr(775) ELSE lower(letter) END END), '')
    AS alternated
FROM phrases
"""
