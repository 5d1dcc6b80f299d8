"""Parse JSON strings with per-batch schema inference."""

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from msgflow.sources.schemas import CORRUPT_FIELD


def read_inferred(json_df: DataFrame) -> DataFrame:
    """Parse a single string column with Spark's JSON reader, scanning once to infer the schema.

    Malformed records go to the ``_corrupt_record`` column. The session should be case-sensitive,
    otherwise field names that differ only in case collide.
    """
    spark = json_df.sparkSession
    # PySpark only exposes this reader for RDDs, which would pass every row through Python twice.
    java_dataset = getattr(json_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )

    def parse_json(corrupt_column: str, schema: StructType | None = None) -> DataFrame:
        reader = spark.read.option("columnNameOfCorruptRecord", corrupt_column)
        if schema is not None:
            reader = reader.schema(schema)
        return DataFrame(reader._jreader.json(java_dataset), spark)

    # Infer with a placeholder name so a payload's own `_corrupt_record` cannot fail the batch.
    placeholder = uuid.uuid4().hex
    inferred_fields = [
        field for field in parse_json(placeholder).schema if field.name != placeholder
    ]
    read_schema = StructType(
        [*inferred_fields, StructField(CORRUPT_FIELD, StringType())]
    )
    return parse_json(CORRUPT_FIELD, _merge_duplicate_fields(read_schema))


def _merge_duplicate_fields(data_type: DataType) -> DataType:
    """Recursively merge the duplicate fields inferred from repeated keys in a JSON object."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_merge_duplicate_fields(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    types = defaultdict(list)
    for field in data_type:
        types[field.name].append(_merge_duplicate_fields(field.dataType))
    return StructType(
        [StructField(name, _widest_type(types[name])) for name in sorted(types)]
    )


def _widest_type(types: list[DataType]) -> DataType:
    if all(data_type == types[0] for data_type in types):
        return types[0]
    all_numeric = all(isinstance(data_type, NumericType) for data_type in types)
    return DoubleType() if all_numeric else StringType()
