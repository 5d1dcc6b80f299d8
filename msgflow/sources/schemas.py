"""Schema definitions for topics and related tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A topic record. Rows with the same partition_id and msg_offset are duplicates.
RECORD_SCHEMA = build_schema(
    msg_offset=LongType(),
    partition_id=LongType(),
    topic=StringType(),
    msg_key=BinaryType(),
    value=BinaryType(),
    msg_ts=TimestampType(),
    ts_type=IntegerType(),
)

POSITION_COLUMNS = ("partition_id", "msg_offset")

# Payload schema expected by consumers of the enriched topic. IDs must fit in 32 bits.
ENRICHED_PAYLOAD_SCHEMA = build_schema(
    message_id=IntegerType(), is_even=BooleanType(), next_message_id=IntegerType()
)

# Field of an enriched message that holds the raw input when it is not a JSON object.
CORRUPT_FIELD = "_corrupt_record"

# Consumer group offset commits; committed_offset is the next offset the group will read.
COMMIT_SCHEMA = build_schema(
    group_id=StringType(),
    partition_id=LongType(),
    committed_offset=LongType(),
    commit_ts=TimestampType(),
    member_id=StringType(),
)

CONSUMER_GROUP_SCHEMA = build_schema(group_id=StringType(), reset_policy=StringType())

STORED_MESSAGE_SCHEMA = build_schema(
    message_id=LongType(), value=StringType(), msg_ts=TimestampType()
)

PHRASE_SCHEMA = build_schema(phrase_id=LongType(), my_col=StringType())

SINGLE_TEXT_SCHEMA = build_schema(my_col=StringType())
