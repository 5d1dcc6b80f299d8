"""Export topics to JSON Lines files for external systems, and load those exports."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from msgflow.functions.text import key_text, payload_text
from msgflow.sources.paths import SharedPath
from msgflow.sources.schemas import POSITION_COLUMNS

LINE_SCHEMA = "partition_id bigint, msg_offset bigint, msg_ts timestamp, key_text string, value string"

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "lineSep": "\n",
}
_MANIFEST = "_manifest.json"


class CorruptExportError(ValueError):
    """Raised when an export is incomplete or its data does not match the manifest."""


def export_json_lines(records: DataFrame, output_dir: str) -> int:
    """Write records as JSON Lines to a new directory and return the row count.

    The manifest holds the row count and is written last, so it also serves as a success marker.
    """
    observation = Observation()
    export_df = records.select(*POSITION_COLUMNS, "msg_ts", key_text(), payload_text())
    export_df = export_df.observe(observation, count("*").alias("rows"))
    export_df.write.options(**_JSON_OPTIONS, ignoreNullFields="false").json(output_dir)
    (SharedPath(records.sparkSession, output_dir) / _MANIFEST).write_json(
        observation.get
    )
    return observation.get["rows"]


def load_json_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load an export, validating in one pass that no rows are malformed or missing."""
    manifest = SharedPath(spark, input_dir) / _MANIFEST
    if not manifest.exists():
        raise CorruptExportError(
            f"{input_dir} has no manifest; the export did not finish"
        )
    expected_count = manifest.read_json()["rows"]
    df = (
        spark.read.schema(LINE_SCHEMA)
        .options(**_JSON_OPTIONS, mode="FAILFAST")
        .json(input_dir)
    )
    # Count every column so that column pruning cannot skip parsing any of them.
    counts = df.agg(
        count("*").alias("lines"), *(count(name).alias(name) for name in df.columns)
    ).first()
    complete_count = min(counts[name] for name in (*POSITION_COLUMNS, "msg_ts"))
    if not expected_count == counts.lines == complete_count:
        raise CorruptExportError(
            f"{input_dir}: exported {expected_count} rows, found {counts.lines}, {complete_count} of them complete"
        )
    return df
