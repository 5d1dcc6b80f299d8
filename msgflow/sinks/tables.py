"""Parquet tables with append, overwrite or upsert semantics, one atomic segment per write.

Each write takes an optional label as an idempotency key. If the label is already committed, the
write is skipped and returns False. Superseded segments are retained for in-flight readers.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from msgflow.sinks.parquet import parquet_writer
from msgflow.sinks.segments import Segment, SegmentFolder
from msgflow.sources.paths import SharedPath
from msgflow.sources.tables import from_rows

COMPACTION_THRESHOLD = 16

# Maps each bucket to its parts as (segment name, compaction level) pairs, oldest first.
_Parts = dict[str, list[tuple[str, int]]]


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._options = options or {}
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = SegmentFolder(spark, path)

    def _write(self, df: DataFrame, label: str | None) -> bool:
        writer = parquet_writer(df.select(*self.schema.names)).options(**self._options)
        return self._folder.append(lambda segment: writer.save(segment.path), label)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return from_rows(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class AppendTable(_Table):
    """An append-only table."""

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        return self._write(df, label)

    def read(self) -> DataFrame:
        return self._scan(
            [segment.path for segment in self._folder.segments()], self.schema
        )

    def writes_missing_from(self, other: "AppendTable") -> list[tuple[str, DataFrame]]:
        """Return a (label, DataFrame) pair for each segment whose label is not in ``other``."""
        committed = {segment.label for segment in other._folder.segments()}
        missing = (
            segment
            for segment in self._folder.segments()
            if segment.label not in committed
        )
        return [
            (segment.label, self._scan([segment.path], self.schema))
            for segment in missing
        ]


class SnapshotTable(_Table):
    """A table where each write is a full snapshot, which may be derived from the previous one."""

    def replace(self, df: DataFrame, label: str | None = None) -> bool:
        return self._write(df, label)

    def read(self) -> DataFrame:
        latest = self._folder.newest()
        return self._scan([latest.path] if latest else [], self.schema)

    def versions(self) -> int:
        """Return the number of snapshots written so far."""
        latest = self._folder.newest()
        return latest.number + 1 if latest else 0

    def superseded(self) -> list[str]:
        """List the directories of superseded snapshots, for a retention job to expire."""
        return [segment.path for segment in self._folder.segments()[:-1]]


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the :class:`SnapshotTable` at ``path`` and read it back."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def open_snapshot(spark: SparkSession, path: str) -> SnapshotTable:
    """Open an existing :class:`SnapshotTable` using the schema of its latest snapshot."""
    latest = SegmentFolder(spark, path).newest()
    if not latest:
        raise FileNotFoundError(f"no table has been published at {path}")
    return SnapshotTable(spark, path, spark.read.parquet(latest.path).schema)


class BucketedTable(_Table):
    """An append-only table partitioned by bucket, so a batch can read only the state it needs.

    ``bucket`` is a bigint partition expression, such as a row's day; if omitted, all rows go to
    one bucket. A write adds one part to each bucket it has rows for. Compaction is tiered: when a
    bucket's last ``compact_after`` parts share a level, only those are merged into one part at the
    next level. This keeps the file count low and write amplification logarithmic, and buckets
    that receive no rows are never rewritten.
    """

    _INDEX = "_parts.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        bucket: Column | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        if compact_after < 2:
            raise ValueError("it takes at least two parts to merge them")
        super().__init__(spark, path, schema)
        self._bucket = bucket
        self._compact_after = compact_after
        self._stored_schema = self.schema

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        written = self._add(lambda segment: self._as_stored(df, segment), label, {})
        while parts_to_compact := self._due():
            self._add(lambda _: self._merged(parts_to_compact), None, parts_to_compact)
        return written

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default) without listing the files of other buckets."""
        return self._scan_parts(self._parts(buckets))

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction, for a retention job to expire."""
        live_paths = set(self._folders(self._parts()))
        segments = (
            SharedPath(self.spark, segment.path) for segment in self._folder.segments()
        )
        paths = (
            f"{segment}/{name}" for segment in segments for name in segment.children()
        )
        return [path for path in paths if path not in live_paths]

    def _as_stored(self, df: DataFrame, segment: Segment) -> DataFrame:
        return df.select(*self.schema.names)

    def _merged(self, index: _Parts) -> DataFrame:
        return self._scan_parts(index)

    def _parts(self, buckets: Collection[int] | None = None) -> _Parts:
        latest = self._folder.newest()
        if not latest:
            return {}
        index = SharedPath(self.spark, f"{latest.path}/{self._INDEX}").read_json()
        selected = (
            index
            if buckets is None
            else {f"bucket={bucket_id}" for bucket_id in buckets}
        )
        return {bucket: parts for bucket, parts in index.items() if bucket in selected}

    def _due(self) -> _Parts:
        tails = {
            bucket: parts[-self._compact_after :]
            for bucket, parts in self._parts().items()
        }
        return {
            bucket: tail
            for bucket, tail in tails.items()
            if len(tail) == self._compact_after and tail[0][1] == tail[-1][1]
        }

    def _folders(self, index: _Parts) -> list[str]:
        root = self._folder.root
        return [
            f"{root}/{name}/{bucket}"
            for bucket, parts in index.items()
            for name, _ in parts
        ]

    def _scan_parts(self, index: _Parts) -> DataFrame:
        return self._scan(self._folders(index), self._stored_schema)

    def _add(
        self,
        build_df: Callable[[Segment], DataFrame],
        label: str | None,
        compacted: _Parts,
    ) -> bool:
        """Commit a segment that replaces the ``compacted`` parts, with an index of live parts."""

        def write_segment(segment: Segment) -> None:
            if self._bucket is None:
                parquet_writer(build_df(segment)).save(f"{segment.path}/bucket=0")
            else:
                df = (
                    build_df(segment)
                    .withColumn("bucket", self._bucket)
                    .hint("rebalance", "bucket")
                )
                parquet_writer(df).partitionBy("bucket").save(segment.path)
            segment_dir = SharedPath(self.spark, segment.path)
            index = self._parts()
            for bucket, tail in compacted.items():
                del index[bucket][-len(tail) :]
            for bucket in segment_dir.children():
                level = compacted[bucket][0][1] + 1 if bucket in compacted else 0
                index.setdefault(bucket, []).append((segment.name, level))
            (segment_dir / self._INDEX).write_json(index)

        return self._folder.append(write_segment, label)


class KeyedTable(BucketedTable):
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    A write stores only changed rows, so its cost scales with the batch rather than the table.
    Reads resolve the latest version of each key. ``bucket`` must depend only on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        bucket: Column | None = None,
    ):
        super().__init__(spark, path, schema, bucket, compact_after)
        self.keys = list(keys)
        self._stored_schema = StructType([*self.schema])
        self._stored_schema.add("deleted", "boolean").add("version", "long")

    def upsert(self, changes_df: DataFrame, label: str | None = None) -> bool:
        """Upsert changes, which must be unique by key. A true ``deleted`` flag deletes the key."""
        return self.append(changes_df, label)

    def read(
        self,
        buckets: Collection[int] | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows of the given buckets (all by default).

        ``prefilter`` filters stored versions before the shuffle. If it keeps a version of a key,
        it must also keep all later versions of that key.
        """
        index = self._parts(buckets)
        df = prefilter(self._scan_parts(index))
        if any(len(parts) > 1 for parts in index.values()):
            df = self._newest(df)
        return df.where(~col("deleted")).select(*self.schema.names)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._stored_schema.names if name not in self.keys
        ]
        latest_values = (max_by(name, "version").alias(name) for name in value_columns)
        return versions_df.groupBy(*self.keys).agg(*latest_values)

    def _as_stored(self, df: DataFrame, segment: Segment) -> DataFrame:
        is_deleted = col("deleted") if "deleted" in df.columns else lit(False)
        version = lit(segment.number).cast("long").alias("version")
        return df.select(*self.schema.names, is_deleted.alias("deleted"), version)

    def _merged(self, index: _Parts) -> DataFrame:
        """Compact parts, retaining tombstones while an older part may still contain the key."""
        live_index = self._parts()
        full_buckets = {
            bucket: parts
            for bucket, parts in index.items()
            if parts == live_index[bucket]
        }
        partial_buckets = {
            bucket: parts
            for bucket, parts in index.items()
            if bucket not in full_buckets
        }
        purged_df = self._newest(self._scan_parts(full_buckets)).where(~col("deleted"))
        return purged_df.union(self._newest(self._scan_parts(partial_buckets)))
