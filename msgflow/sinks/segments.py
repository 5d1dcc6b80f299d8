"""Atomic, idempotent writes to a directory.

Each write goes to a hidden staging directory and is committed by renaming it to
``<number>-<label>``, so readers never see partial output. The label is an idempotency key: a
write with an existing label is skipped, which makes micro-batch replays safe. Nothing is ever
overwritten or deleted.

Like Spark checkpoints, this requires a file system with atomic directory renames. Concurrent
writers to the same directory are not supported.
"""

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from msgflow.sources.paths import SharedPath

_SEGMENT_NAME_PATTERN = re.compile(r"(\d{10})-(.+)")


class Segment(NamedTuple):
    """The sequence number, label and data directory of a single write."""

    number: int
    label: str
    path: str

    @property
    def name(self) -> str:
        """The segment's directory name once committed."""
        return f"{self.number:010d}-{self.label}"


def is_in_segment(label: str) -> Column:
    """Return a predicate matching rows in the labelled segment. Other files are pruned."""
    return col("_metadata.file_path").contains(f"-{label}/")


class SegmentFolder:
    """An append-only directory of numbered, labelled segments."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = SharedPath(spark, path)
        self._by_label: dict[str, Segment] = {}

    def segments(self) -> list[Segment]:
        """List the committed segments, oldest first."""
        matches = filter(
            None, map(_SEGMENT_NAME_PATTERN.fullmatch, self.root.children())
        )
        return [
            Segment(int(match[1]), match[2], f"{self.root}/{match[0]}")
            for match in matches
        ]

    def newest(self) -> Segment | None:
        """Return the latest committed segment, or None if there are none.

        Each write leaves an empty staging directory named after its sequence number. The cached
        listing is refreshed only when that reveals another writer, so a long-running job lists
        the directory just once.
        """
        cached_latest = next(reversed(self._by_label.values()), None)
        if cached_latest is None or self._staging(cached_latest.number + 1).exists():
            self._by_label = {segment.label: segment for segment in self.segments()}
        return next(reversed(self._by_label.values()), None)

    def append(
        self, write_segment: Callable[[Segment], object], label: str | None = None
    ) -> bool:
        """Stage the next segment with ``write_segment``, then commit it.

        Returns False without calling ``write_segment`` if the label is already committed.
        """
        latest = self.newest()
        if label in self._by_label:
            return False
        attempt_id = uuid.uuid4().hex[:16]
        number = latest.number + 1 if latest else 0
        staging_dir = self._staging(number) / attempt_id
        segment = Segment(number, label or attempt_id, str(staging_dir))
        write_segment(segment)
        staging_dir.make_folder()
        staging_dir.publish_as(self.root / segment.name)
        self._by_label[segment.label] = segment._replace(
            path=f"{self.root}/{segment.name}"
        )
        return True

    def _staging(self, number: int) -> SharedPath:
        return self.root / f"_staging/{number}"
