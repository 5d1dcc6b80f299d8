"""Monitor streaming queries and stop them in response to a stop file or a signal."""

import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from msgflow.sources.paths import SharedPath, scratch_folder
from msgflow.streaming.runs import StreamRun

log = logging.getLogger(__name__)

POLL_SECONDS = 1.0

StopRequest = Callable[[], bool]


def get_active_queries(queries: Sequence[StreamingQuery]) -> list[StreamingQuery]:
    """Return the active queries, re-raising the exception of any query that has failed."""
    active_queries = []
    for query in queries:
        if query.isActive:
            active_queries.append(query)
        else:
            query.awaitTermination()
    return active_queries


def supervise(
    queries: Sequence[StreamingQuery],
    *stop_requests: StopRequest,
    poll_seconds: float = POLL_SECONDS,
) -> None:
    """Block until all queries terminate or a stop is requested, propagating any query failure.

    All queries are stopped on exit, even on error. An interrupted batch is not committed and is
    reprocessed on restart.
    """
    try:
        while active_queries := get_active_queries(queries):
            if any(should_stop() for should_stop in stop_requests):
                log.info(
                    "stop requested; stopping %d running queries", len(active_queries)
                )
                return
            active_queries[0].awaitTermination(poll_seconds)
    finally:
        for query in queries:
            query.stop()


class ManagedStopFile:
    """A stop request triggered by creating a marker file at ``path``, which the job logs.

    The file goes in a per-run control directory under the checkpoint. That directory is deleted
    when the request is detected, before the stream stops, or otherwise on exiting the ``with``
    block, so a request never carries over to a later run.
    """

    def __init__(self, spark: SparkSession, run: StreamRun):
        self._folder = ExitStack()
        control_dir = scratch_folder(spark, "run", parent=run.state_path("control"))
        self.path = SharedPath(spark, self._folder.enter_context(control_dir)) / "stop"
        log.info("create %s to stop this job", self.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.close()

    def __call__(self) -> bool:
        if requested := self.path.exists():
            self._folder.close()
        return requested


class StopFile:
    """A stop request triggered by creating or touching a user-specified marker file.

    The user owns the file, so the job does not delete it. Instead, it writes an acknowledgement
    to its checkpoint so that the same request does not stop the job again after a restart.
    """

    def __init__(self, spark: SparkSession, path: str, run: StreamRun):
        self._file = SharedPath(spark, path)
        self._receipts = SharedPath(spark, run.state_path("stops"))

    def __call__(self) -> bool:
        if not self._file.exists():
            return False
        ack_file = self._receipts / f"{self._file.modified_ms()}.json"
        if ack_file.exists():
            return False
        ack_file.write_json({"stop_file": str(self._file)})
        return True


class Shutdown:
    """A stop request triggered by an OS signal or by another thread."""

    def __init__(self) -> None:
        self._requested = threading.Event()

    def __call__(self) -> bool:
        return self._requested.is_set()

    def request(self) -> None:
        self._requested.set()

    @contextmanager
    def on_signals(self) -> Iterator["Shutdown"]:
        """Temporarily handle SIGTERM and SIGINT by requesting a stop instead of exiting."""
        previous_handlers = {
            signum: signal.signal(signum, lambda *_: self.request())
            for signum in (signal.SIGTERM, signal.SIGINT)
        }
        try:
            yield self
        finally:
            for signum, handler in previous_handlers.items():
                signal.signal(signum, handler)
