"""Paths on the cluster's shared file system, and work directories under its checkpoint root."""

import atexit
import io
import json
import re
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from msgflow.session import is_local, settings

_ARCHIVE = "msgflow.zip"


class SharedPath:
    """A path on any Hadoop file system, for metadata operations the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The percent-encoded URI in the form ``pyarrow.fs`` expects."""
        return re.sub("^s3a:", "s3:", self._path.toUri().toASCIIString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def modified_ms(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        # Fetch the listing as one "{path,path}" string to avoid a Py4J call per entry.
        statuses = self._fs.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not len(paths):
            return []
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def publish_as(self, target: "SharedPath") -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content).encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = SharedPath(
            self.spark, f"{self._path.getParent().toString()}/_{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.publish_as(self)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _create_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="msgflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so it can be reused without recomputation."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def create_work_dir(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """A new, empty folder, by default under ``spark.checkpoint.dir``, which outlives executors."""
    parent = parent or f"{_get_checkpoint_root(spark)}/msgflow"
    work_dir = SharedPath(spark, f"{parent}/{purpose}-{uuid.uuid4().hex}")
    work_dir.make_folder()
    return str(work_dir)


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a directory from :func:`create_work_dir` for intermediate data; delete it on exit."""
    work_dir = SharedPath(spark, create_work_dir(spark, purpose, parent))
    try:
        yield str(work_dir)
    finally:
        work_dir._fs.delete(work_dir._path, True)


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet under ``folder`` (default: a new work directory) and reload them.

    This truncates the lineage, and the result survives executor loss. The upstream shuffle files
    are no longer needed after the write, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = f"{folder or create_work_dir(spark, 'table')}/{uuid.uuid4().hex}"
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def distribute_package(spark: SparkSession) -> None:
    """Zip this package and ship it to executors, unless it was already submitted with the job."""
    sc = spark.sparkContext
    if any(path.endswith(f"/{_ARCHIVE}") for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        entries = [("msgflow", resources.files("msgflow"))]
        while entries:
            name, entry = entries.pop()
            if entry.is_dir():
                entries += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    archive_path = SharedPath(spark, create_work_dir(spark, "library")) / _ARCHIVE
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(str(archive_path))
