import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from msgflow import session
from msgflow.sinks.segments import SegmentFolder
from msgflow.sources.topics import FolderTopic
from msgflow.streaming.runs import StreamRun
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone far from UTC to catch time-zone-dependent results."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "2g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    with session.settings(spark, session.get_default_conf(spark)):
        yield spark
    spark.stop()


@pytest.fixture(scope="session")
def stored_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["stored", "awkward", "empty"])
def data_dir(request):
    """Parametrize over three datasets: realistic traffic, edge cases and empty tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def new_topic(spark, tmp_path):
    """Return a factory that creates an empty ``FolderTopic`` with the given name."""
    return lambda name: FolderTopic(spark, str(tmp_path / name)).create()


@pytest.fixture
def run(tmp_path):
    """Return a ``StreamRun`` that reads one file per batch and stops once it has caught up."""
    return StreamRun(
        str(tmp_path / "checkpoint"), drain=True, start="earliest", batch_limit=1
    )


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Crash a job after its nth write is published but before it is committed, then rerun it."""

    def run_with_crash(job, nth_write):
        original_append = SegmentFolder.append
        write_results = []

        def failing_append(*args):
            write_results.append(original_append(*args))
            if len(write_results) == nth_write:
                raise RuntimeError("planned crash")
            return write_results[-1]

        monkeypatch.setattr(SegmentFolder, "append", failing_append)
        with pytest.raises(
            (StreamingQueryException, RuntimeError), match="planned crash"
        ):
            job()
        job()
        assert False in write_results, "the batch was not replayed"

    return run_with_crash


@pytest.fixture(autouse=True)
def no_query_left_running():
    yield
    spark = SparkSession.getActiveSession()
    active_queries = spark.streams.active if spark else []
    for query in active_queries:
        query.stop()
    assert not active_queries
