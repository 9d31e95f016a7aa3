import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from foliovec.plans import discover_jobs
from foliovec.schemas import TABLE_SCHEMAS
from foliovec.session import build_session
from foliovec.storage.collections import CollectionStore
from tests.awkward import write_edge_case_tables
from tests.helpers import append_table_file

# Lower every size threshold so that small inputs use the query plans intended for large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.foliovec.broadcastBytes": "-1",
    "spark.foliovec.tileBytes": "20000",
    "spark.foliovec.rowsPerTask": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large, fractional-hour UTC offset to verify results are time zone independent.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(input_dir)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        append_table_file(input_dir, name, [])
    return str(input_dir)


def get_data_dir(request, tables):
    return request.getfixturevalue(tables.removesuffix("_as_if_large") + "_dir")


@pytest.fixture(scope="session")
def finished_jobs(request, spark):
    """Run the jobs for all selected `parametrize_jobs` tests.

    Jobs run concurrently because a single job underutilizes Spark.
    """
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(name, value)

    def run_job(job, tables, input_dir):
        return discover_jobs()[job](
            large_data_session if tables.endswith("large") else spark, input_dir
        ).toArrow()

    tests = (
        item for item in request.session.items if "finished_jobs" in item.fixturenames
    )
    run_keys = dict.fromkeys(
        (t.callspec.params["job"], t.callspec.params["tables"]) for t in tests
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            key: pool.submit(run_job, *key, get_data_dir(request, key[1]))
            for key in run_keys
        }


@pytest.fixture
def result(finished_jobs, job, tables):
    return finished_jobs[job, tables].result().to_pylist()


@pytest.fixture
def data_dir(request, tables):
    return get_data_dir(request, tables)


@pytest.fixture
def store(spark, tmp_path):
    return CollectionStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)
