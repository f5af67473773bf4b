import os
from pathlib import Path

import pytest

from runlens.operators.salting import BROADCAST_BYTES_SETTING
from runlens.session import build_session, preferring
from tests.support import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        # Hundreds of tiny jobs do not benefit from the optimizing JIT compiler or from heap resizing.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_chunks(spark):
    """Disable AQE partition coalescing so that groups span several partitions even in small shuffles."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    with preferring(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_BYTES_SETTING: "-1"},
    ):
        yield


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folders sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder(sample_folder) -> str:
    """Return a sample data folder with enough held-out rows to evaluate a model."""
    return str(Path(sample_folder).with_name("sf0.1"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("odd"),
        run_files=made_up.make_edge_case_files(),
        run_logs=made_up.make_edge_case_archive(),
        run_uploads=made_up.make_edge_case_uploads(),
        profiles=made_up.EDGE_CASE_PROFILES,
        events=made_up.EDGE_CASE_EVENTS,
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(made_up.SCHEMAS, ())
    )


@pytest.fixture(params=["odd", "sample", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")
