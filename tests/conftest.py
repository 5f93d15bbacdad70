import sys

import pytest

from funnelhouse.session import build_session
from tests import messy
from tests.compare import data_folder
from tests.rows import write_inputs

# The tests run thousands of tiny jobs, which do not benefit from the C2 JIT compiler and spawn many processes.
TEST_SPARK_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        + (
            " -Djdk.lang.Process.launchMechanism=vfork"
            if sys.platform == "linux"
            else ""
        )
    ),
}


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose any dependency on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*,2]", settings | TEST_SPARK_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("messy"), **messy.tables(seed=1))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
