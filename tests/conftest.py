import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import session_builder
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": 2,
        # Use a fixed heap size: frequent resizing slows the tests down badly on virtual machines.
        "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC",
        # Results must not depend on the session time zone, so run the tests in one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = (
        session_builder(local_cores=4, local_memory="3g")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory with a realistic sample of all input tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every input table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
