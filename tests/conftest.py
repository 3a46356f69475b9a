import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import generated_source, write_source
from tillhouse.session import build_session
from tillhouse.sources.files import HadoopPath


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast joins and partition coalescing disabled, to simulate large tables."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark) -> SparkSession:
    """Return a session that reads small files as many input splits, to simulate large files."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    return session


@pytest.fixture(scope="session")
def sources(tmp_path_factory) -> dict[str, str]:
    """Return the source directories, keyed by dataset name."""
    return {
        "generated": generated_source("sf0.001"),
        "awkward": write_source(tmp_path_factory.mktemp("awkward"), **awkward.TABLES),
        "empty": write_source(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def folder(spark, tmp_path) -> HadoopPath:
    """Return a fresh output directory path for the test."""
    return HadoopPath(spark, str(tmp_path / "output"))


@pytest.fixture
def put(folder):
    """Return a helper that writes a file under the test's output directory, without newline translation."""

    def write(name: str, text: str, modified_at: int = 0) -> HadoopPath:
        path = Path(folder.path) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (modified_at, modified_at))
        return folder / name

    return write
