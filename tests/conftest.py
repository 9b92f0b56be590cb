from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rodovia-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def written_plans(monkeypatch) -> list[tuple[str, str]]:
    """(path, physical plan) of each Parquet table that the test writes."""
    found, parquet = [], DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        found.append((path, self._df._jdf.queryExecution().executedPlan().toString()))
        return parquet(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    return found


@pytest.fixture()
def no_small_tables(spark):
    """Spark takes no table for small enough to broadcast by itself, as with large inputs."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)
