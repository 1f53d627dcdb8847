"""Shared fixtures for Spark sessions and input directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tarebook import session
from tarebook.sources.tables import Tables
from tests.awkward import write_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=session.STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # Tests run many plans over few rows, so fast JIT compilation matters more than optimized code.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    spark_session.sparkContext.setLogLevel("ERROR")
    if not spark_session.conf.get("spark.checkpoint.dir", None):
        spark_session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session.configure(spark_session)


@pytest.fixture(scope="session")
def finely_cut(spark):
    """Return a non-UTC session with auto-broadcast disabled that treats tiny files, exports and groups as large."""
    stress_session = spark.newSession()
    stress_session.conf.set(session.BLOCK_BYTES.key, 700)
    stress_session.conf.set(session.PART_LINES.key, 7)
    stress_session.conf.set(session.SMALL_GROUP_ROWS.key, 1)
    stress_session.conf.set(session.APPENDS_PER_REWRITE.key, 1)
    stress_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    stress_session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session.configure(stress_session)


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes the given rows as input tables and opens them as ``Tables``."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans
