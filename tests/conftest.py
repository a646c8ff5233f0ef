import logging
import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import awkward
from tests.comparing import explain_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={temp_dir}")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset with stations, centers and requests, but empty measurement tables."""
    empty_tables = dict(
        readings=[], field_readings=[], export_lines=[], wind_profiles=[]
    )
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def reported(caplog):
    """Provide a function that returns the latest value of each metric logged so far."""
    caplog.set_level(logging.INFO, logger="skytypes")
    return lambda: {
        name: value
        for record in caplog.records
        for name, value in getattr(record, "figures", {}).items()
    }


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame checkpointed during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(explain_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture
def parquet_writes(spark, monkeypatch):
    """Capture the query plan and partition columns of every Parquet write during the test."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        writes.append((explain_plan(writer._df), options.get("partitionBy")))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return writes
