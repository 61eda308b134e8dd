import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from reelworks.session import build_session
from tests.compare import assert_distributable
from tests.samples import SampleExport
from tests.workers import WORKER_ENV_VAR, WorkerPlugin, ControllerPlugin


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--workers",
        type=int,
        default=min(os.cpu_count() // 2, 4),
        help="processes that run the tests",
    )


def pytest_configure(config: pytest.Config) -> None:
    config.pluginmanager.register(
        WorkerPlugin(config)
        if WORKER_ENV_VAR in os.environ
        else ControllerPlugin(config.getoption("workers"))
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On inputs this small, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone with daylight saving time to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data() -> str:
    """Path to a generated export with about 18,000 views and every kind of data quality issue."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def export(spark, tmp_path) -> SampleExport:
    """An empty export for a test to populate."""
    return SampleExport(tmp_path / "export")


@pytest.fixture
def output(tmp_path) -> str:
    """Path to a new warehouse directory."""
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="module")
def checked_writes():
    """Validate the physical plan of every Parquet write, including intermediate results."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_distributable(writer._df)
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield
