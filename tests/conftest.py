import pytest
from pyspark.sql import SparkSession

from membermix.runtime import SESSION_SETTINGS
from membermix.sources.source import FileSource
from membermix.sources.warehouse import Warehouse
from tests.chains import SMALL_CHAIN, generate_edge_case_chain
from tests.support import write_source


@pytest.fixture(scope="session")
def spark():
    """Create a session in a DST time zone far from UTC, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("small"), **SMALL_CHAIN)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_chain()
    )


@pytest.fixture(scope="session")
def small(spark, small_dir):
    return FileSource(spark, small_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
