import pytest
from pyspark.sql import SparkSession

from cohortcast.schemas import TABLE_SCHEMAS
from tests.support.awkward import write_edge_case_tables
from tests.support.session import local_session, sample_tables_dir, with_tiny_limits
from tests.support.tables import append_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return local_session(str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    return with_tiny_limits(spark)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_tables_dir("sf0.001"), tables_dir)
    return str(tables_dir)


@pytest.fixture
def tables(tmp_path) -> str:
    """Return a fresh directory path for the input tables that a test builds."""
    return str(tmp_path / "tables")


@pytest.fixture
def empty_tables(tables: str) -> str:
    """Create every input table with no rows in the ``tables`` directory and return its path."""
    for table_name in TABLE_SCHEMAS:
        append_file(tables, table_name, [])
    return tables


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path / "work")
