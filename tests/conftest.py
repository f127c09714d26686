import os

import pytest

from lapsewise.queries.inputs_sql import DATASET
from lapsewise.runtime.literals import literal_table
from lapsewise.runtime.session import build_session
from lapsewise.sources.warehouse import Warehouse
from tests.small_shop import write_small_shop
from tests.support import DATASET_SCHEMA, fetch_sql_rows


@pytest.fixture(scope="session")
def spark():
    # A time zone far from UTC exposes any result that depends on the session time zone.
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    """Write the small synthetic shop dataset and return its directory."""
    data_dir = str(tmp_path_factory.mktemp("shop"))
    write_small_shop(spark, data_dir)
    return data_dir


@pytest.fixture(scope="session")
def dataset_rows(shop):
    """Return the synthetic shop's churn dataset, computed with DuckDB."""
    return fetch_sql_rows(shop, DATASET)


@pytest.fixture
def dataset(spark, dataset_rows):
    return literal_table(spark, dataset_rows, DATASET_SCHEMA)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
