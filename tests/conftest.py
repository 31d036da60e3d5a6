import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from seriesmill.session import build_session
from seriesmill.sinks import table
from seriesmill.sources.tables import SCHEMAS
from seriesmill.warehouse import Warehouse
from tests.edge_tables import build_edge_case_tables
from tests.support import Interrupted, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving time to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def edge_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("edge"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scratch(tmp_path, monkeypatch) -> Path:
    """Redirect intermediate results to a per-test scratch directory and return its path."""
    monkeypatch.setattr(
        "seriesmill.scratch._shared_root", lambda spark: str(tmp_path / "shared")
    )
    return tmp_path / "shared" / "seriesmill"


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing zone"


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Simulate a job crash: fail the next commit that adds rows to a table, after its data files are written."""
    original_publish = table.publish_text

    def inject_failure(spec: table.TableSpec) -> None:
        def publish_or_fail(spark, folder, name, text):
            if folder.endswith(f"/{spec.name}/versions") and "load=" in text:
                monkeypatch.setattr(table, "publish_text", original_publish)
                raise Interrupted(spec.name)
            original_publish(spark, folder, name, text)

        monkeypatch.setattr(table, "publish_text", publish_or_fail)

    return inject_failure
