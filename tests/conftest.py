import os
from pathlib import Path

import pytest

from casemill.runtime import build_session
from casemill.sources.folder import Folder
from casemill.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Disable the optimizing JIT compiler, which only adds overhead on thousands of tiny test queries.
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("JAVA_TOOL_OPTIONS", jit_options)
    session = build_session(
        {
            # Retry failed tasks once, to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to verify that results do not depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Apia",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(data_root, tmp_path_factory) -> str:
    return write_edge_case_dataset(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def landing_dir(tmp_path) -> Path:
    folder = tmp_path / "landing zone"
    folder.mkdir()
    return folder


@pytest.fixture
def landing(spark, landing_dir) -> Folder:
    return Folder(spark, landing_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(Folder(spark, tmp_path / "warehouse"))
