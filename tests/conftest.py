import os

import pytest

from hazecast.session import build_session
from hazecast.sources.warehouse import Warehouse
from tests import made_up
from tests.support import LARGE_INPUT_SETTINGS, settings


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving and a half-hour offset exposes results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse whose tables are seeded from any data the test writes to its source directory."""
    (tmp_path / "source").mkdir()
    return Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path / "source"))


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["whole", "sliced"])
def any_size(request):
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "sliced":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Write the synthetic edge-case tables and return their directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_all(data_dir)
    return str(data_dir)
