import os
from pathlib import Path

import pytest

from kithgraph.session import build_session
from tests import networks
from tests.helpers import LOW_THRESHOLD_CONF, session_settings, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run the slow variants of every query",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("kithgraph tests", settings)


@pytest.fixture
def crowded(spark):
    """Lower the thresholds so that small inputs exercise the code paths for large, skewed data."""
    with session_settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["plain", pytest.param("crowded", marks=pytest.mark.thorough)])
def any_size(request):
    if request.param == "crowded":
        request.getfixturevalue("crowded")


@pytest.fixture(params=["plain", "crowded"])
def both_sizes(request):
    """Like `any_size`, but exercises the large-input code paths even without --thorough."""
    if request.param == "crowded":
        request.getfixturevalue("crowded")


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_root) -> str:
    """Return a directory containing the smallest sample tables with edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        sample_root / "sf0.001",
        **networks.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
