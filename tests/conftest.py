import os

import pytest

from lotline.operators.lookup import BROADCAST_LIMIT_CONF
from lotline.runtime import start_session
from tests.town import write_town


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("lotline tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset, which has roughly ten thousand report lines."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def town_dir(tmp_path_factory) -> str:
    """Write a small dataset in which nearly every row is an edge case, and return its path."""
    return write_town(tmp_path_factory.mktemp("town"))


@pytest.fixture
def configure(spark):
    """Yield a function that sets a Spark config for one test. The key must not already be set: teardown unsets it."""
    changed_keys = []

    def set_conf(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcast(configure):
    """Disable broadcast joins so that every lookup uses its large-table code path."""
    configure(BROADCAST_LIMIT_CONF, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
