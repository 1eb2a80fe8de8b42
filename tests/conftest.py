import os

import pytest

from ebbcast.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from ebbcast.session import get_session


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = get_session(
        "local[4, 2]",
        {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["small groups", "large groups"])
def any_group_size(request, configure):
    """Run a test twice, the second time with the large-group threshold lowered to 20 rows."""
    if request.param == "large groups":
        configure({MAX_GROUP_ROWS: 20})


@pytest.fixture
def no_broadcasts(configure):
    configure(
        {
            MAX_GROUP_ROWS: 20,
            MAX_BROADCAST_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
