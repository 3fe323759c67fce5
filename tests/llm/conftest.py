import pytest

from tests.support import create_session_with_conf


@pytest.fixture(scope="session")
def small(spark):
    """Return a session with few partitions and auto-broadcast off, so small tables are shuffled."""
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return create_session_with_conf(spark, conf)
