import uuid

import pytest

from calltide.operators import joins, quantiles
from calltide.operators.scoring import Scorer
from calltide.session import get_session, settings
from tests.support import make_lexicon


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run many short queries, so favor fast JIT compilation over full optimization.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # A half-hour UTC offset with daylight saving exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def schema(spark):
    """Create an empty catalog schema and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name}")
    return name


@pytest.fixture
def scorer():
    return Scorer(make_lexicon())


@pytest.fixture(params=["small", "large"])
def any_size(request, spark, monkeypatch):
    """Run a test twice: with default settings, and with the large-table code paths forced on."""
    conf = {}
    if request.param == "large":
        monkeypatch.setattr(quantiles, "MAX_GROUP_IN_MEMORY", 1)
        monkeypatch.setattr(quantiles, "N_BINS", 32)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        conf = {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    with settings(spark, conf):
        yield request.param
