from types import SimpleNamespace

import pytest

from buyerlens.plans import silver
from buyerlens.session import build_session, settings
from tests import shops
from tests.support import FORCE_SHUFFLE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def pauses(monkeypatch) -> list[float]:
    """Record retry delays instead of sleeping."""
    delays: list[float] = []
    monkeypatch.setattr(silver, "time", SimpleNamespace(sleep=delays.append))
    return delays


@pytest.fixture
def spread_out(spark):
    """Simulate large tables by using many partitions and disabling automatic broadcast joins."""
    with settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory) -> str:
    return shops.write_parquet_exports(
        tmp_path_factory.mktemp("small"), shops.make_small_shop()
    )


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write_parquet_exports(
        tmp_path_factory.mktemp("awkward"), shops.make_dirty_skewed_shop()
    )
