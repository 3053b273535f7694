"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from riskfold.models.boosting import BoostedTrees
from riskfold.operators.joins import BROADCAST_ROWS_CONF
from riskfold.session import build_session
from tests.portfolio import Portfolio


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        # Disable coalescing so small test tables span multiple partitions, as large ones do.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of the sample tables at scale factor 0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def portfolio(tmp_path_factory: pytest.TempPathFactory) -> Portfolio:
    """Create a small synthetic version of the standard tables, including edge-case rows."""
    return Portfolio(tmp_path_factory.mktemp("portfolio"))


@pytest.fixture
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force joins onto the code paths for tables that are too large to broadcast."""
    conf = {BROADCAST_ROWS_CONF: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


@pytest.fixture
def brief_boosting(monkeypatch: pytest.MonkeyPatch) -> None:
    """Train for a few rounds at a high learning rate, since a full fit takes minutes.

    Set ``FULL_SIZE_FITS`` to run full fits instead.
    """
    original_fit_all = BoostedTrees.fit_all

    def fast_fit_all(learner: BoostedTrees, *args):
        return original_fit_all(
            replace(learner, learning_rate=0.3, max_rounds=6, patience=2), *args
        )

    if not os.environ.get("FULL_SIZE_FITS"):
        monkeypatch.setattr(BoostedTrees, "fit_all", fast_fit_all)
