import os

import pytest

from trialsift.operators import codes
from trialsift.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    DEFAULT_BROADCAST_LIMIT,
    DEFAULT_GROUP_LIMIT,
    GROUP_LIMIT_SETTING,
)
from trialsift.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture(params=[DEFAULT_BROADCAST_LIMIT, -1], ids=["broadcast", "salted"])
def either_join(request, spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(request.param)}):
        yield


@pytest.fixture(params=[DEFAULT_GROUP_LIMIT, 0], ids=["window", "sliced"])
def either_grouping(request, spark):
    with session_settings(spark, {GROUP_LIMIT_SETTING: str(request.param)}):
        yield


@pytest.fixture(params=[codes.MAX_INLINE_CODES, 0], ids=["inline", "joined"])
def either_code_list(request, monkeypatch):
    monkeypatch.setattr(codes, "MAX_INLINE_CODES", request.param)
