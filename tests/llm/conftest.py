"""Fixtures that force small tables through the large-table code paths."""

import pytest

from holdfast.llm import census, frames


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(census, "BLOCK_BYTES", 8000)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
