from __future__ import annotations

import pytest

from tabwright.llm.census import BATCH_BYTES_KEY
from tabwright.llm.scratch import ScratchStorage
from tabwright.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests.support import configured, get_shuffle_schemas


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so a few kilobytes span many batches and a dozen duplicates create a hot key."""
    with configured(
        spark, {BATCH_BYTES_KEY: "6000", GROUP_ROWS_KEY: "4", BROADCAST_BYTES_KEY: "0"}
    ):
        yield


@pytest.fixture
def shuffles(spark, as_if_huge, monkeypatch):
    """Record the shuffle schemas of every DataFrame written to scratch storage, with broadcast joins disabled."""
    shuffle_schemas = []
    original_store = ScratchStorage.store

    def store_spy(scratch, df):
        shuffle_schemas.extend(get_shuffle_schemas(df))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchStorage, "store", store_spy)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_schemas
