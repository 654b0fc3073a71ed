from __future__ import annotations

import pytest

from tabwright.llm.scratch import ScratchStorage
from tabwright.sources import files
from tabwright.sources.workspace import checkpoint, get_shared_folder
from tests.support import configured, get_physical_plan

SKEW_JOIN = "spark.sql.adaptive.skewJoin"


def test_cleanup_deletes_tables_from_shared_folder_and_preserves_checkpoint(spark):
    with ScratchStorage(spark) as scratch:
        stored_df = scratch.store(spark.range(5))
        paths = stored_df.inputFiles()
        checkpointed_df = checkpoint(stored_df)
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        and not files.exists(spark, path)
        for path in paths
    )
    assert checkpointed_df.count() == 5


def test_restores_session_config_after_failure(spark):
    with configured(spark, {f"{SKEW_JOIN}.enabled": "false"}):
        with pytest.raises(InterruptedError), ScratchStorage(spark):
            raise InterruptedError
        assert spark.conf.get(f"{SKEW_JOIN}.enabled") == "false"


def test_splits_skewed_partition_when_joining_key_counts(spark):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        f"{SKEW_JOIN}.skewedPartitionThresholdInBytes": "1k",
    }
    with configured(spark, skew_settings), ScratchStorage(spark) as scratch:
        skewed_df = scratch.store(
            spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
        )
        joined_df = skewed_df.join(
            scratch.store(skewed_df.groupBy("key").count()), "key"
        )
        assert len(joined_df.collect()) == 30_000 and "skew=true" in get_physical_plan(
            joined_df
        )
