"""Tests for range slicing and salted lookup joins, which keep skewed keys from overloading a single task."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabwright.operators.imputation import fill_sequentially
from tabwright.operators.lookup import Lookup
from tabwright.operators.ordering import (
    MAX_SLICES,
    SLICE_COL,
    UNSLICED,
    assign_range_slices,
    descending,
    add_running_totals,
)
from tabwright.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tabwright.sources.workspace import create_local_dataframe
from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    collect_tuples,
)

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share one hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN STRING(id % 1000) END AS key"
    with configured(
        spark,
        {
            GROUP_ROWS_KEY: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield spark.range(N_ROWS).selectExpr(
            "id", key_expr, "1e9 + pmod(hash(id), 1000003) / 7 AS value"
        )


def test_only_hot_keys_are_split_into_balanced_slices(skewed):
    sliced, any_sliced = assign_range_slices(skewed, ["value", "id"], ["key"])
    sizes = sliced.groupBy("key", SLICE_COL).count().collect()
    assert any_sliced
    assert {row.key for row in sizes if row[SLICE_COL] != UNSLICED} == {"hot", None}
    assert max(row["count"] for row in sizes) < N_ROWS / 8


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_window_functions(skewed, keys):
    partition_by = "PARTITION BY key" if keys else ""
    expected = skewed.selectExpr(
        "*",
        f"sum(id) OVER ({partition_by} ORDER BY value, id) - id AS x_before",
        f"sum(id) OVER ({partition_by}) AS x_total",
    )
    assert_same_rows(
        add_running_totals(skewed, ["value", "id"], {"x": "id"}, keys), expected
    )


def test_plan_executes_with_max_slices(spark):
    df = spark.range(100_000).selectExpr("id", "IF(id % 1000 = 0, id, NULL) AS x")
    with configured(spark, {"spark.sql.shuffle.partitions": str(MAX_SLICES // 4)}):
        assert (
            assign_range_slices(df, ["id"])[0].select(SLICE_COL).distinct().count()
            > MAX_SLICES / 2
        )
        assert (
            add_running_totals(df, ["id"], {"n": "1"}).filter("n_before = id").count()
            == 100_000
        )
        assert (
            fill_sequentially(df, "x", "id").filter("x = id - id % 1000").count()
            == 100_000
        )


def test_descending_order_handles_min_int(spark):
    df = create_local_dataframe(spark, [[-(2**31)], [None], [5], [2**31 - 1]], "x int")
    assert collect_tuples(df.orderBy(*map(F.expr, descending(df, "x")))) == [
        (2**31 - 1,),
        (5,),
        (-(2**31),),
        (None,),
    ]


def test_small_lookup_uses_broadcast_join(skewed):
    joined = Lookup(skewed.groupBy("key").count(), ["key"]).attach(skewed)
    assert "BroadcastHashJoin" in get_physical_plan(joined)
    assert "Exchange hashpartitioning" not in get_physical_plan(joined)


def test_large_lookup_salts_hot_and_null_keys(spark, skewed):
    lookup_df = skewed.groupBy("key").agg(F.sum("id").alias("total"))
    with configured(
        spark, {BROADCAST_BYTES_KEY: "1000", "spark.sql.shuffle.partitions": "16"}
    ):
        joined = Lookup(lookup_df, ["key"]).attach(skewed, row_id="id")
        assert "SortMergeJoin" in get_physical_plan(joined)
        assert (
            max(
                row["count"]
                for row in joined.groupBy(F.spark_partition_id()).count().collect()
            )
            < N_ROWS / 8
        )
        assert_same_rows(
            joined, skewed.join(lookup_df, "key", "left").select(joined.columns)
        )


def test_salting_distributes_duplicate_rows_and_preserves_column_pruning(
    spark, skewed, tmp_path
):
    spark.range(0, N_ROWS, 1, 4).selectExpr(
        "'hot' AS key", "'same' AS unused"
    ).write.parquet(str(tmp_path / "rows"))
    with configured(
        spark, {BROADCAST_BYTES_KEY: "0", "spark.sql.shuffle.partitions": "16"}
    ):
        lookup = Lookup(skewed.groupBy("key").count(), ["key"])
        joined = lookup.attach(spark.read.parquet(str(tmp_path / "rows"))).drop(
            "unused"
        )
        assert "ReadSchema: struct<key:string>" in get_physical_plan(joined)
        assert joined.select(F.spark_partition_id(), "count").distinct().count() > 1


def test_large_lookup_is_filtered_to_batch_keys_without_shuffle(spark):
    batch = spark.range(5, 8).toDF("key")
    with configured(spark, {BROADCAST_BYTES_KEY: "1000"}):
        filtered = Lookup(
            spark.range(N_ROWS).selectExpr("id AS key", "-id AS value"), ["key"]
        ).narrowed_to(batch)
        assert "Exchange hashpartitioning" not in get_physical_plan(
            filtered.table
        ) + get_physical_plan(filtered.attach(batch))
        assert collect_tuples(filtered.attach(batch), "key") == [
            (5, -5),
            (6, -6),
            (7, -7),
        ]


def test_lookup_size_estimate_includes_key_length(spark):
    assert (
        Lookup(
            spark.range(3).selectExpr("repeat(STRING(id), 100000) AS key"), ["key"]
        ).measure()
        > 300_000
    )


def test_range_slicing_handles_edge_case_keys(spark, as_if_large):
    keys = [(None, math.nan), ('"\\\n', -0.0), ("\U0001f6a2", math.inf)]
    df = create_local_dataframe(
        spark, [(*keys[i % 3], i) for i in range(90)], "a string, b double, id int"
    )
    ranked = add_running_totals(df, ["id"], {"n": "1"}, ["a", "b"])
    assert collect_tuples(ranked.select("id", "n_before", "n_total"), "id") == [
        (i, i // 3, 30) for i in range(90)
    ]
