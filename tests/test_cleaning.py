from __future__ import annotations

from math import nan

import pytest
from pyspark.ml import Pipeline

from tabwright.operators.binning import EqualWidthBinner, compute_histogram
from tabwright.operators.encoding import (
    OneHotEncoder,
    OrdinalEncoder,
    one_hot_encode_aligned,
)
from tabwright.operators.imputation import (
    DonorImputer,
    MeanImputer,
    ModeImputer,
    fill_constant,
    fill_sequentially,
)
from tabwright.operators.ordering import descending
from tabwright.operators.reshape import align_columns, assemble
from tabwright.operators.roles import ColumnRoles
from tabwright.sources.tables import write_table
from tabwright.sources.workspace import create_local_dataframe
from tests.support import collect_tuples


def numbers(spark, *values):
    return create_local_dataframe(spark, enumerate(values), "id int, x double")


def collect_x_values(df):
    return [row.x for row in df.orderBy("id").collect()]


def test_column_roles_are_validated_by_name(spark):
    roles = ColumnRoles("id", "y", numeric=("x",), discarded=("note",))
    df = create_local_dataframe(spark, [], "id int, note string, x double, y int")
    assert roles.apply(df).columns == ["id", "y", "x"]
    assert roles.apply(df.drop("y"), labelled=False).columns == ["id", "x"]
    with pytest.raises(ValueError, match="without a role"):
        roles.check(df.withColumnRenamed("note", "remark"))
    with pytest.raises(ValueError, match="lacks"):
        roles.check(df.drop("y"))
    with pytest.raises(ValueError, match="more than one role"):
        ColumnRoles("id", "y", categorical=("x",), numeric=("x",))


@pytest.mark.parametrize(
    ("train", "values", "codes"),
    [
        (
            [0.0, 10.0, None, nan],
            [0.0, 2.0, 2.5, 4.0, 10.0, 11.0, -1.0, None, nan],
            [0, 0, 1, 1, 4, None, None, None, None],
        ),
        ([7.0], [7.0, 7.001], [2, None]),
        ([None], [1.0], [None]),
    ],
)
def test_bins_are_right_closed_and_fitted_on_training_data(spark, train, values, codes):
    assert (
        collect_x_values(
            EqualWidthBinner(["x"])
            .fit(numbers(spark, *train))
            .transform(numbers(spark, *values))
        )
        == codes
    )


def test_histogram_handles_constant_column_and_missing_range(spark):
    df = numbers(spark, 7.0, 7.0, None)
    assert collect_tuples(compute_histogram(df, ["x"], (7.0, 7.0), bins=2), "bin") == [
        ("x", 0, 6.5, 7.0, 0),
        ("x", 1, 7.0, 7.5, 2),
    ]
    assert collect_tuples(compute_histogram(df, ["x"], None)) == []


def test_imputes_with_mode_mean_and_constant(spark):
    train_df = numbers(spark, 9.0, 9.0, 2.0, 2.0, 3.0, nan, nan, nan)
    test_df = numbers(spark, None, nan, 1.0)
    assert collect_x_values(ModeImputer(["x"]).fit(train_df).transform(test_df)) == [
        2.0,
        2.0,
        1.0,
    ]
    assert collect_x_values(MeanImputer(["x"]).fit(train_df).transform(test_df)) == [
        5.0,
        5.0,
        1.0,
    ]
    assert collect_x_values(fill_constant(test_df, ["x"])) == [0.0, 0.0, 1.0]


def test_imputation_returns_null_when_all_training_values_are_missing(spark):
    train_df = numbers(spark, None, nan).selectExpr("*", "1 AS k")
    test_df = numbers(spark, nan).selectExpr("*", "1 AS k")
    assert (
        collect_x_values(ModeImputer(["x"]).fit(train_df).transform(test_df))
        == collect_x_values(MeanImputer(["x"]).fit(train_df).transform(test_df))
        == [None]
    )
    assert collect_tuples(
        DonorImputer("x", "k", "id").fit(train_df).transform(test_df)
    ) == [(0, None, 1, None, "none")]
    assert (
        collect_tuples(fill_sequentially(train_df, "x", "id").select("x", "donor_id"))
        == [(None, None)] * 2
    )


def test_sequential_fill_respects_sort_order(spark):
    data = [
        (0, 3, None),
        (1, 1, 4.0),
        (2, 3, 1.0),
        (3, 1, None),
        (4, 3, 2.0),
        (5, 2, None),
    ]
    df = create_local_dataframe(spark, data, "id int, key int, x double")
    assert collect_x_values(fill_sequentially(df, "x", "id")) == [4, 4, 1, 1, 2, 2]
    assert collect_x_values(
        fill_sequentially(df, "x", "id", descending(df, "key"))
    ) == [1, 4, 1, 4, 2, 2]


def test_sequential_fill_propagates_values_across_partitions(spark):
    df = (
        spark.range(5000)
        .selectExpr("id", "IF(id IN (1500, 4000), DOUBLE(id), NULL) AS x")
        .repartition(3)
    )
    assert (
        collect_x_values(fill_sequentially(df, "x", "id"))
        == [1500] * 4000 + [4000] * 1000
    )


def test_ordinal_encoder_sorts_numeric_categories_by_value(spark):
    train_df = create_local_dataframe(spark, enumerate([10, 9, None]), "id int, x int")
    test_df = create_local_dataframe(
        spark, enumerate([9, 10, 11, None]), "id int, x int"
    )
    assert collect_x_values(OrdinalEncoder(["x"]).fit(train_df).transform(test_df)) == [
        0,
        1,
        None,
        None,
    ]
    with pytest.raises(Exception, match="unseen category in x: 11"):
        OrdinalEncoder(["x"], strict=True).fit(train_df).transform(test_df).collect()


def test_one_hot_columns_come_from_training_categories(spark):
    train_df = create_local_dataframe(
        spark,
        [(0, "f", "a.b"), (1, "m", "c"), (2, None, "d")],
        "id int, sex string, port string",
    )
    test_df = create_local_dataframe(
        spark, [(3, "m", "new"), (4, "f", "a.b")], train_df.schema
    )
    encoded_df = (
        OneHotEncoder(["sex", "port"], collapse_binary=True)
        .fit(train_df)
        .transform(test_df)
    )
    assert encoded_df.columns == ["id", "sex", "port_a.b", "port_c", "port_d"]
    assert collect_tuples(encoded_df, "id") == [(3, 1, 0, 0, 0), (4, 0, 1, 0, 0)]


def test_sparse_encoding_avoids_one_column_per_category(spark):
    model = OneHotEncoder(["id"]).fit(spark.range(50_000))
    assert collect_tuples(model.sparse(spark.range(49_999, 50_001)), "id") == [
        (49_999, 50_000, [49_999], ["id_49999"]),
        (50_000, 50_000, [], []),
    ]


def test_indicator_names_avoid_case_insensitive_collisions(spark, tmp_path):
    df = create_local_dataframe(
        spark, enumerate(["S", "s", "s~2", "s ", "x"]), "port_X int, port string"
    )
    written_df = write_table(
        OneHotEncoder(["port"]).fit(df).transform(df), str(tmp_path)
    )
    assert written_df.columns == [
        "port_X",
        "port_S",
        "port_s~3",
        "port_s ",
        "port_s~2",
        "port_x~2",
    ]
    assert collect_tuples(written_df.filter("`port_s~3` = 1")) == [(1, 0, 1, 0, 0, 0)]


def test_one_hot_encoding_aligns_large_vocabularies(spark):
    left_df, right_df = (
        spark.range(*bounds).selectExpr("id", "id AS x")
        for bounds in ((-2, 3), (0, 12_000))
    )
    summary_exprs = (
        "size(cells)",
        "array_position(cells, 1) - 1",
        "aggregate(cells, 0, (a, b) -> a + b)",
        "n_padded",
    )
    left_df, right_df = (
        df.filter("id IN (-1, 2)")
        for df in one_hot_encode_aligned(left_df, right_df, ["x"])
    )
    assert collect_tuples(left_df.selectExpr("id", *summary_exprs), "id") == [
        (-1, 12_002, 12_001, 1, 11_997),
        (2, 12_002, 2, 1, 11_997),
    ]
    assert collect_tuples(right_df.selectExpr("id", *summary_exprs)) == [
        (2, 12_002, 2, 1, 2)
    ]


def test_align_columns_preserves_columns_and_nulls_with_equal_column_counts(spark):
    left_df, right_df = align_columns(
        create_local_dataframe(spark, [(None, 1)], "a int, b int"),
        create_local_dataframe(spark, [(2.5, 3)], "c double, a int"),
    )
    assert (
        left_df.dtypes
        == right_df.dtypes
        == [("a", "int"), ("b", "int"), ("c", "double")]
    )
    assert collect_tuples(left_df) + collect_tuples(right_df) == [
        (None, 1, 0.0),
        (3, 0, 2.5),
    ]


def test_assemble_joins_blocks_on_id_and_deduplicates_columns(spark):
    block_df = create_local_dataframe(
        spark, [(1, -1.0, 11), (0, -1.0, 10)], "id int, x double, y int"
    )
    assert collect_tuples(
        assemble(numbers(spark, 5.0, 6.0), [block_df], "id"), "id"
    ) == [(0, 5.0, 10), (1, 6.0, 11)]


def test_estimators_compose_in_spark_pipeline(spark):
    model = Pipeline(
        stages=[
            MeanImputer(["x"]),
            EqualWidthBinner(["x"], bins=2),
            OneHotEncoder(["x"]),
        ]
    ).fit(numbers(spark, 0.0, 1.0, 8.0))
    assert collect_tuples(model.transform(numbers(spark, None, 7.0)), "id") == [
        (0, 1, 0),
        (1, 0, 1),
    ]
