from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.functions.derive import cross, build_polynomial_terms, recode
from tabwright.functions.distributions import chi2_tail, f_tail
from tabwright.functions.sql import literal, quote, weighted_sum_of_squares
from tabwright.functions.statistics import StatisticsSpec
from tabwright.operators.evaluation import compute_classification_metrics
from tabwright.operators.reshape import with_columns
from tabwright.sources.workspace import create_local_dataframe
from tests import brute_force
from tests.support import collect_tuples


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text(), max_size=5),
    st.lists(st.floats(allow_nan=False), min_size=1, max_size=5),
)
def test_sql_literals_round_trip(spark, strings, numbers):
    strings = [*strings, "${spark.app.name}", "\\'", "\\u0041", "%_"]
    assert tuple(
        spark.range(1).selectExpr(literal(strings), literal(numbers)).first()
    ) == (strings, numbers)


def test_quoted_identifiers_allow_special_characters(spark):
    assert spark.range(1).toDF("a.b`c&d").selectExpr(quote("a.b`c&d")).first()[0] == 0


def test_weighted_sum_of_squares_is_numerically_stable_with_large_offset(spark):
    values = np.array([0.5, 1.25, 3.0])
    weights = np.array([10**9, 3, 2 * 10**9])
    df = create_local_dataframe(spark, zip(values + 1e9, weights), "x double, w bigint")
    expected = weights @ (values - np.average(values, weights=weights)) ** 2
    assert df.selectExpr(weighted_sum_of_squares("x", "w")).first()[0] == pytest.approx(
        expected, rel=1e-6
    )


def test_chi2_tail_matches_numerical_integration(spark):
    cases = [
        (ratio * dof, dof)
        for dof in (1, 2, 9, 500)
        for ratio in (1e-6, 0.5, 1.0, 1.2, 2.9, 3.1)
    ] + [(50.0, 1)]
    actual = (
        create_local_dataframe(spark, cases, "x double, k int")
        .selectExpr(chi2_tail("x", "k"))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [brute_force.chi2_tail(*case) for case in cases], rel=1e-9, abs=0
    )


def test_f_tail_matches_numerical_integration(spark):
    dof_pairs = [(1, 1), (1, 4), (1, 40_000), (9, 490), (300, 20_000), (50, 3)]
    cases = [
        (statistic, *pair)
        for pair in dof_pairs
        for statistic in (1e-6, 0.4, 1.0, 1.1, 2.9, 3.1)
    ] + [(45.0, 1, 10**6)]
    actual = (
        create_local_dataframe(spark, cases, "f double, a int, b int")
        .selectExpr(f_tail("f", "a", "b"))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [brute_force.f_tail(*case) for case in cases], rel=1e-7, abs=0
    )


def test_tail_probabilities_handle_null_and_extreme_inputs(spark):
    cases = [(0.0, 10), (None, 10), (1e300, 10), (6.0, 9 * 10**8), (6.0, 10**12)]
    actual = collect_tuples(
        create_local_dataframe(spark, cases, "x double, n bigint").selectExpr(
            f_tail("x", "1", "n"), chi2_tail("x", "1")
        )
    )
    limit = pytest.approx(math.erfc(math.sqrt(3)), rel=1e-5)
    assert actual == [
        (1.0, 1.0),
        (None, None),
        (0.0, 0.0),
        (limit, limit),
        (limit, limit),
    ]


def test_f_tail_is_numerically_stable_with_large_degrees_of_freedom(spark):
    cases = [
        (statistic, n)
        for statistic in (0.5, 6.0)
        for n in (10**7, 10**9, 10**9 + 1, 10**12, 10**15)
    ]
    actual = (
        create_local_dataframe(spark, cases, "x double, n bigint")
        .selectExpr(f_tail("x", "2", "n"))
        .collect()
    )
    expected = [
        math.exp(-n / 2 * math.log1p(2 * statistic / n)) for statistic, n in cases
    ]
    assert [row[0] for row in actual] == pytest.approx(expected, rel=1e-10)


def test_recode_is_idempotent(spark):
    recode_exprs = {"s": recode("s", {"female": 0, "male": 1}, keep_unlisted=True)}
    recoded_df = with_columns(
        create_local_dataframe(spark, [["male"], ["Male"], [None]], "s string"),
        recode_exprs,
    )
    assert (
        collect_tuples(recoded_df)
        == collect_tuples(with_columns(recoded_df, recode_exprs))
        == [("1",), ("Male",), (None,)]
    )


def test_feature_cross_formats_null_as_nan(spark):
    assert (
        create_local_dataframe(spark, [(None, "x")], "a int, b string")
        .selectExpr(cross(["a", "b"]))
        .first()[0]
        == "nan&x"
    )


def test_missing_value_propagates_only_to_dependent_polynomial_terms(spark):
    terms = build_polynomial_terms(["a", "b"], degree=2)
    row = (
        with_columns(
            create_local_dataframe(spark, [(3, math.nan)], "a int, b double"), terms
        )
        .drop("a", "b")
        .first()
    )
    assert row.asDict() == {"a**2*b**0": 9.0, "a**1*b**1": None, "a**0*b**2": None}


def test_computes_classification_metrics_per_group(spark):
    data = (
        [("mixed", 0, 0)] * 3
        + [("mixed", 0, 1)]
        + [("mixed", 1, 0)] * 2
        + [("mixed", 1, 1)] * 4
    )
    data += [("never right", 0, 1), ("never right", 1, 0), ("no positives", 0, 0)]
    assert collect_tuples(
        compute_classification_metrics(
            create_local_dataframe(spark, data, "g string, t int, p int"),
            "t",
            "p",
            ["g"],
        ),
        "g",
    ) == [
        (
            "mixed",
            3,
            1,
            2,
            4,
            0.7,
            0.8,
            pytest.approx(2 / 3),
            0.75,
            pytest.approx(8 / 11),
        ),
        ("never right", 0, 1, 1, 0, 0.0, 0.0, 0.0, 0.0, None),
        ("no positives", 1, 0, 0, 0, 1.0, None, None, 1.0, None),
    ]


def test_feature_names_are_unique_and_complete():
    assert len(StatisticsSpec(categorical=["y"], extension="key").features("k")) == 18
    assert (
        len(
            StatisticsSpec(["a", "b"], ["c", "d", "e", "f", "k"]).features(
                "k", without="k"
            )
        )
        == 52
    )
    with pytest.raises(ValueError, match="unknown statistics"):
        StatisticsSpec(["a"], numeric_stats=["mode"])
