from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tabwright.operators import neighbors, ordering, scoring
from tabwright.operators.correlation import correlation_matrix
from tabwright.operators.neighbors import neighbor_mutual_information
from tabwright.operators.selection import AnovaSelector, ChiSquaredSelector
from tabwright.queries import selection
from tabwright.queries.profiling import approx_distinct_counts
from tabwright.sources.workspace import create_local_dataframe
from tests import brute_force
from tests.support import (
    assert_same_rows,
    close,
    configured,
    read_frame,
    collect_tuples,
)


def assert_f_test(row, x: pd.Series, y: pd.Series) -> None:
    non_null = x.notna() & y.notna()
    expected = brute_force.f_score(x, y)
    n_classes = y[non_null].nunique()
    assert row.n_rows == non_null.sum()
    assert row.f_score == close(expected)
    p_value = (
        None
        if expected is None
        else brute_force.f_tail(expected, n_classes - 1, row.n_rows - n_classes)
    )
    assert row.significant == (p_value is not None and p_value < 0.01)
    if "p_value" in row:
        assert row.p_value == close(p_value, rel=1e-6)


def test_scores_match_known_values(spark):
    df = create_local_dataframe(
        spark, [(i // 3, i // 3, i + 1) for i in range(6)], "y int, same int, ramp int"
    )
    assert collect_tuples(scoring.chi2_scores(df, ["same"], "y")) == [
        ("same", 6, 3.0, pytest.approx(0.0832645), False, False)
    ]
    assert collect_tuples(scoring.mutual_information(df, ["same"], "y")) == [
        ("same", 6, 2, pytest.approx(math.log(2)))
    ]
    assert collect_tuples(scoring.anova_scores(df, ["ramp"], "y")) == [
        ("ramp", 6, 13.5, pytest.approx(0.02131164), False)
    ]


def test_scoring_accepts_custom_classes_and_rejects_unknown_labels(spark):
    df = create_local_dataframe(
        spark, [("a", 0), ("b", 1), ("c", 2), (None, 50)], "y string, x int"
    )
    assert scoring.chi2_scores(df, ["x"], "y", "abc").first()[1:4] == (
        3,
        2.0,
        pytest.approx(math.exp(-1)),
    )
    assert scoring.mutual_information(
        df, ["x"], "y", "abc"
    ).first().mi == pytest.approx(math.log(3))
    with pytest.raises(Exception, match="other than"):
        scoring.chi2_scores(df, ["x"], "y", "ab").collect()


def test_f_score_is_stable_under_large_offset(spark):
    df = spark.range(200_000).selectExpr(
        "id % 2 AS y", "pmod(hash(id), 1000) / 64 + id % 2 / 16 AS x", "x + 1e10 AS far"
    )
    baseline, shifted = scoring.anova_scores(
        df.coalesce(1), ["x", "far"], "y"
    ).collect()
    assert shifted.f_score == pytest.approx(baseline.f_score, rel=1e-4)


def test_chi2_matches_brute_force(spark, odd_dir):
    pdf = read_frame(odd_dir, "feature_rows")
    result = selection.chi2_scores(spark, odd_dir).collect()
    assert len(result) == 63
    for row in result:
        x = pdf[row.feature].dropna()
        observed = x.groupby(pdf.survived).sum()
        expected = x.groupby(pdf.survived).size() * x.mean()
        assert (row.n_rows, row.has_negative) == (len(x), (x < 0).any())
        if row.has_negative or x.sum() == 0 or len(observed) < 2:
            assert (row.chi2, row.p_value, row.significant) == (None, None, False)
        else:
            assert row.chi2 == pytest.approx(
                ((observed - expected) ** 2 / expected).sum()
            )
            assert row.p_value == pytest.approx(
                math.erfc(math.sqrt(row.chi2 / 2)), rel=1e-9, abs=1e-12
            )
            assert row.significant == (row.p_value < 0.01)


def test_anova_matches_brute_force(spark, odd_dir):
    pdf = read_frame(odd_dir, "feature_rows")
    result = selection.anova_f_scores(spark, odd_dir).collect()
    assert len(result) == 63
    for row in result:
        assert_f_test(row, pdf[row.feature], pdf.survived)


def test_polynomial_screen_matches_brute_force(spark, odd_dir):
    pdf = read_frame(odd_dir, "feature_rows")
    result = selection.polynomial_feature_screen(spark, odd_dir).collect()
    assert len(result) == 45
    for row in result:
        assert_f_test(row, pdf.eval(row.feature), pdf.survived)


def test_vector_anova_matches_brute_force(spark, odd_dir):
    pdf = read_frame(odd_dir, "embeddings").dropna()
    elements = pd.DataFrame(
        map(list, pdf.embedding), index=pdf.index, dtype=float
    ).replace(np.inf, np.nan)
    result = selection.anova_multiclass_vectors(spark, odd_dir).collect()
    assert sorted(row.dimension for row in result) == list(elements.columns)
    for row in result:
        assert row.n_classes == pdf.label[elements[row.dimension].notna()].nunique()
        assert_f_test(row, elements[row.dimension], pdf.label)


@pytest.fixture(scope="module")
def mixed_features() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    y = (rng.random(300) < 0.3).astype(int)
    x = rng.normal(1.5 * y)
    return pd.DataFrame(
        {
            "y": y,
            "continuous": x,
            "rare_class": np.where((y == 0) | (y.cumsum() <= 3), x, np.nan),
            "lone_row": np.where((y == 0) | (y.cumsum() <= 1), x, np.nan),
            "separated": x + 100 * y,
            "nothing": np.nan,
            "flag": (x > 1).astype(float),
            "few_ties": np.exp(np.floor(x * 12) / 12),
            "even_steps": np.floor(x * 8),
            "spike": np.where(rng.random(300) < 0.6, 0.5, x),
        }
    )


def test_knn_mutual_information_matches_mean_over_tie_breaking_noise(
    spark, mixed_features
):
    rng = np.random.default_rng(0)
    features = list(mixed_features.columns[1:])
    for row in neighbor_mutual_information(
        spark.createDataFrame(mixed_features), features, "y"
    ).collect():
        x, y = mixed_features[row.feature].to_numpy(), mixed_features.y.to_numpy()
        estimates = [
            brute_force.noisy_neighbor_information(x, y, rng) for _ in range(150)
        ]
        if estimates[0] is None:
            assert (row.n_rows, row.mi) == (0, None)
        else:
            assert row.mi == pytest.approx(
                max(0, np.mean(estimates)), abs=1e-9 + np.std(estimates) / 2
            ), row.feature


@pytest.mark.parametrize(
    ("needed", "own"), [(1, 1), (1, 3), (3, 3), (2, 5), (3, 40), (2, 9000)]
)
def test_expected_digamma_matches_exact_sum_for_large_tie_groups(needed, own):
    n_other, n_closer = 20_000, 4 - needed
    log_weights = [
        math.lgamma(j + needed) + math.lgamma(n_other - j + own - needed + 1)
        for j in range(n_other + 1)
    ]
    log_weights = np.array(log_weights) - [
        math.lgamma(j + 1) + math.lgamma(n_other - j + 1) for j in range(n_other + 1)
    ]
    expected = np.average(
        brute_force.digamma(3 + np.arange(n_other + 1)),
        weights=np.exp(log_weights - log_weights.max()),
    )
    counts = (np.array([count]) for count in (n_closer, n_closer, own + n_other, own))
    assert neighbors._expected_digamma(3, *counts) == pytest.approx(
        [expected], abs=1e-5
    )


def test_knn_mutual_information_is_unchanged_by_range_slicing(
    spark, mixed_features, request
):
    df = spark.createDataFrame(mixed_features)
    features = list(mixed_features.columns[1:])
    expected = collect_tuples(neighbor_mutual_information(df, features, "y"), "feature")
    request.getfixturevalue("as_if_large")
    for name, n_rows, mi in expected:
        assert collect_tuples(neighbor_mutual_information(df, [name], "y")) == [
            (name, n_rows, pytest.approx(mi, abs=1e-10))
        ]


def test_knn_mutual_information_is_unchanged_by_subdividing_slices(
    spark, mixed_features, monkeypatch, request
):
    df = spark.createDataFrame(mixed_features)
    features = list(mixed_features.columns[1:])
    expected = neighbor_mutual_information(df, features, "y")
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(ordering, "MAX_SLICES", 16)
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 11)
    assert_same_rows(neighbor_mutual_information(df, features, "y"), expected)


def test_knn_mutual_information_on_edge_case_features(spark, odd_dir):
    pdf = read_frame(odd_dir, "feature_rows")
    rng = np.random.default_rng(0)
    for row in selection.mutual_info_knn(spark, odd_dir).collect():
        estimate = brute_force.noisy_neighbor_information(
            pdf[row.feature].to_numpy(), pdf.survived.to_numpy(), rng
        )
        assert row.mi == (
            None
            if estimate is None
            else pytest.approx(max(0, estimate), abs=2 / math.sqrt(row.n_rows))
        )


def test_correlations_merge_across_batches_and_tasks(spark, odd_dir):
    pdf = read_frame(odd_dir, "feature_rows").iloc[:, 2:16]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = correlation_matrix(
            spark.createDataFrame(pdf).repartition(5), list(pdf.columns)
        ).collect()
    assert len(result) == 14 * 15 // 2
    for a, b, n_rows, r in result:
        pair = pdf[[a, b]].dropna()
        assert n_rows == len(pair)
        assert r == (
            pytest.approx(np.corrcoef(pair.T)[0, 1], abs=1e-9)
            if pair.nunique().min() > 1
            else None
        )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_distinct_counts_are_within_error_bounds(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pdf = read_frame(folder, "feature_rows")
    for feature, n_non_null, n_distinct in approx_distinct_counts(
        spark, folder
    ).collect():
        assert n_non_null == pdf[feature].count()
        assert n_distinct == pytest.approx(pdf[feature].nunique(), rel=0.03)


def test_continuous_selection_matches_brute_force(spark, odd_dir):
    pdf = read_frame(odd_dir, "feature_rows")
    result = selection.select_continuous_features(spark, odd_dir).collect()
    assert [row.varies for row in result] == [
        pdf[row.feature].nunique() > 1 for row in result
    ]
    scored = [row for row in result if row.varies]
    mi_threshold = 0.1 * np.mean([row.mi for row in scored])
    for row in scored:
        x = pdf[row.feature]
        assert (row.fill, row.f_score) == (
            close(x.mean()),
            close(brute_force.f_score(x.fillna(x.mean()), pdf.survived)),
        )
        assert row.selected == (
            brute_force.f_tail(row.f_score, 1, len(x) - 2) < 0.01
            and row.mi > mi_threshold
        )


def test_selectors_keep_informative_columns_in_schema_order(spark):
    df = spark.range(600).selectExpr(
        "id",
        "id % 2 AS y",
        "IF(id % 7 = 0, NULL, DOUBLE(id % 2 * 3 + id % 5)) AS useful",
        "id % 3 AS noise",
        "1 AS constant",
        "INT(id % 100 = 1) AS one_percent",
    )
    features = df.columns[2:]
    chi2_model = ChiSquaredSelector(features, "y").fit(df)
    expected_outcomes = {
        "useful": "selected",
        "noise": "not_significant",
        "constant": "low_variance",
        "one_percent": "low_variance",
    }
    assert (
        dict(chi2_model.report.select("feature", "outcome").collect())
        == expected_outcomes
    )
    assert chi2_model.transform(df).columns == ["id", "y", "useful"]
    imputed_df = AnovaSelector(features, "y").fit(df).transform(df)
    assert imputed_df.columns == ["id", "y", "useful"]
    assert imputed_df.where("useful IS NULL").isEmpty()
