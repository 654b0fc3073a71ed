"""Feature scoring and feature selection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions.derive import build_polynomial_terms
from tabwright.operators import scoring
from tabwright.operators.neighbors import neighbor_mutual_information
from tabwright.operators.reshape import with_columns
from tabwright.operators.selection import (
    AnovaSelector,
    ChiSquaredSelector,
    score_cross_indicators,
)
from tabwright.queries.inputs import (
    CATEGORICAL,
    LABEL,
    feature_rows,
    load_train_passengers,
)
from tabwright.sources.tables import FEATURES, read_table, write_table
from tabwright.sources.workspace import make_unique_path


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's variance, whether it is non-constant and whether it exceeds the variance threshold."""
    return scoring.variance_scores(feature_rows(spark, data_dir), FEATURES)


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-squared test on the per-class sums of each non-negative feature."""
    return scoring.chi2_scores(feature_rows(spark, data_dir), FEATURES, LABEL)


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ANOVA F-test on each feature for a difference in class means."""
    return scoring.anova_scores(feature_rows(spark, data_dir), FEATURES, LABEL)


def anova_multiclass_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ANOVA F-test on each embedding dimension against a multiclass label."""
    return scoring.anova_vector_scores(
        read_table(spark, data_dir, "embeddings"), "embedding", "label"
    )


def mutual_info_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mutual information with the label, treating each distinct value as a category."""
    return scoring.mutual_information(feature_rows(spark, data_dir), FEATURES, LABEL)


def mutual_info_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's mutual information with the label using k-nearest neighbours (k=3)."""
    return neighbor_mutual_information(feature_rows(spark, data_dir), FEATURES, LABEL)


def select_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature rows with only the selected features, and report each feature's ``outcome``."""
    df = feature_rows(spark, data_dir)
    selection = ChiSquaredSelector(FEATURES, LABEL).fit(df)
    write_table(
        selection.transform(df), output or make_unique_path(spark, "selected-features")
    )
    return selection.report.select("feature", "outcome", "mi", "mi_cut")


def select_continuous_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like ``select_features``, but use the F-test and k-NN mutual information for continuous or signed columns."""
    df = feature_rows(spark, data_dir)
    selection = AnovaSelector(FEATURES, LABEL).fit(df)
    write_table(
        selection.transform(df), output or make_unique_path(spark, "selected-features")
    )
    return selection.report.select(
        "feature", "varies", "fill", "f_score", "mi", "selected"
    )


def polynomial_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ANOVA F-test on the squares and pairwise products of features f56 to f61."""
    terms = build_polynomial_terms(["f56", "f57", "f58", "f59", "f60", "f61"], degree=2)
    return scoring.anova_scores(
        with_columns(feature_rows(spark, data_dir), terms), list(terms), LABEL
    ).drop("p_value")


def triple_cross_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the indicators of all three-way crosses of the categorical columns by variance and chi-squared."""
    scores_df = score_cross_indicators(
        load_train_passengers(spark, data_dir, LABEL, *CATEGORICAL),
        CATEGORICAL,
        LABEL,
        size=3,
    )
    is_significant = (
        f"coalesce({scoring.chi2_p_value('chi2')} < {scoring.ALPHA}, false)"
    )
    is_selected = f"{scoring.exceeds_variance('variance')} AND {is_significant}"
    return scores_df.selectExpr(
        "feature",
        "set0 + set1 AS n_set",
        "set1 AS n_survived",
        "variance",
        "chi2",
        f"{is_selected} AS kept",
    )
