"""Feature importance for a forest, evaluated on a given dataset rather than taken from training statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabwright.boosting.params import EPSILON
from tabwright.functions.sql import literal
from tabwright.operators.reshape import aggregate, with_columns


def compute_feature_importance(
    leaves_df: DataFrame,
    nodes_df: DataFrame,
    features: Sequence[str],
    reg_lambda: float = 1.0,
) -> DataFrame:
    """Return the number of visited splits and their total row count, weight and gain, per stored model and feature.

    ``leaves_df`` is the output of ``leaf_statistics``. Node sums are rolled up from the leaves, so the data is not
    rescanned. A gain may be negative, and is 0 if all rows take the same branch. Unused features are listed with
    zeros, and ``place`` ranks each model's features by gain.
    """

    def build_score_sql(condition: str) -> str:
        g, h = (
            f"sum({name}) FILTER (WHERE {condition})" for name in ("residual", "weight")
        )
        return f"pow({g}, 2) / ({h} + {literal(reg_lambda + EPSILON)})"

    key_cols = ["model_id", "tree_no", "node_no"]
    exploded_df = leaves_df.filter("node_no > 1").selectExpr(
        "*", "explode(sequence(1, length(bin(node_no)) - 1)) AS up"
    )
    ancestors_df = with_columns(
        exploded_df,
        {
            "went_right": "getbit(node_no, up - 1) = 1",
            "node_no": "shiftright(node_no, up)",
        },
    )
    gain_expr = f"coalesce({build_score_sql('NOT went_right')} + {build_score_sql('went_right')} - {build_score_sql('true')}, 0D)"
    splits_df = aggregate(
        ancestors_df,
        key_cols,
        {"n_visits": "sum(n_rows)", "weight": "sum(weight)", "gain": gain_expr},
    )
    splits_df = splits_df.join(
        nodes_df.select(*key_cols, "feature").filter(
            nodes_df["feature"].isin(*features)
        ),
        key_cols,
    )

    all_features_df = (
        nodes_df.select("model_id")
        .distinct()
        .selectExpr("*", f"explode({literal(list(features))}) AS feature")
    )
    agg_exprs = {"n_splits": "count(gain)"}
    agg_exprs |= {
        name: f"coalesce(sum({name}), 0)" for name in ("n_visits", "weight", "gain")
    }
    importance_df = aggregate(
        splits_df.unionByName(all_features_df, allowMissingColumns=True),
        ["model_id", "feature"],
        agg_exprs,
    )
    rank_expr = "row_number() OVER (PARTITION BY model_id ORDER BY round(gain, 6) DESC, feature)"
    return with_columns(importance_df, {"place": rank_expr})
