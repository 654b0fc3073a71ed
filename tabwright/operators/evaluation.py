"""Evaluation of model predictions and external submissions against ground-truth labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabwright.functions.metrics import CONFUSION_CELLS, METRIC_EXPRS, confusion_counts
from tabwright.functions.sql import quote, quote_all
from tabwright.operators.lookup import Lookup
from tabwright.operators.reshape import aggregate, select, with_columns


def compute_classification_metrics(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    group_by: Sequence[str] = (),
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute confusion counts, ``acc``, ``pre``, ``rec``, ``spe``, ``f1`` and any ``extra_aggs`` for each group.

    Rows whose label or prediction is neither 0 nor 1 are excluded from the confusion counts.
    """
    count_exprs = confusion_counts(quote(label_col), quote(prediction_col))
    return with_columns(
        aggregate(df, group_by, {**(extra_aggs or {}), **count_exprs}), METRIC_EXPRS
    )


def compute_confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return four ``(group_by..., label_col, prediction_col, n_rows)`` rows per group, including zero counts."""
    stack_args = ", ".join(
        f"{label}, {prediction}, {count_col}"
        for count_col, (label, prediction) in CONFUSION_CELLS.items()
    )
    stack_expr = f"stack({len(CONFUSION_CELLS)}, {stack_args}) AS ({quote(label_col)}, {quote(prediction_col)}, n_rows)"
    return compute_classification_metrics(
        df, label_col, prediction_col, group_by
    ).selectExpr(*quote_all(group_by), stack_expr)


def build_label_lookup(labelled_df: DataFrame, row_id: str, label_col: str) -> Lookup:
    """Build a label lookup keyed by ``row_id`` from a file-backed table."""
    return Lookup(select(labelled_df, row_id, label_col), [row_id], stored=True)


def get_latest_guesses(submissions_df: DataFrame, label_lookup: Lookup) -> DataFrame:
    """Return each entrant's latest valid ``guess`` per row id (the higher on ties), left-joined to the true label.

    The guess is null where an entrant submitted neither 0 nor 1, so those entrants still appear in reports.
    """
    last_sent_exprs = {
        guess: f"max(sent_at) FILTER (WHERE guess = {guess})" for guess in (0, 1)
    }
    latest_guess_expr = f"CASE WHEN {last_sent_exprs[1]} < {last_sent_exprs[0]} THEN 0 ELSE max(guess) FILTER (WHERE guess IN (0, 1)) END"
    guesses_df = aggregate(
        submissions_df, ["entrant", *label_lookup.keys], {"guess": latest_guess_expr}
    )
    return label_lookup.attach(guesses_df, like=submissions_df)
