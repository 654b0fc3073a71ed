"""Confusion matrix counts and binary classification metrics. Class 1 is the positive class."""

from __future__ import annotations

LOG_FLOOR = 1e-16

# Metrics over the columns tn, fp, fn, tp. Division by zero returns null, as does F1 with no true positives.
METRIC_EXPRS = {
    "acc": "try_divide(tp + tn, tn + fp + fn + tp)",
    "pre": "try_divide(tp, tp + fp)",
    "rec": "try_divide(tp, tp + fn)",
    "spe": "try_divide(tn, tn + fp)",
    "f1": "IF(tp > 0, try_divide(2D * tp, 2D * tp + fp + fn), NULL)",
}

# (true class, predicted class) for each confusion matrix cell.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(label: str, prediction: str) -> dict[str, str]:
    """Return SQL aggregates for the four confusion matrix counts, keyed by cell name."""
    return {
        cell: f"count_if({label} = {t} AND {prediction} = {p})"
        for cell, (t, p) in CONFUSION_CELLS.items()
    }


def log_loss(label: str, probability: str) -> str:
    """Return a SQL aggregate for the mean negative log probability of the true class."""
    return f"avg(-ln(IF({label} = 1, {probability}, 1 - {probability}) + {LOG_FLOOR}))"
