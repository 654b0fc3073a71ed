"""Brute-force reference implementations for validating the distributed algorithms on small tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tabwright.boosting.params import BoostingParams


def digamma(n: np.ndarray | int) -> np.ndarray:
    harmonic = np.r_[0, np.cumsum(1 / np.arange(1, np.max(n) + 1))]
    return harmonic[np.asarray(n) - 1] - np.euler_gamma


def noisy_neighbor_information(
    x: np.ndarray, y: np.ndarray, rng: np.random.Generator, k: int = 3
) -> float | None:
    """Return the k-NN mutual information estimate for one sample of tie-breaking noise, without clipping at 0."""
    x, y = x[~np.isnan(x)], y[~np.isnan(x)]
    class_sizes = (y[:, None] == y).sum(axis=1)
    x = x[class_sizes > 1]
    y = y[class_sizes > 1]
    class_sizes = class_sizes[class_sizes > 1]
    if not len(x):
        return None
    x = x - np.median(x)
    x = x + np.diff(np.unique(x), append=np.inf).min(
        initial=1
    ) * 1e-4 * rng.standard_normal(len(x))
    distances = np.abs(x[:, None] - x)
    n_neighbors = np.minimum(k, class_sizes - 1)
    radius = np.sort(np.where(y[:, None] == y, distances, np.inf), axis=1)[
        np.arange(len(x)), n_neighbors
    ]
    n_within_radius = (distances < radius[:, None]).sum(axis=1)
    return float(
        digamma(len(x))
        + np.mean(
            digamma(n_neighbors) - digamma(class_sizes) - digamma(n_within_radius)
        )
    )


def f_score(x: pd.Series, y: pd.Series) -> float | None:
    classes = [values for _, values in x[x.notna() & y.notna()].groupby(y)]
    if len(classes) < 2 or all(values.nunique() == 1 for values in classes):
        return None
    all_values = pd.concat(classes)
    ss_between = sum(
        len(values) * (values.mean() - all_values.mean()) ** 2 for values in classes
    )
    ss_within = sum(((values - values.mean()) ** 2).sum() for values in classes)
    return (
        ss_between / (len(classes) - 1) / (ss_within / (len(all_values) - len(classes)))
    )


def _integrate(integrand, lower: float, upper: float) -> float:
    points, weights = np.polynomial.legendre.leggauss(20)
    width = (upper - lower) / 2000
    x = lower + width * (np.arange(2000)[:, None] + (points + 1) / 2)
    return float((integrand(x) * weights).sum() * width / 2)


def f_tail(statistic: float, dof_between: int, dof_within: int) -> float:
    """Compute the upper-tail probability of the F distribution by numerical integration.

    The substitution F = (dof_within / dof_between) tan^2 makes the density smooth.
    """

    def density(angle: np.ndarray) -> np.ndarray:
        log_beta = (
            math.lgamma(dof_between / 2)
            + math.lgamma(dof_within / 2)
            - math.lgamma((dof_between + dof_within) / 2)
        )
        return 2 * np.exp(
            (dof_between - 1) * np.log(np.sin(angle))
            + (dof_within - 1) * np.log(np.cos(angle))
            - log_beta
        )

    return _integrate(
        density, math.atan(math.sqrt(statistic * dof_between / dof_within)), math.pi / 2
    )


def chi2_tail(statistic: float, dof: int) -> float:
    def density(sqrt_x: np.ndarray) -> np.ndarray:
        return 2 * np.exp(
            (dof - 1) * np.log(sqrt_x)
            - sqrt_x**2 / 2
            - dof / 2 * math.log(2)
            - math.lgamma(dof / 2)
        )

    return _integrate(density, math.sqrt(statistic), math.sqrt(statistic + dof) + 40)


def grow_tree(
    x: pd.DataFrame,
    grad: np.ndarray,
    hess: np.ndarray,
    params: BoostingParams,
    node_id: int = 1,
) -> dict[int, tuple]:
    """Grow a tree and return ``(n_rows, weight, log_odds, feature, split_value, gain)`` keyed by node id."""

    def score(mask: np.ndarray) -> float:
        return grad[mask].sum() ** 2 / (hess[mask].sum() + params.reg_lambda + 1e-5)

    candidate_splits = []
    for feature in (
        x.columns
        if node_id.bit_length() <= params.tree_height and hess.sum() > params.cover
        else []
    ):
        column = x[feature].to_numpy()
        thresholds = np.unique(column[~np.isnan(column)])
        if len(thresholds) > params.quantiles:
            weight_left = (column <= thresholds[:, None]) @ hess
            above_quantiles = [
                thresholds[weight_left > j * hess.sum() / (params.quantiles + 1) + 1e-5]
                for j in range(1, params.quantiles + 1)
            ]
            thresholds = sorted(
                {values[0] for values in above_quantiles if len(values)}
            )
        for threshold in thresholds:
            if not (is_left := column <= threshold).all():
                candidate_splits.append(
                    (
                        feature,
                        threshold,
                        score(is_left) + score(~is_left) - score(is_left | ~is_left),
                    )
                )

    node_stats = (
        len(x),
        hess.sum(),
        grad.sum() / (hess.sum() + params.reg_lambda + 1e-5),
    )
    max_gain = max((gain for *_, gain in candidate_splits), default=0)
    if max_gain <= params.gamma:
        return {node_id: (*node_stats, None, None, None)}
    best_split = next(
        split for split in candidate_splits if split[2] >= max_gain * (1 - 1e-9)
    )
    is_left = x[best_split[0]].to_numpy() <= best_split[1]
    return (
        {node_id: (*node_stats, *best_split)}
        | grow_tree(x[is_left], grad[is_left], hess[is_left], params, 2 * node_id)
        | grow_tree(
            x[~is_left], grad[~is_left], hess[~is_left], params, 2 * node_id + 1
        )
    )


def leaf_value(tree: dict[int, tuple], row: dict) -> float:
    node_id = 1
    while 2 * node_id in tree:
        node_id = 2 * node_id + (not row[tree[node_id][3]] <= tree[node_id][4])
    return tree[node_id][2]


def boost(
    x: pd.DataFrame,
    y: np.ndarray,
    params: BoostingParams,
    subsamples: list[tuple[np.ndarray, list[str]]],
) -> list[dict]:
    """Fit one boosted tree per ``(row mask, features)`` pair in ``subsamples``."""
    margin, trees = np.zeros(len(x)), []
    for row_mask, features in subsamples:
        p = 1 / (1 + np.exp(-margin))
        trees.append(
            grow_tree(
                x.loc[row_mask, features],
                (y - p)[row_mask],
                (p * (1 - p))[row_mask],
                params,
            )
        )
        margin += params.learning_rate * np.array(
            [leaf_value(trees[-1], row) for row in x.to_dict("records")]
        )
    return trees
