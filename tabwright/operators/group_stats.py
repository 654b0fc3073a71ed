"""Group-level aggregate features, fitted on training data and joined to any DataFrame.

Rows with a null key, or a key unseen in training, get null for every feature.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.sql import DataFrame

from tabwright.functions.derive import cross_name
from tabwright.functions.sql import array, literal, mean, quote, quote_all
from tabwright.functions.statistics import (
    CATEGORICAL_STATS,
    NUMERIC_STATS,
    StatisticsSpec,
)
from tabwright.operators.base import Learned, Learner
from tabwright.operators.lookup import Lookup
from tabwright.operators.reshape import (
    COLUMN_INDEX,
    aggregate,
    column_name,
    nan_to_null,
    project,
    with_columns,
)
from tabwright.operators.summaries import summarize, drop_null_keys

# A sweep identifies each group by the index of its key column and the value of that key.
KEY_NO, KEY_VALUE = "_key_no", "_key_value"


@dataclass(eq=False)
class GroupFeaturesModel(Learned):
    """Joins fitted group statistics using the ``on`` columns. ``features`` maps names to SQL over the joined row."""

    lookup: Lookup
    on: Sequence[str]
    features: Mapping[str, str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = [
            name for name in dataset.columns if name not in self.features
        ]
        feature_exprs = [
            f"{sql} AS {quote(name)}" for name, sql in self.features.items()
        ]
        return self.lookup.attach(dataset, quote_all(self.on)).selectExpr(
            *quote_all(passthrough_cols), *feature_exprs
        )


def add_join_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Drop rows with a null key and copy the keys to collision-free names. Return the DataFrame and those names."""
    key_exprs = {f"_group{i}": quote(key) for i, key in enumerate(keys)}
    return with_columns(drop_null_keys(df, keys), key_exprs), list(key_exprs)


def extend(stats_df: DataFrame, spec: StatisticsSpec, keys: Sequence[str]) -> DataFrame:
    """Add the statistics derived from the group key's value if ``spec.extension`` is ``"key"``."""
    if spec.extension != "key":
        return stats_df
    if len(keys) != 1:
        raise ValueError("an extension on the key's value needs exactly one key")
    return with_columns(stats_df, spec.derived(quote(keys[0])))


@dataclass(eq=False)
class GroupStatistics(Learner):
    """Computes ``statistics`` grouped by ``keys``, as features named ``{column}_{key}_{statistic}``.

    ``row_id`` is required only for statistics that refer to individual rows.
    """

    keys: Sequence[str]
    statistics: StatisticsSpec
    row_id: str | None = None

    def _fit(self, dataset: DataFrame) -> GroupFeaturesModel:
        spec = self.statistics
        keyed_df, keys = add_join_keys(dataset, self.keys)
        stats_df = extend(
            summarize(keyed_df, keys, spec.columns, spec.learned, self.row_id),
            spec,
            keys,
        )
        per_row_exprs = spec.derived() if spec.extension == "value" else {}
        features = {
            name: per_row_exprs.get(stat_col, stat_col)
            for name, stat_col in spec.features(cross_name(self.keys)).items()
        }
        return GroupFeaturesModel(Lookup(stats_df, keys), self.keys, features)


@dataclass(eq=False)
class KeyMeanEstimator(Learner):
    """Computes per-key training means (``{column}_mean``) and row counts (``n_train``) to join to other rows."""

    keys: Sequence[str]
    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> GroupFeaturesModel:
        keyed_df, keys = add_join_keys(nan_to_null(dataset, self.columns), self.keys)
        mean_exprs = {
            f"_mean{i}": mean(quote(column)) for i, column in enumerate(self.columns)
        }
        means_df = aggregate(keyed_df, keys, {"_rows": "count(1)", **mean_exprs})
        features = {
            f"{column}_mean": mean_col
            for column, mean_col in zip(self.columns, mean_exprs)
        }
        return GroupFeaturesModel(
            Lookup(means_df, keys),
            self.keys,
            {"n_train": "coalesce(_rows, 0)", **features},
        )


def cast_keys_to_common_type(df: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """Return SQL for each key column, cast to string unless the keys share a type or widen to one numeric type."""
    key_types = {dtype for name, dtype in df.dtypes if name in keys}
    has_common_type = (
        len(key_types) == 1
        or key_types
        <= {
            "tinyint",
            "smallint",
            "int",
            "bigint",
        }
        or key_types <= {"int", "float", "double"}
    )
    return {
        key: quote(key) if has_common_type else f"STRING({quote(key)})" for key in keys
    }


def unpivot_keys(df: DataFrame, key_exprs: Mapping[str, str]) -> DataFrame:
    """Explode each row into one row per key column, so a single aggregation covers all keys."""
    return df.selectExpr(
        "*", f"posexplode({array(key_exprs.values())}) AS ({KEY_NO}, {KEY_VALUE})"
    )


@dataclass(eq=False)
class SweepFeaturesModel(Learned):
    """Features for several key columns, fitted together into one table keyed by ``_key_no`` and ``_key_value``.

    For each key column, ``features`` maps feature names to table columns. The table is also keyed by ``within``.
    """

    lookup: Lookup
    key_values: Mapping[str, str]
    features: Mapping[str, Mapping[str, str]]
    within: Sequence[str] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return [name for features in self.features.values() for name in features]

    def only(self, names: Collection[str]) -> SweepFeaturesModel:
        """Return a model that shares this lookup table but adds only the named features."""
        selected_features = {
            key: {
                name: stat_col for name, stat_col in features.items() if name in names
            }
            for key, features in self.features.items()
        }
        return replace(self, features=selected_features)

    def attach_packed(self, df: DataFrame, prefix: str) -> DataFrame:
        """Add each key's features as a single array column to keep the schema narrow across successive joins."""
        joined_df = df
        for key_index, (key, features) in enumerate(self.features.items()):
            if features:
                packed_expr = f"{array(f'DOUBLE({stat_col})' for stat_col in features.values())} AS {prefix}{key_index}"
                key_lookup = self.lookup.part(
                    f"{KEY_NO} = {key_index}", self.lookup.keys[1:], packed_expr
                )
                joined_df = key_lookup.attach(
                    joined_df, [self.key_values[key], *quote_all(self.within)], like=df
                )
        return joined_df

    def unpacking(self, prefix: str) -> dict[str, str]:
        """Map each feature name to the SQL that extracts it from the arrays added by ``attach_packed``."""
        indexed_features = enumerate(self.features.values())
        return {
            name: f"{prefix}{key_index}[{i}]"
            for key_index, features in indexed_features
            for i, name in enumerate(features)
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_exprs = {name: quote(name) for name in dataset.columns}
        return project(
            self.attach_packed(dataset, "_packed"),
            passthrough_exprs | self.unpacking("_packed"),
        )

    def count_rows(self, df: DataFrame, count_exprs: Mapping[str, str]) -> DataFrame:
        """Aggregate ``df`` by the lookup table's keys, including null and unseen keys."""
        unpivoted_df = unpivot_keys(df, self.key_values)
        return aggregate(
            unpivoted_df, [KEY_NO, KEY_VALUE, *self.within], count_exprs
        ).toDF(*self.lookup.keys, *count_exprs)

    def entries(
        self, counts_df: DataFrame | None = None, how: str = "left"
    ) -> DataFrame:
        """Return the lookup table in long format: ``(key_column, key_value, within..., _column, feature, value)``.

        Optionally join it to ``counts_df``, a result of ``count_rows``. With ``how="right"``, this gives the values
        that ``transform`` would produce for the counted rows, without a row-level join.
        """
        self.lookup.measure()
        stats_df = self.lookup.table
        keys = self.lookup.keys
        count_cols = []
        if counts_df is not None:
            stats_df = stats_df.join(counts_df, keys, how)
            count_cols = counts_df.columns[len(keys) :]
        stat_cols = list(
            dict.fromkeys(
                stat_col
                for features in self.features.values()
                for stat_col in features.values()
            )
        )
        positions = [
            [stat_cols.index(stat_col) for stat_col in features.values()]
            for features in self.features.values()
        ]
        offsets = list(accumulate(map(len, positions), initial=0))
        packed_df = stats_df.selectExpr(
            *keys,
            *count_cols,
            f"{array(f'DOUBLE({stat_col})' for stat_col in stat_cols)} AS _packed",
        )
        long_df = packed_df.selectExpr(
            "*", f"posexplode({literal(positions)}[{KEY_NO}]) AS (_feature, _position)"
        )
        return with_columns(
            long_df, {COLUMN_INDEX: f"{literal(offsets)}[{KEY_NO}] + _feature"}
        ).selectExpr(
            f"{literal(list(self.features))}[{KEY_NO}] AS key_column",
            *(
                f"{key} AS {quote(name)}"
                for key, name in zip(keys[1:], ["key_value", *self.within])
            ),
            COLUMN_INDEX,
            f"{column_name(self.names)} AS feature",
            "_packed[_position] AS value",
            *count_cols,
        )


@dataclass(eq=False)
class GroupStatisticsSweep(Learner):
    """Groups by each key separately and computes statistics of all other listed columns, in a single pass."""

    keys: Sequence[str]
    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    numeric_stats: Sequence[str] = NUMERIC_STATS
    categorical_stats: Sequence[str] = CATEGORICAL_STATS

    def _fit(self, dataset: DataFrame) -> SweepFeaturesModel:
        spec = StatisticsSpec(
            self.numeric, self.categorical, self.numeric_stats, self.categorical_stats
        )
        key_exprs = cast_keys_to_common_type(dataset, self.keys)
        unpivoted_df = drop_null_keys(unpivot_keys(dataset, key_exprs), [KEY_VALUE])
        stats_df = summarize(
            unpivoted_df, [KEY_NO, KEY_VALUE], spec.columns, spec.learned
        )
        features = {key: spec.features(key, without=key) for key in self.keys}
        return SweepFeaturesModel(
            Lookup(stats_df, [KEY_NO, KEY_VALUE]), key_exprs, features
        )
