"""The train/test DataFrame pair used by every feature job, and the raw table specification."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.reshape import require_same_columns, spread, union_train_test
from tabwright.operators.roles import ColumnRoles
from tabwright.session import run_concurrently
from tabwright.sources.tables import write_table


class TrainTest(NamedTuple):
    """A labelled training set used for fitting, and an unlabelled test set that is only transformed."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> TrainTest:
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in cls._fields))

    def check(self, label: str | None = None) -> None:
        """Validate that both DataFrames have the same columns in the same order, excluding ``label``."""
        require_same_columns(
            [name for name in self.train.columns if name != label], self.test.columns
        )

    def write(
        self,
        folder: str,
        label: str | None = None,
        writer: Callable[[DataFrame, str], DataFrame] = write_table,
    ) -> TrainTest:
        """Validate and write both DataFrames, overwriting existing output, and return the written tables."""
        self.check(label)
        write_tasks = (
            partial(writer, df, f"{folder}/{name}")
            for name, df in self._asdict().items()
        )
        return TrainTest(*run_concurrently(self.train.sparkSession, *write_tasks))

    def map(self, func: Callable[[DataFrame], DataFrame]) -> TrainTest:
        return TrainTest(func(self.train), func(self.test))

    def spread(self, row_id: str) -> TrainTest:
        """Partition both DataFrames so that feature columns are computed in parallel on all cores."""
        return TrainTest(
            *run_concurrently(
                self.train.sparkSession, *(partial(spread, df, row_id) for df in self)
            )
        )

    def stacked(self) -> DataFrame:
        return union_train_test(self.train, self.test)


@dataclass(frozen=True)
class RawTableSpec:
    """Raw table metadata required by the feature jobs.

    Attributes:
        roles: the role of every column.
        codes: a mapping from known values to numeric codes for each string feature.
        binned: the numeric feature that is replaced by its bin index and imputed from neighbouring rows.
        similar_by: the categorical feature that determines the neighbours used for imputation.
        submission_header: optional header names for the row id and label columns in the submission file.
    """

    roles: ColumnRoles
    codes: Mapping[str, Mapping[str, int]]
    binned: str
    similar_by: str
    submission_header: Sequence[str] = ()

    def __post_init__(self) -> None:
        if (
            self.binned not in self.roles.numeric
            or self.similar_by not in self.roles.categorical
        ):
            raise ValueError(
                "binned must name a numeric column, and similar_by a categorical one"
            )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> RawTableSpec:
        """Build a spec from a config mapping in which ``roles`` is a nested mapping."""
        roles = {
            role: names if isinstance(names, str) else tuple(names)
            for role, names in config["roles"].items()
        }
        return cls(**{"codes": {}, **config, "roles": ColumnRoles(**roles)})


PASSENGERS = RawTableSpec(
    ColumnRoles(
        row_id="passenger_id",
        label="survived",
        categorical=("pclass", "sex", "sibsp", "parch", "embarked"),
        numeric=("age", "fare"),
        discarded=("full_name", "ticket", "cabin"),
    ),
    codes={"sex": {"female": 0, "male": 1}, "embarked": {"C": 0, "Q": 1, "S": 2}},
    binned="age",
    similar_by="pclass",
    submission_header=("PassengerId", "Survived"),
)
