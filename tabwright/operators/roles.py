"""Column role definitions and validation."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabwright.operators.reshape import select


@dataclass(frozen=True)
class ColumnRoles:
    """The role of each column. The row id is not a feature, so it is marked as discarded, but it is not dropped."""

    row_id: str
    label: str
    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    discarded: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        name_counts = Counter(
            [self.row_id, self.label, *self.categorical, *self.numeric, *self.discarded]
        )
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(f"columns with more than one role: {duplicates}")

    @property
    def by_column(self) -> dict[str, str]:
        return {
            **dict.fromkeys([self.row_id, *self.discarded], "discarded"),
            **dict.fromkeys(self.categorical, "categorical"),
            **dict.fromkeys(self.numeric, "numeric"),
            self.label: "label",
        }

    def features(self, df: DataFrame) -> list[str]:
        """Return the categorical and numeric columns of ``df``, in schema order."""
        return [
            name
            for name in df.columns
            if name in self.categorical or name in self.numeric
        ]

    def check(self, df: DataFrame, labelled: bool = True) -> None:
        """Raise unless the declared columns exactly match those of ``df``. Unlabelled data may omit the label."""
        actual_cols = set(df.columns)
        declared_cols = set(self.by_column)
        if undeclared_cols := actual_cols - declared_cols:
            raise ValueError(f"columns without a role: {sorted(undeclared_cols)}")
        if (
            missing_cols := declared_cols
            - actual_cols
            - (set() if labelled else {self.label})
        ):
            raise ValueError(
                f"declared columns that the table lacks: {sorted(missing_cols)}"
            )

    def apply(self, df: DataFrame, labelled: bool = True) -> DataFrame:
        """Validate the roles, then select the row id, the label (if ``labelled``) and the features."""
        self.check(df, labelled)
        return select(
            df, self.row_id, *([self.label] if labelled else []), *self.features(df)
        )
