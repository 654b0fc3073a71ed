"""An append-only trial log for a single hyperparameter search."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.sources import files
from tabwright.sources.tables import SCHEMAS
from tabwright.sources.workspace import create_local_dataframe

# All metrics except validation_acc are computed on the test split. Imported rows may lack the last six columns.
SCHEMA = (
    SCHEMAS["stopped_search"]
    + ", rec double, tn bigint, fp bigint, fn bigint, tp bigint, validation_acc double"
)


class TrialLog:
    """A log stored as a Parquet directory. Each append atomically adds one file; existing files are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(SCHEMA)

    def create_if_absent(self, previous_trials: DataFrame | None = None) -> TrialLog:
        """Initialize the log, optionally seeded with ``previous_trials``. An interrupted initialization is resumed."""
        if not files.is_complete(self.spark, self.path):
            seed_df = create_local_dataframe(self.spark, [], self.schema)
            if previous_trials is not None:
                seed_df = seed_df.unionByName(
                    previous_trials, allowMissingColumns=True
                ).to(self.schema)
            missing_df = (
                seed_df.exceptAll(self.read())
                if files.exists(self.spark, self.path)
                else seed_df
            )
            missing_df.write.mode("append").parquet(self.path)
            files.mark_complete(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, trial: Mapping[str, Any]) -> None:
        trial_df = create_local_dataframe(
            self.spark, [[trial[name] for name in self.schema.names]], self.schema
        )
        trial_df.write.mode("append").parquet(self.path)
