"""Intermediate tables for a single operator run, stored in the cluster's shared directory."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.sources.workspace import make_unique_path

_SPARK_CONF = {
    # Each step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class ScratchStorage:
    """Context manager that materializes steps as Parquet, so losing an executor only reruns its active tasks.

    Operators also use materialization to handle skewed keys. Per-key totals are computed with map-side partial
    aggregation and stored. Joining them back is then a join of two plain shuffles, so the AQE skew join
    optimization enabled in this context can split a hot key's rows across as many tasks as their size requires.

    Tables are written to a new directory that is deleted on exit, so results must be checkpointed before then.
    Additional Spark settings in ``conf`` also apply until exit.
    """

    def __init__(self, spark: SparkSession, conf: Mapping[str, str] | None = None):
        self.spark = spark
        self._settings = {**_SPARK_CONF, **(conf or {})}
        self._folder = make_unique_path(spark, "scratch")
        self._numbers = count()

    def __enter__(self) -> ScratchStorage:
        self._earlier = {name: self.spark.conf.get(name) for name in self._settings}
        for name, value in self._settings.items():
            self.spark.conf.set(name, value)
        return self

    def __exit__(self, *_) -> None:
        for name, value in self._earlier.items():
            self.spark.conf.set(name, value)
        scratch_path = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        scratch_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
            scratch_path, True
        )

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_numbered(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` with a unique ``node`` id per row. The ids are arbitrary, but stable once written."""
        return self.store(df.withColumn("node", F.monotonically_increasing_id()))
