"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if shared_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tabwright-")
    if checkpoint_dir is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/tabwright/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list[Any]]:
    """Checkpoint ``rows`` and evaluate SQL ``aggregates`` over them in the same pass."""
    observation = Observation()
    metric_exprs = [
        F.expr(f"{aggregate} AS m{i}") for i, aggregate in enumerate(aggregates)
    ]
    checkpointed_df = checkpoint(rows.observe(observation, *metric_exprs))
    metrics = observation.get
    return checkpointed_df, [metrics[f"m{i}"] for i in range(len(aggregates))]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.cache()
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow embeds them in the plan, so no Python worker is started."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def constant_array(spark: SparkSession, elements: pa.Array) -> Column:
    """Return a constant array of any element type as a scalar subquery.

    It is evaluated once and, unlike a literal, does not bloat the query plan.
    """
    return spark.createDataFrame(
        pa.table({"all": pa.ListArray.from_arrays([0, len(elements)], elements)})
    ).scalar()
