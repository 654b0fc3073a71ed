"""Run all four feature stages in one job to turn raw tables into model-ready tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabwright.boosting.blocks import DerivedFeatures
from tabwright.functions.sql import quote
from tabwright.operators.reshape import assemble, select
from tabwright.plans.cleaning import clean
from tabwright.plans.datasets import PASSENGERS, RawTableSpec, TrainTest
from tabwright.plans.feature_stages import (
    FeatureBlock,
    DiscreteCounts,
    cross_stage,
    add_train_test_features,
    derived_features,
    group_stage,
    target_stage,
)
from tabwright.session import run_concurrently, get_parallelism, setting
from tabwright.sources import files
from tabwright.sources.tables import read_bucketed, write_bucketed, write_table

CLEANED = "stage0_cleaned"
CROSSES = "stage1_crosses"
GROUPS = "stage2_groups"
TARGETS = "stage3_targets"

# Limit the bucket size, because each task sorts a whole bucket with hundreds of columns.
_ROWS_PER_BUCKET = 200_000

logger = logging.getLogger(__name__)


class ModelTables(NamedTuple):
    """The final tables (label first in the train table) and the feature names added by each stage.

    For views, ``parts`` also exposes the train table as its cleaned rows and their derived feature definitions.
    """

    tables: TrainTest
    blocks: Mapping[str, Sequence[str]]
    parts: tuple[DataFrame, DerivedFeatures] | None = None

    def features(self, without: str | None = None) -> list[str]:
        return [
            name
            for stage, names in self.blocks.items()
            if stage != without
            for name in names
        ]


class _StageStore:
    """Stores stage outputs under a folder. A stage is complete once marked with the current input's fingerprint.

    All stages are bucketed identically by row id, so they can be joined without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        train_path: str,
        test_path: str | None,
        folder: str,
        table: RawTableSpec,
    ):
        self.spark = spark
        self.folder = folder
        self.table = table
        train_df = spark.read.parquet(train_path)
        self.raw = TrainTest(
            train_df, spark.read.parquet(test_path) if test_path else train_df.limit(0)
        )
        table.roles.check(self.raw.train)
        table.roles.check(self.raw.test, labelled=False)
        self.source = f"{files.fingerprint(spark, *filter(None, [train_path, test_path]))} {table}"

    def is_done(self, stage: str) -> bool:
        is_current = (
            files.read_text(self.spark, f"{self.folder}/{stage}/source.txt")
            == self.source
        )
        paths = (f"{self.folder}/{stage}/{split}" for split in TrainTest._fields)
        return is_current and all(files.is_complete(self.spark, path) for path in paths)

    def read(self, stage: str) -> TrainTest:
        logger.info("%s is already written", stage)
        return TrainTest(
            *(
                read_bucketed(self.spark, f"{self.folder}/{stage}/{split}")
                for split in TrainTest._fields
            )
        )

    def write(self, stage: str, tables: TrainTest, report_df: DataFrame) -> TrainTest:
        n_buckets = files.read_completion_marker(
            self.spark, f"{self.folder}/{CLEANED}/train"
        )["n_buckets"]
        writer = partial(
            write_bucketed, key=self.table.roles.row_id, n_buckets=n_buckets
        )
        with self._writing(stage) as folder:
            write_tasks = lambda: tables.write(
                folder, writer=writer
            ), lambda: write_table(report_df, f"{folder}/report")
            return run_concurrently(self.spark, *write_tasks)[0]

    def cleaned(self) -> TrainTest:
        if self.is_done(CLEANED):
            return self.read(CLEANED)
        row_id = self.table.roles.row_id
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        n_rows = max(df.count() for df in self.raw)
        n_buckets = min(
            max_buckets,
            max(get_parallelism(self.spark), -(-n_rows // _ROWS_PER_BUCKET)),
        )

        def write_split(df: DataFrame, split: str) -> DataFrame:
            return write_bucketed(
                df.repartition(n_buckets, quote(row_id)),
                f"{folder}/{split}",
                row_id,
                n_buckets,
            )

        with self._writing(CLEANED) as folder:
            return clean(self.raw, write_split, self.table)

    @contextmanager
    def _writing(self, stage: str) -> Iterator[str]:
        folder = f"{self.folder}/{stage}"
        files.write_text(self.spark, f"{folder}/source.txt", "")
        yield folder
        files.write_text(self.spark, f"{folder}/source.txt", self.source)


def build_stage_fitters(
    cleaned: TrainTest, names: Sequence[str], table: RawTableSpec
) -> dict[str, Callable[[], FeatureBlock]]:
    """Return a callable that fits the feature block of each named stage. The callables are independent."""
    discrete_counts = DiscreteCounts.of(cleaned, table) if names else None
    stage_funcs = {CROSSES: cross_stage, GROUPS: group_stage, TARGETS: target_stage}
    return {
        stage: partial(stage_funcs[stage], cleaned, discrete_counts, table)
        for stage in names
    }


def list_features_by_stage(
    base_cols: Sequence[str], row_id: str, columns: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    existing_cols = {row_id, *base_cols}
    return {CLEANED: list(base_cols)} | {
        stage: [c for c in cols if c not in existing_cols]
        for stage, cols in columns.items()
    }


def build_model_tables(
    spark: SparkSession,
    train_path: str,
    test_path: str | None,
    folder: str,
    target_encoding: bool = True,
    table: RawTableSpec = PASSENGERS,
) -> ModelTables:
    """Write each stage under ``folder``, then join them into ``folder/final/train`` and ``folder/final/test``.

    An interrupted run resumes from the completed stages, provided the input is unchanged.
    Without ``test_path`` the test tables are empty.
    """
    row_id = table.roles.row_id
    label = table.roles.label
    store = _StageStore(spark, train_path, test_path, folder, table)
    cleaned = store.cleaned()
    names = [CROSSES, GROUPS, *([TARGETS] if target_encoding else [])]
    fitters = build_stage_fitters(
        cleaned, [stage for stage in names if not store.is_done(stage)], table
    )

    def read_or_build(stage: str) -> TrainTest:
        if stage not in fitters:
            return store.read(stage)
        block = fitters[stage]()
        return store.write(
            stage, add_train_test_features(cleaned, [block], [row_id]), block.report
        )

    # Force bucketed scans. Otherwise Spark packs many narrow buckets into one split for a single task to widen and sort.
    with setting(
        spark, "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
    ):
        outputs = run_concurrently(
            spark, *(partial(read_or_build, stage) for stage in names)
        )
    base_cols = table.roles.features(cleaned.train)
    final_tables = TrainTest(
        assemble(
            select(cleaned.train, label, row_id, *base_cols),
            [output.train for output in outputs],
            row_id,
        ),
        assemble(cleaned.test, [output.test for output in outputs], row_id),
    )
    features_by_stage = list_features_by_stage(
        base_cols,
        row_id,
        {stage: output.train.columns for stage, output in zip(names, outputs)},
    )
    return ModelTables(final_tables.write(f"{folder}/final", label), features_by_stage)


def build_model_views(
    spark: SparkSession,
    train_path: str,
    test_path: str | None,
    folder: str,
    table: RawTableSpec = PASSENGERS,
) -> ModelTables:
    """Return the same rows as ``build_model_tables`` as lazy views, materializing only the cleaned stage.

    For jobs that read the wide tables once, computing features on the fly avoids writing and joining the stages.
    """
    roles = table.roles
    names = [CROSSES, GROUPS, TARGETS]
    cleaned = _StageStore(spark, train_path, test_path, folder, table).cleaned()
    blocks = run_concurrently(
        spark, *build_stage_fitters(cleaned, names, table).values()
    )
    base_cols = roles.features(cleaned.train)
    features_by_stage = list_features_by_stage(
        base_cols,
        roles.row_id,
        {stage: block.names for stage, block in zip(names, blocks)},
    )
    parts = cleaned.train, derived_features(cleaned.train, blocks, table)
    return ModelTables(
        add_train_test_features(
            cleaned, blocks, [roles.label, roles.row_id, *base_cols]
        ),
        features_by_stage,
        parts,
    )
