"""Queries that read and write CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans.ingestion import ingest_manifest
from tabwright.sources.csv import write_csv
from tabwright.sources.tables import read_table
from tabwright.sources.workspace import make_unique_path


def ingest_manifest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest passenger CSV lines into a typed table, quarantining bad records. Return each with its ``status``."""
    lines_df = read_table(spark, data_dir, "manifest_lines")
    output_dir = output or make_unique_path(spark, "manifest")
    return ingest_manifest(lines_df, output_dir, latest_only=False).drop(
        "exported_at", "raw_line"
    )


def save_stage_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the labelled passengers as CSV files and return the rows read back from them."""
    return write_csv(
        read_table(spark, data_dir, "passengers_train"),
        output or make_unique_path(spark, "csv-stage"),
    )
