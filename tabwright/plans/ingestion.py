"""Ingest raw passenger CSV lines into a typed table and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tabwright.operators.reshape import aggregate
from tabwright.session import run_concurrently
from tabwright.sources.csv import OK, parse_lines
from tabwright.sources.tables import SCHEMAS, write_table
from tabwright.sources.workspace import checkpoint

LINE_KEY = ("file_id", "line_no")

_REQUIRED_FIELD_PATTERNS = {"passenger_id": ".+", "survived": "[01]"}


def parse_manifest(lines_df: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding ``status`` and the passenger columns. Headers and empty lines are dropped."""
    records_df = lines_df.filter("line_no != 1 AND raw_line != ''")
    return parse_lines(
        records_df,
        "raw_line",
        StructType.fromDDL(SCHEMAS["passengers_train"]),
        _REQUIRED_FIELD_PATTERNS,
    )


def ingest_manifest(
    lines_df: DataFrame, folder: str, latest_only: bool = True
) -> DataFrame:
    """Deduplicate, parse and write the raw lines, overwriting existing output. Return all parsed lines.

    Valid records are written to ``folder/passengers`` with only the passenger columns. With ``latest_only``, only
    the most recently exported record per passenger is kept, so the table is ready for training; otherwise all
    versions are kept. Invalid lines are written to ``folder/quarantine`` with their raw text and status.
    """
    version_cols = ["exported_at", *LINE_KEY]
    is_valid = f"status = '{OK}'"
    parsed_df = checkpoint(
        parse_manifest(lines_df.select(*version_cols, "raw_line").distinct())
    )
    valid_df, columns = (
        parsed_df.filter(is_valid),
        StructType.fromDDL(SCHEMAS["passengers_train"]).names,
    )
    if latest_only:
        latest_expr = (
            f"max_by(struct({', '.join(columns)}), struct({', '.join(version_cols)}))"
        )
        valid_df = aggregate(
            valid_df, ["passenger_id"], {"latest": latest_expr}
        ).select("latest.*")
    run_concurrently(
        lines_df.sparkSession,
        lambda: write_table(valid_df.select(*columns), f"{folder}/passengers"),
        lambda: write_table(
            parsed_df.filter(f"NOT {is_valid}").drop(*columns), f"{folder}/quarantine"
        ),
    )
    return parsed_df
