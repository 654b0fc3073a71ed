"""Command-line interface. Run ``python -m tabwright --help`` for usage."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tabwright.boosting.params import DEFAULT_GRID, BoostingParams
from tabwright.boosting.prediction import predict_with_each
from tabwright.operators.profiling import profile_table
from tabwright.plans import training, tuning
from tabwright.plans.datasets import PASSENGERS, RawTableSpec
from tabwright.plans.ingestion import ingest_manifest
from tabwright.plans.model_tables import build_model_tables
from tabwright.plans.saved_model import fit_and_save, score_raw_rows
from tabwright.session import build_session
from tabwright.sources.csv import read_csv, write_csv
from tabwright.sources.forests import StoredForests
from tabwright.sources.tables import HEADER_ALIASES, SCHEMAS, write_table
from tabwright.sources.workspace import create_local_dataframe


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert CSV files with a header to Parquet."""
    schema = SCHEMAS.get(args.schema, args.schema)
    df = read_csv(
        spark, args.input, schema, splittable=args.splittable, aliases=HEADER_ALIASES
    )
    return write_table(df, args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Parse a table of raw passenger CSV lines into a training table and a quarantine."""
    return (
        ingest_manifest(spark.read.parquet(args.lines), args.output)
        .groupBy("status")
        .count()
    )


def _export_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert a Parquet table, such as a stage, to CSV files with a header."""
    return write_csv(spark.read.parquet(args.input), args.output)


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Describe every column of a raw labelled table."""
    table_spec = _get_raw_table(args)
    return write_table(
        profile_table(
            spark.read.parquet(args.train),
            table_spec.roles,
            table_spec.binned,
            table_spec.codes,
        ),
        args.output,
    )


def _features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build model-ready tables from raw ones, going on from any stages already written."""
    model_tables = build_model_tables(
        spark,
        args.train,
        args.test,
        args.output,
        args.target_encoding,
        _get_raw_table(args),
    )
    return _count_features(spark, model_tables.blocks)


def _count_features(
    spark: SparkSession, features_by_stage: Mapping[str, Sequence[str]]
) -> DataFrame:
    return create_local_dataframe(
        spark,
        [(stage, len(names)) for stage, names in features_by_stage.items()],
        "stage string, n_features int",
    )


def _fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Learn features and a forest from a raw labelled table, and save both as one model."""
    model = fit_and_save(
        spark.read.parquet(args.train),
        args.model,
        _get_boosting_params(args),
        _get_raw_table(args),
    )
    return _count_features(spark, model.features.names)


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a raw table with a saved model."""
    scores_df = score_raw_rows(args.model, spark.read.parquet(args.input), args.output)
    return scores_df.select(scores_df[0], "probability", "prediction")


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split a model-ready table, fit a forest and grade it."""
    return training.train_and_evaluate(
        _read_labelled(spark, args), args.output, _get_boosting_params(args)
    ).metrics


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a model-ready table with stored forests."""
    dataset = _read_labelled(spark, args)
    forests = StoredForests.read(
        spark, args.forest, dataset.features, _get_boosting_params(args).learning_rate
    )
    return write_table(
        forests.per_forest(predict_with_each, dataset.rows, dataset.row_id), args.output
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the trials of a parameter grid that a log does not have yet."""
    return tuning.grid_search(
        _read_labelled(spark, args), args.config.get("grid", DEFAULT_GRID), args.log
    )


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Relate the parameters in a trial log to accuracy and F1, and list its best and worst trials."""
    return tuning.analyze_trials(
        tuning.add_trial_ids(spark.read.parquet(args.log)), args.output
    )


def _submit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go from raw tables to a CSV file of predictions for the unlabelled rows."""
    return training.predict_submission(
        spark,
        args.train,
        args.test,
        args.output,
        _get_boosting_params(args),
        _get_raw_table(args),
    )


def _get_boosting_params(args: argparse.Namespace) -> BoostingParams:
    return BoostingParams.from_mapping(args.config.get("params", {}))


def _get_raw_table(args: argparse.Namespace) -> RawTableSpec:
    return (
        RawTableSpec.from_mapping(args.config["table"])
        if "table" in args.config
        else PASSENGERS
    )


def _read_labelled(
    spark: SparkSession, args: argparse.Namespace
) -> training.LabelledDataset:
    roles = _get_raw_table(args).roles
    return training.LabelledDataset.of(
        spark.read.parquet(args.input),
        args.id or roles.row_id,
        args.label or roles.label,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Features and boosted trees for large tables."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--config",
        type=lambda path: json.loads(Path(path).read_text()),
        default={},
        help="JSON file with any of the sections table, params and grid",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    import_parser = add_command("import-csv", _import_csv, "input", "output")
    import_parser.add_argument(
        "--schema",
        help="DDL, or a declared table such as passengers_train; inferred if omitted",
    )
    import_parser.add_argument(
        "--splittable",
        action="store_true",
        help="no field holds a line break, so many tasks may share one file",
    )
    add_command("ingest", _ingest, "lines", "output")
    add_command("export-csv", _export_csv, "input", "output")
    add_command("profile", _profile, "train", "output")
    add_command("features", _features, "train", "test", "output").add_argument(
        "--target-encoding", action=argparse.BooleanOptionalAction, default=True
    )
    for subparser in (
        add_command("train", _train, "input", "output"),
        add_command("score", _score, "input", "forest", "output"),
        add_command("search", _search, "input", "log"),
    ):
        subparser.add_argument(
            "--id", help="the unique row id, if not that of the configured table"
        )
        subparser.add_argument(
            "--label", help="the 0/1 label, if not that of the configured table"
        )
    add_command("fit", _fit, "train", "model")
    add_command("predict", _predict, "model", "input", "output")
    add_command("analyze", _analyze, "log", "output")
    add_command("submit", _submit, "train", "test", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    args.run(build_session(args.master), args).show(truncate=40)
