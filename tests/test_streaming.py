"""Check that streaming output matches the batch SQL result despite out-of-order micro-batches, restarts and replays."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabwright.operators.evaluation import build_label_lookup
from tabwright.queries import files_sql, streams_sql
from tabwright.queries.inputs import load_stored_forest
from tabwright.sources import keyed_table
from tabwright.sources.keyed_table import BATCH_COLUMN, KeyedTable
from tabwright.sources.tables import SCHEMAS, read_stream, read_table
from tabwright.streaming import models, passengers
from tabwright.streaming.sinks import Destination, newest_rows
from tests.support import assert_same_rows, configured, run_sql, collect_tuples


@pytest.fixture
def jobs(spark, odd_dir):
    """Map each job name to its source table, start function and reference SQL for the expected output."""
    train = read_table(spark, odd_dir, "passengers_train")
    labels = build_label_lookup(train, "passenger_id", "survived")
    return {
        "manifest": (
            "manifest_lines",
            lambda df, sink: passengers.upsert_manifest(df, train, sink),
            streams_sql.STREAM_MANIFEST_UPSERT,
        ),
        "arrivals": (
            "passengers_test",
            lambda df, sink: passengers.prepare_passenger_stream(df, train, sink),
            streams_sql.STREAM_APPLY_FEATURES,
        ),
        "tickets": (
            "passengers_train",
            passengers.track_ticket_statistics,
            streams_sql.STREAM_GROUP_STATS,
        ),
        "scores": (
            "feature_rows",
            lambda df, sink: models.score_rows(
                df, "row_id", load_stored_forest(spark, odd_dir, latest=True), sink
            ),
            streams_sql.STREAM_SCORE_ROWS,
        ),
        "daily": (
            "submissions",
            lambda df, sink: models.compute_daily_metrics(df, labels, "survived", sink),
            streams_sql.STREAM_DAILY_METRICS,
        ),
        "log": ("trial_log", models.log_trials, streams_sql.APPEND_TRIAL_RESULTS),
        "leaderboard": (
            "trial_log",
            models.track_leaderboard,
            streams_sql.STREAM_TRIAL_LEADERBOARD,
        ),
    }


class StreamHarness:
    """Feed a table to a streaming job as three files, restarting the job each time pending files are processed."""

    def __init__(self, spark, odd_dir, tmp_path, job):
        self.spark, self.folder, (self.table, self.start, sql) = spark, tmp_path, job
        self.rows = pq.read_table(f"{odd_dir}/{self.table}.parquet")
        self.expected = run_sql(sql, odd_dir)
        (tmp_path / "in").mkdir()

    def deliver(self, *parts: int) -> None:
        for part in parts:
            pq.write_table(
                self.rows.take(list(range(part, len(self.rows), 3))),
                self.folder / "in" / f"{part}.parquet",
            )

    def work_off(self):
        stream = read_stream(
            self.spark, str(self.folder / "in"), SCHEMAS[self.table], files_per_batch=1
        )
        return (
            self.start(stream, Destination(str(self.folder / "out")))
            .finish()
            .drop("exported_at")
        )


@pytest.mark.parametrize(
    "name", ["manifest", "arrivals", "tickets", "scores", "daily", "log", "leaderboard"]
)
def test_output_is_unchanged_by_batching_and_restarts(
    spark, odd_dir, tmp_path, jobs, name
):
    harness = StreamHarness(spark, odd_dir, tmp_path, jobs[name])
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert harness.work_off().count() == (300 if name == "manifest" else 0)
        harness.deliver(2, 0)
        harness.work_off()
        harness.deliver(1)
        assert_same_rows(harness.work_off(), harness.expected)


def test_output_is_unchanged_when_batches_exceed_broadcast_threshold(
    spark, odd_dir, tmp_path, jobs, as_if_large
):
    harness = StreamHarness(spark, odd_dir, tmp_path, jobs["manifest"])
    harness.deliver(0, 1, 2)
    assert_same_rows(harness.work_off(), harness.expected)
    rejected_sql = f"SELECT file_id, line_no, status FROM ({files_sql.INGEST_MANIFEST_FILES}) WHERE status <> 'ok'"
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine/table"))
    assert_same_rows(
        quarantine_df.select("file_id", "line_no", "status"),
        run_sql(rejected_sql, odd_dir),
    )


@pytest.mark.parametrize("name", ["daily", "tickets"])
def test_failure_after_any_write_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, jobs, monkeypatch, name
):
    harness = StreamHarness(spark, odd_dir, tmp_path, jobs[name])
    original_write = keyed_table._write
    calls = []

    def write_with_injected_failures(*args):
        original_write(*args)
        calls.append(args)
        # Fail after the initial table write, and after the append, stage and publish steps of the second batch.
        if len(calls) in (1, 3, 5, 7):
            raise InterruptedError

    monkeypatch.setattr(keyed_table, "_write", write_with_injected_failures)
    harness.deliver(0, 1, 2)
    for _ in range(4):
        with pytest.raises(StreamingQueryException):
            harness.work_off()
    assert_same_rows(harness.work_off(), harness.expected)


def test_upsert_writes_only_batch_rows_until_compaction(spark, tmp_path):
    def count_rows_per_file():
        return {
            path: pq.read_metadata(path).num_rows
            for path in tmp_path.rglob("*.parquet")
        }

    initial_df = spark.range(1_000_000).selectExpr("id", "0 AS value")
    table = KeyedTable(
        str(tmp_path),
        initial_df,
        partial(newest_rows, keys=["id"], version=[BATCH_COLUMN]),
    )
    table.upsert(initial_df.limit(0), 0)
    initial_files = count_rows_per_file()
    for batch_id, start_id in ((1, 999_950), (2, 999_970), (2, 999_970)):
        table.upsert(
            spark.range(start_id, start_id + 50).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            batch_id,
        )
    assert (
        sum(n for path, n in count_rows_per_file().items() if path not in initial_files)
        == 100
    )

    expected = [(0, 999_950), (1, 20), (2, 50)]
    assert collect_tuples(table.read().groupBy("value").count(), "value") == expected
    table.compact()
    assert (
        collect_tuples(spark.read.parquet(table.path).groupBy("value").count(), "value")
        == expected
    )
