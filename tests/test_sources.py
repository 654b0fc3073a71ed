from __future__ import annotations

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from tabwright.plans.datasets import PASSENGERS
from tabwright.plans.ingestion import ingest_manifest
from tabwright.queries.streams_sql import STREAM_MANIFEST_UPSERT
from tabwright.sources import files, workspace
from tabwright.sources.csv import read_csv, write_csv
from tabwright.sources.tables import HEADER_ALIASES, read_table, write_table
from tabwright.sources.trial_log import TrialLog
from tabwright.sources.workspace import create_local_dataframe
from tests.support import assert_same_rows, configured, run_sql, collect_tuples


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_infers_schema_and_unescapes_doubled_quotes(spark, tmp_path, line_end):
    # The name is fictional test data.
    (tmp_path / "in.csv").write_bytes(
        line_end.join(
            ["Id,Name,Age", '1,"Vane, Mr. ""Iv"" \\",22.5', "2,,", ""]
        ).encode()
    )
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [("Id", "int"), ("Name", "string"), ("Age", "double")]
    assert collect_tuples(df) == [(1, 'Vane, Mr. "Iv" \\', 22.5), (2, None, None)]


def test_csv_round_trip_preserves_special_characters_and_doubles(spark, tmp_path):
    texts = [
        "".join(characters)
        for size in range(5)
        for characters in product(',"\\\n\r\t\0 #a\ufeff', repeat=size)
    ]
    values = [
        (text, i, (-1.1) ** (i % 14000 - 7000), text) for i, text in enumerate(texts)
    ]
    written_df = write_csv(
        create_local_dataframe(spark, values, "a string, id int, x double, z string"),
        str(tmp_path),
    )
    assert collect_tuples(written_df, "id") == [
        (a or None, i, x, z or None) for a, i, x, z in values
    ]


def test_write_csv_overwrites_previous_output(spark, tmp_path):
    write_csv(spark.range(9), str(tmp_path))
    assert collect_tuples(write_csv(spark.range(3), str(tmp_path)), "id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_writers_do_not_overwrite_unrelated_files_or_directories(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for write, path in product(
        (write_csv, write_table), (tmp_path, tmp_path / "notes.txt")
    ):
        with pytest.raises(FileExistsError):
            write(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_ingestion_quarantines_bad_records_and_is_idempotent(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "manifest_lines")
    first_result = ingest_manifest(lines, str(tmp_path)).toArrow()
    assert_same_rows(ingest_manifest(lines, str(tmp_path)), first_result)
    valid_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("passengers", "quarantine")
    )
    latest_sql = f"SELECT * EXCLUDE (file_id, line_no) FROM ({STREAM_MANIFEST_UPSERT}) WHERE file_id IS NOT NULL"
    assert_same_rows(valid_df, run_sql(latest_sql, odd_dir))
    PASSENGERS.roles.check(valid_df)
    assert collect_tuples(quarantine_df.select("status").distinct(), "status") == [
        ("invalid",),
        ("malformed",),
    ]
    assert quarantine_df.join(
        lines, ["file_id", "line_no", "raw_line"], "left_anti"
    ).isEmpty()

    all_lines_df = ingest_manifest(lines, str(tmp_path), latest_only=False)
    written_df = spark.read.parquet(f"{tmp_path}/passengers")
    assert_same_rows(
        written_df, all_lines_df.filter("status = 'ok'").select(valid_df.columns)
    )


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "id,name\n" + "".join(f'{i},"a, ""b"""\n' for i in range(5000))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_csv(
            spark, str(tmp_path / "in.csv"), "id int, name string", splittable=True
        )
        assert df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert collect_tuples(df, "id") == [(i, 'a, "b"') for i in range(5000)]


def test_read_csv_matches_columns_by_name_and_rejects_header_mismatch(spark, tmp_path):
    (tmp_path / "in.csv").write_text("Parch,Name,Sib_Sp\n1,x,2\n")
    schema = "full_name string, sibsp int, parch int"
    assert collect_tuples(
        read_csv(spark, str(tmp_path), schema, aliases=HEADER_ALIASES)
    ) == [("x", 2, 1)]
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path), schema)
    (tmp_path / "other.csv").write_text("Sib_Sp,Name,Parch\n1,x,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), schema, aliases=HEADER_ALIASES).collect()


@pytest.mark.parametrize("stops_before_marking", [False, True])
def test_restarts_do_not_depend_on_spark_success_marker(
    spark, small_dir, tmp_path, monkeypatch, stops_before_marking
):
    if stops_before_marking:
        monkeypatch.setattr(files, "mark_complete", lambda *_: None)
    previous_trials = read_table(spark, small_dir, "stopped_search")
    log = TrialLog(spark, str(tmp_path / "log"))
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        for _ in range(2):
            assert write_table(spark.range(3), str(tmp_path / "table")).count() == 3
            assert (
                log.create_if_absent(previous_trials).read().count()
                == previous_trials.count()
            )
    assert not list(tmp_path.glob("*/_SUCCESS"))


def _make_fake_session(master: str, configured_dir: str | None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_DIR_KEY: configured_dir}
    )


def test_shared_folder_is_read_from_session_config():
    session = _make_fake_session("yarn", "hdfs:///shared/")
    assert workspace.make_unique_path(session, "job").startswith(
        "hdfs:///shared/tabwright/job-"
    )
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    session = _make_fake_session("local[2]", None)
    assert Path(workspace.get_shared_folder(session)).is_dir()
    assert (
        workspace.get_shared_folder(session) == session.sparkContext.getCheckpointDir()
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
            workspace.get_shared_folder(_make_fake_session(master, None))
