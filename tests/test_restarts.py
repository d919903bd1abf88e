"""Restartable loads: the incremental file load stopped at various points, and both streams run in
several restarts over files arriving in pieces, out of order and delivered twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidepool.plans import changes, erasure, ingest, publish
from tidepool.session import settings
from tidepool.streaming import changes as stream_changes
from tidepool.streaming import ingest as stream_ingest


def test_published_rows_meet_the_result_of_their_check_once(spark, tmp_path, monkeypatch):
    day = dt.datetime(2026, 1, 1)
    tables = {
        "table_defs": ([("bronze.checked", "bronze", ["id", "dt", "label"], ["BIGINT", "STRING", "STRING"], [], None),
                        ("bronze.told", "bronze", ["id", "dt", "label", "note"], ["BIGINT", *["STRING"] * 3], [], None)],
                       "table_name string, namespace string, column_names array<string>, column_types array<string>, "
                       "partition_cols array<string>, location string"),
        "landing_files": ([(n, "bronze.checked", f"file-{n}", day, run, rows) for n, run, rows in ((1, 7, 2), (2, 7, 1), (3, 8, 5), (4, 9, 0), (5, 8, 1))],
                          "file_id long, table_name string, path string, landed_at timestamp_ntz, run_id long, declared_rows long"),
        # Rows 10 differ only in the note, which the table lacks; row 20 is landed twice.
        "landing_rows": ([(n, i, "2026-01-01", "a", note, day) for n, i, note in ((1, 10, "x"), (1, 10, None), (2, 20, None), (2, 20, None), (3, 30, None), (5, 50, None))],
                         "file_id long, id long, dt string, label string, note string, event_ts timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    plans, load = [], publish.load_tables

    def planned(records, specs):
        plans.append(records._jdf.queryExecution().executedPlan().toString())
        load(records, specs)

    monkeypatch.setattr(publish, "load_tables", planned)
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        published = publish.publish_checked_loads(spark, str(tmp_path))
    assert sorted((r.run_id, r.file_id, r.id, r.note) for r in published.collect()) == [(7, 1, 10, None), (7, 1, 10, None), (7, 2, 20, None)]
    assert sorted((r.run_id, r.id) for r in spark.table(publish.HELD_BACK).collect()) == [(8, 30), (8, 50)]
    assert sorted(map(tuple, spark.table(publish.RUN_CHECKS).collect())) == [(7, 2, 3, 3, True), (8, 2, 6, 2, False), (9, 1, 0, 0, True)]
    assert len(plans) == 1 and "Join" not in plans[0] and "Exchange" not in plans[0]


def test_committed_rows_are_told_without_moving_them(spark, tmp_path):
    day = dt.datetime(2026, 1, 1)
    tables = {
        "table_defs": ([("bronze.told", "bronze", ["id", "dt", "label", "note"], ["BIGINT", *["STRING"] * 3], [], None)],
                       "table_name string, namespace string, column_names array<string>, column_types array<string>, "
                       "partition_cols array<string>, location string"),
        "landing_files": ([(n, "bronze.told", f"file-{n}", day + dt.timedelta(n)) for n in (1, 2)],
                          "file_id long, table_name string, path string, landed_at timestamp_ntz"),
        "landing_rows": ([(n, 10 * n, "2026-01-01", "a", None, day) for n in (1, 2, 2)],
                         "file_id long, id long, dt string, label string, note string, event_ts timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    ingest.reset_incremental(spark)
    ingest.incremental_load(spark, str(tmp_path), days_per_batch=1, max_batches=1)
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        loaded = ingest.committed_rows(spark, str(tmp_path))
        assert [r.id for r in loaded.collect()] == [10]
        assert "SortMergeJoin" not in loaded._jdf.queryExecution().executedPlan().toString()
        ingest.incremental_load(spark, str(tmp_path))
        assert sorted(r.id for r in ingest.committed_rows(spark, str(tmp_path)).collect()) == [10, 20, 20]
    ingest.reset_incremental(spark)


def test_incremental_load_survives_stops_and_batch_size_changes(spark, small):
    ingest.reset_incremental(spark)
    calls = {"n": 0}

    def stop_before_second_commit(files, day):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped between writing a batch and committing it")
        ingest._commit(files, day)

    with pytest.raises(RuntimeError):
        ingest.incremental_load(spark, small, days_per_batch=10, commit=stop_before_second_commit)
    partial = ingest.committed_rows(spark, small).select("file_id").distinct().count()
    assert partial > 0
    assert ingest.incremental_load(spark, small, days_per_batch=3, max_batches=2) == 2
    ingest.incremental_load(spark, small, days_per_batch=45)
    assert ingest.incremental_load(spark, small) == 0
    assert_same_rows(ingest.committed_rows(spark, small), small, ingest.INGESTED_ROWS_SQL)
    # Every row, committed or not, is present exactly once once the load has finished.
    tables = ingest.bronze_specs(spark, ingest.Landing(spark, small))
    assert_same_rows(ingest.rows_of_tables(spark, tables, ingest.LOADED_COLUMNS), small, ingest.INGESTED_ROWS_SQL)


def _write_parts(df, folder: str, name: str, parts: list) -> None:
    target = os.path.join(folder, f"{name}.parquet")
    for cond in parts:
        df.where(cond).coalesce(1).write.mode("append").parquet(target)


def test_landing_stream_resumes_without_loss_or_repeats(spark, small, tmp_path):
    rows = spark.read.parquet(os.path.join(small, "landing_rows.parquet"))
    stream_folder = str(tmp_path / "in")
    checkpoint = str(tmp_path / "checkpoint")
    output = str(tmp_path / "records")
    h = F.abs(F.xxhash64("file_id", "id", "label")) % 4
    _write_parts(rows, stream_folder, "landing_rows", [h == 3, h == 1])
    stream_ingest.run_landing_stream(spark, small, checkpoint, output, rows_folder=stream_folder, files_per_batch=1)
    _write_parts(rows, stream_folder, "landing_rows", [h == 0, h == 2, h == 1])
    stream_ingest.run_landing_stream(spark, small, checkpoint, output, rows_folder=stream_folder, files_per_batch=2)
    stream_ingest.run_landing_stream(spark, small, checkpoint, output, rows_folder=stream_folder)
    assert_same_rows(
        stream_ingest.streamed_records(spark, output), small, stream_ingest.DISTINCT_REGISTERED_RECORDS_SQL
    )


def test_change_stream_ignores_stale_and_repeated_changes(spark, small, tmp_path):
    feed = spark.read.parquet(os.path.join(small, "row_changes.parquet"))
    stream_folder = str(tmp_path / "changes")
    checkpoint = str(tmp_path / "checkpoint")
    spark.sql("DROP TABLE IF EXISTS " + stream_changes.CHANGE_POSITIONS)
    median = feed.approxQuantile("change_id", [0.5], 0.0)[0]
    late, early = F.col("change_id") > median, F.col("change_id") <= median
    _write_parts(feed, stream_folder, "row_changes", [late])
    stream_changes.run_change_stream(spark, small, checkpoint, changes_folder=stream_folder, files_per_batch=1)
    _write_parts(feed, stream_folder, "row_changes", [early, late])
    stream_changes.run_change_stream(spark, small, checkpoint, changes_folder=stream_folder, files_per_batch=1)
    assert_same_rows(stream_changes.current_records(spark, small), small, changes.APPLIED_FEED_SQL)


def test_incremental_load_keeps_committed_files_of_a_reopened_day(spark, small, tmp_path):
    for name in ("landing_rows", "table_defs"):
        os.symlink(os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    files = spark.read.parquet(os.path.join(small, "landing_files.parquet"))
    target = str(tmp_path / "landing_files.parquet")
    ingest.reset_incremental(spark)
    files.where("file_id % 2 = 0").write.parquet(target)
    ingest.incremental_load(spark, str(tmp_path))
    files.where("file_id % 2 = 1").write.mode("append").parquet(target)
    spark.catalog.refreshByPath(target)
    ingest.incremental_load(spark, str(tmp_path))
    loaded = ingest.committed_rows(spark, str(tmp_path))
    late_twins = files.groupBy("path").agg(F.collect_set(F.col("file_id") % 2).alias("halves")).where(F.size("halves") > 1)
    unsure = files.join(late_twins, "path").select("file_id")  # which delivery came first depends on the order of runs
    expected = ingest.loadable_rows(ingest.Landing(spark, small)).join(unsure, "file_id", "left_anti")
    assert loaded.join(unsure, "file_id", "left_anti").count() == expected.count()


def test_erased_records_leave_no_copy(spark, small):
    before = {t.name for t in spark.catalog.listTables("bronze") if "stag" in t.name}
    first = erasure.erase_deleted_records(spark, small)
    tables = [r.table_name for r in first.collect() if r.table_name != "quarantine"]
    assert first.agg(F.sum("erased_rows")).first()[0] > 0
    again = erasure.erase_deleted(spark, tables)
    assert again.agg(F.sum("erased_rows")).first()[0] == 0
    assert sorted(again.select("table_name", "kept_rows").collect()) == sorted(first.select("table_name", "kept_rows").collect())
    copies = {t.name for t in spark.catalog.listTables("bronze") if "stag" in t.name or t.name == "ingest_batch"}
    assert copies <= before


def test_record_digest_tells_microseconds_apart(spark):
    times = "SELECT timestamp_ntz'2026-01-01 10:00:00.123456' AS event_ts UNION ALL SELECT timestamp_ntz'2026-01-01 10:00:00.123457'"
    digests = spark.sql(times).select(stream_ingest.record_digest("event_ts").alias("d"))
    assert digests.distinct().count() == 2
