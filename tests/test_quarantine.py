"""Quarantined rows loaded later: unknown files, tables that get registered, and reloads that stop midway."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, rows_of_spark, rows_of_sql
from tidepool.plans import ingest, quarantine
from tidepool.sources import Landing


@pytest.fixture
def landed(spark, small, tmp_path) -> str:
    """The sample with some files unknown, and some of a table that no definition names."""
    for name in ("landing_rows", "table_defs"):
        os.symlink(os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    files = spark.read.parquet(os.path.join(small, "landing_files.parquet")).where("table_name <> 'bronze.demo'")
    name = F.when(F.col("table_name") == "bronze.app_sessions", "bronze.nobody_knows").otherwise(F.col("table_name"))
    files.withColumn("table_name", name).write.parquet(str(tmp_path / "landing_files.parquet"))
    return str(tmp_path)


LOADED_ROWS_SQL = quarantine.RULE_VIOLATIONS_SQL_BODY + "SELECT table_name, file_id, id, dt, label FROM q WHERE len(reasons) = 0"
KEYS = ["table_name", "file_id", "id", "dt", "label"]


def loaded(spark, folder: str) -> Counter:
    return rows_of_spark(ingest.rows_of_tables(spark, ingest.bronze_specs(spark, Landing(spark, folder)), KEYS))


def test_reload_of_all_rows_whose_table_was_registered(spark, landed):
    found = quarantine.reload_quarantined(spark, landed)
    assert_same_rows(found, landed, quarantine.RELOADED_ROWS_SQL)
    reasons = {r for row in found.select("reasons").distinct().collect() for r in row.reasons}
    assert {"unknown_file", "unregistered_table"} <= reasons and found.where("reloaded").count() > 0
    assert loaded(spark, landed) == rows_of_sql(landed, LOADED_ROWS_SQL)
    assert quarantine.reload_rows(Landing(spark, landed)) == 0
    assert loaded(spark, landed) == rows_of_sql(landed, LOADED_ROWS_SQL)


def test_reload_goes_on_after_a_stop(spark, landed, monkeypatch):
    def stop_halfway(rows, specs, replace):
        ingest.load_tables(rows.where("id % 2 = 0"), specs, replace)
        raise RuntimeError("stopped with half of the rows loaded")

    def stop_before_the_ledger(rows, name):
        raise RuntimeError("stopped before the reload was recorded")

    with monkeypatch.context() as patch:
        patch.setattr(quarantine, "load_tables", stop_halfway)
        with pytest.raises(RuntimeError):
            quarantine.reload_quarantined(spark, landed)
    with monkeypatch.context() as patch:
        patch.setattr(quarantine, "append", stop_before_the_ledger)
        with pytest.raises(RuntimeError):
            quarantine.reload_rows(Landing(spark, landed))
    assert quarantine.reload_rows(Landing(spark, landed)) > 0
    assert loaded(spark, landed) == rows_of_sql(landed, LOADED_ROWS_SQL)


def test_loads_tell_unknown_files_and_tables_apart(spark, landed):
    assert_same_rows(ingest.ingest_landing_files(spark, landed), landed, ingest.INGESTED_ROWS_SQL)
    assert_same_rows(quarantine.quarantine_bad_rows(spark, landed), landed, quarantine_sql())


def quarantine_sql() -> str:
    return quarantine.RULE_VIOLATIONS_SQL_BODY + "SELECT file_id, id, dt, label, reasons FROM q WHERE len(reasons) > 0"
