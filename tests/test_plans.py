"""Physical plans: filters and projections reach the Parquet scans, partition filters prune, and
skew-prone steps are aggregates rather than windows over raw keys."""

from __future__ import annotations

from tidepool.plans import changes, daily, landing, loads, origin, quality, samples
from tidepool.plans.common import rows_for_table
from tidepool.sources import Landing


def test_target_filter_and_columns_reach_the_scans(spark, small):
    df = rows_for_table(Landing(spark, small), "bronze.demo").select("id", "label")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "EqualTo(table_name,bronze.demo)" in plan
    assert "ReadSchema: struct<id:bigint,label:string,file_id:bigint>" in plan


def test_counts_read_only_needed_columns(spark, small):
    plan = landing.count_by_partition(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<dt:string,file_id:bigint>" in plan


def test_day_read_lists_one_partition(spark, small):
    df = samples.events_pruned_day(spark, small)
    assert "PartitionFilters" in df._jdf.queryExecution().sparkPlan().toString()
    assert all("/dt=2024-01-02/" in f for f in df.inputFiles())
    part = loads.filter_partition(spark, small)
    assert all("/dt=2026-01-02/" in f for f in part.inputFiles())


def test_newest_record_is_an_aggregate_not_a_window(spark, small):
    plan = changes.latest_record_per_id(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in plan
    assert "Aggregate" in plan


def test_catalog_definitions_are_broadcast(spark, small):
    plan = quality.quarantined_rows(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "table_defs.parquet" in plan


def test_rows_are_counted_before_they_meet_the_file_table(spark, small):
    for job in (daily.late_arrivals, daily.rows_rollup, landing.count_by_partition, landing.partition_skew_report):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        below_join = plan[plan.index("Join "):]
        assert "Aggregate [file_id" in below_join, job.__name__


def test_origins_are_found_without_the_texts_of_rows(spark, small):
    plan = origin.trace_record_origin(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<id:bigint,event_ts:timestamp_ntz,file_id:bigint>" in plan


def test_repeated_ids_are_counted_from_two_items_a_row(spark, small):
    plan = landing.duplicate_id_report(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan and "Expand" not in plan
