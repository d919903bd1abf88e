"""Every job with a SQL statement of its result is compared with DuckDB running that statement over
the same Parquet tables, on the regular sample and on the sample with nulls and repeated keys."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tidepool.plans import adhoc, catalog_jobs, changes, daily, erasure, ingest, landing, loads, orchestration, origin, partitions, publish, quality, quarantine, rebuilt, reopen, samples
from tidepool.streaming import changes as stream_changes
from tidepool.streaming import ingest as stream_ingest

CASES = [
    (landing.count_rows, landing.ROWS_PER_GROWING_TABLE_SQL),
    (landing.count_by_partition, landing.ROWS_PER_TABLE_AND_RAW_DT_SQL),
    (landing.column_profile, landing.PROFILE_PER_TABLE_SQL),
    (landing.duplicate_id_report, landing.REPEATED_IDS_SQL),
    (landing.dedupe_exact_rows, landing.DISTINCT_LANDED_ROWS_SQL),
    (landing.filter_eq_in_null, landing.DEFAULT_LABEL_ROWS_WITHOUT_NOTE_SQL),
    (landing.first_landed_file, landing.EARLIEST_FILE_SQL),
    (landing.redelivered_files, landing.PATHS_DELIVERED_TWICE_SQL),
    (landing.normalize_dt, landing.PARSED_DT_FORMS_SQL),
    (landing.label_normalization, landing.CANONICAL_LABELS_SQL),
    (landing.partition_skew_report, landing.LARGEST_RAW_PARTITION_SQL),
    (landing.landing_volume_by_day, landing.DAILY_INTAKE_SQL),
    (landing.file_format_mix, landing.FORMATS_PER_TABLE_SQL),
    (quality.quarantined_rows, quality.QUARANTINED_ROWS_SQL),
    (quality.row_validation_summary, quality.RULE_VIOLATIONS_PER_TABLE_SQL),
    (quality.referential_check, quality.BROKEN_REFERENCES_SQL),
    (quality.expect_file_counts, quality.FILE_ROW_COUNTS_VS_MANIFEST_SQL),
    (quality.expect_null_before_add, quality.NOTES_BEFORE_ADD_SQL),
    (quality.expect_path_dt, quality.ROWS_OUTSIDE_PATH_DAY_SQL),
    (quality.expect_row_count, quality.TABLE_ROWS_VS_MANIFEST_SQL),
    (orchestration.latest_task_state, orchestration.FINAL_TRY_PER_TASK_SQL),
    (orchestration.run_outcomes, orchestration.RUN_OUTCOME_SQL),
    (orchestration.task_duration_stats, orchestration.TRY_DURATIONS_SQL),
    (orchestration.retry_summary, orchestration.RETRIED_RUNS_PER_DAY_SQL),
    (orchestration.rows_per_run, orchestration.FILES_AND_ROWS_PER_RUN_SQL),
    (orchestration.files_never_loaded, orchestration.FILES_WITHOUT_SUCCESSFUL_RUN_SQL),
    (orchestration.files_landed_during_run, orchestration.FILES_DURING_SUBMIT_TRIES_SQL),
    (daily.daily_table_stats, daily.DAILY_STATS_SQL),
    (daily.rows_rollup, daily.ROLLUP_BY_NAMESPACE_TABLE_MONTH_SQL),
    (daily.cumulative_rows_by_day, daily.RUNNING_DAILY_ROWS_SQL),
    (daily.top_labels_per_table, daily.TOP_CANONICAL_LABELS_SQL),
    (daily.id_set_comparison, daily.LANDED_VS_CHANGED_IDS_SQL),
    (daily.late_arrivals, daily.LATE_ROWS_SQL),
    (daily.label_bursts, daily.BUSIEST_HOURS_SQL),
    (origin.trace_record_origin, origin.ORIGIN_OF_RECORDS_SQL),
    (daily.table_freshness, daily.FRESHNESS_SQL),
    (changes.latest_record_per_id, changes.LATEST_RECORD_SQL),
    (changes.expect_labels_of_feed, changes.LABELS_OF_FEED_SQL),
    (catalog_jobs.insert_sample_rows, catalog_jobs.SAMPLE_ROWS_SQL),
    (changes.apply_change_feed, changes.APPLIED_FEED_SQL),
    (changes.merge_rows, changes.MERGED_UPSERTS_SQL),
    (changes.state_as_of, changes.STATE_AT_CUTOFF_SQL),
    (changes.scd2_history, changes.VERSION_INTERVALS_SQL),
    (catalog_jobs.describe_table, catalog_jobs.TABLE_DESCRIPTIONS_SQL),
    (catalog_jobs.drop_table, catalog_jobs.DROPPED_TABLES_SQL),
    (loads.round_trip_load, loads.DEMO_ROWS_SQL),
    (loads.partition_load_counts, loads.PARTITIONED_DEMO_COUNTS_SQL),
    (loads.select_all_declared_order, loads.PARTITIONED_DEMO_ROWS_SQL),
    (loads.filter_partition, loads.PARTITIONED_DEMO_DAY_SQL),
    (loads.register_existing_table, loads.PARTITIONED_DEMO_COUNTS_SQL),
    (loads.schema_evolution_load, loads.SCHEMA_EVOLUTION_ROWS_SQL),
    (loads.overwrite_partitions, loads.OVERWRITTEN_PARTITIONS_SQL),
    (loads.delete_rows, loads.DEMO_AFTER_DELETE_SQL),
    (loads.update_rows, loads.METER_READINGS_AFTER_UPDATE_SQL),
    (loads.alter_columns, loads.INVOICE_LINES_AFTER_ALTER_SQL),
    (loads.append_by_name, loads.METER_READINGS_BY_NAME_SQL),
    (loads.scan_shared, loads.SHARED_READER_COUNTS_SQL),
    (loads.orchestrated_load_verify, loads.DEMO_ROW_COUNT_CHECK_SQL),
    (samples.sample_catalog_count, samples.NATION_COUNT_SQL),
    (samples.customer_round_trip, samples.CUSTOMER_ROWS_SQL),
    (samples.events_partition_counts, samples.EVENTS_PER_DAY_SQL),
    (samples.events_pruned_day, samples.EVENTS_ON_DAY_SQL),
    (samples.orders_schema_evolution, samples.ORDERS_EVOLVED_SQL),
    (ingest.ingest_landing_files, ingest.INGESTED_ROWS_SQL),
    (ingest.incremental_load_restartable, ingest.INGESTED_ROWS_SQL),
    (quarantine.quarantine_bad_rows, quality.QUARANTINED_ROWS_SQL),
    (quarantine.reload_quarantined, quarantine.RELOADED_ROWS_SQL),
    (reopen.register_defined_tables, reopen.RECORDS_OF_DEFINED_TABLES_SQL),
    (erasure.erase_deleted_records, erasure.ERASED_ROWS_SQL),
    (rebuilt.compare_rebuilt_tables, rebuilt.LIVE_AGAINST_REBUILT_SQL),
    (ingest.daily_partition_refresh, ingest.REOPENED_PARTITIONS_SQL),
    (ingest.append_partitioned, ingest.PARTITION_COUNTS_OF_PARTITIONED_TABLES_SQL),
    (partitions.compact_partitions, partitions.ROWS_OF_PARTITIONED_TABLES_SQL),
    (publish.publish_checked_loads, publish.PUBLISHED_RECORDS_SQL),
    (changes.build_curated_records, changes.CURATED_RECORDS_SQL),
    (samples.build_sales_mart, samples.MONTHLY_SALES_SQL),
    (adhoc.adhoc_sql, adhoc.LANDED_ROWS_PER_REGISTERED_TABLE_SQL),
    (stream_ingest.stream_landing_ingest, stream_ingest.DISTINCT_REGISTERED_RECORDS_SQL),
    (stream_changes.stream_apply_changes, changes.APPLIED_FEED_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
