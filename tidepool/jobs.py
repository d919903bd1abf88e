"""Names of the jobs a scheduler or a person can run, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import adhoc, catalog_jobs, changes, daily, ingest, landing, loads, orchestration, partitions, publish, quality
from tidepool.plans import erasure, evolving, origin, quarantine, raw_text, rebuilt, reopen, samples, summaries
from tidepool.streaming import changes as stream_changes
from tidepool.streaming import ingest as stream_ingest

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # catalog
    "create_schema": catalog_jobs.create_schema_job,
    "create_tables": catalog_jobs.create_tables,
    "insert_values": catalog_jobs.insert_sample_rows,
    "expect_value": changes.expect_labels_of_feed,
    "drop_table": catalog_jobs.drop_table,
    "describe_table": catalog_jobs.describe_table,
    "replay_schema_log": catalog_jobs.replay_schema_log,
    "schema_drift_check": catalog_jobs.schema_drift_check,
    # loads and rewrites
    "round_trip_load": loads.round_trip_load,
    "partition_load_counts": loads.partition_load_counts,
    "schema_evolution_load": loads.schema_evolution_load,
    "orchestrated_load_verify": loads.orchestrated_load_verify,
    "register_existing_table": loads.register_existing_table,
    "overwrite_partitions": loads.overwrite_partitions,
    "delete_rows": loads.delete_rows,
    "update_rows": loads.update_rows,
    "alter_columns": loads.alter_columns,
    "append_by_name": loads.append_by_name,
    "select_all_declared_order": loads.select_all_declared_order,
    "filter_partition": loads.filter_partition,
    "scan_shared": loads.scan_shared,
    "sample_catalog_count": samples.sample_catalog_count,
    "customer_round_trip": samples.customer_round_trip,
    "events_partition_counts": samples.events_partition_counts,
    "events_pruned_day": samples.events_pruned_day,
    "orders_schema_evolution": samples.orders_schema_evolution,
    # ingest
    "ingest_landing_files": ingest.ingest_landing_files,
    "quarantine_bad_rows": quarantine.quarantine_bad_rows,
    "reload_quarantined": quarantine.reload_quarantined,
    "erase_deleted_records": erasure.erase_deleted_records,
    "compare_rebuilt_tables": rebuilt.compare_rebuilt_tables,
    "load_through_schema_changes": evolving.load_through_schema_changes,
    "register_defined_tables": reopen.register_defined_tables,
    "incremental_load_restartable": ingest.incremental_load_restartable,
    "daily_partition_refresh": ingest.daily_partition_refresh,
    "append_partitioned": ingest.append_partitioned,
    "ingest_raw": raw_text.ingest_raw,
    "partition_file_sizes": partitions.partition_file_sizes,
    "compact_partitions": partitions.compact_partitions,
    "publish_checked_loads": publish.publish_checked_loads,
    "build_curated_records": changes.build_curated_records,
    "build_sales_mart": samples.build_sales_mart,
    "stream_landing_ingest": stream_ingest.stream_landing_ingest,
    # quality
    "expect_row_count": quality.expect_row_count,
    "expect_file_counts": quality.expect_file_counts,
    "expect_null_before_add": quality.expect_null_before_add,
    "expect_path_dt": quality.expect_path_dt,
    "referential_check": quality.referential_check,
    "row_validation_summary": quality.row_validation_summary,
    # landing profiles and statistics
    "column_profile": landing.column_profile,
    "duplicate_id_report": landing.duplicate_id_report,
    "dedupe_exact_rows": landing.dedupe_exact_rows,
    "normalize_dt": landing.normalize_dt,
    "label_normalization": landing.label_normalization,
    "redelivered_files": landing.redelivered_files,
    "partition_skew_report": landing.partition_skew_report,
    "filter_eq_in_null": landing.filter_eq_in_null,
    "count_rows": landing.count_rows,
    "count_by_partition": landing.count_by_partition,
    "first_landed_file": landing.first_landed_file,
    "landing_volume_by_day": landing.landing_volume_by_day,
    "file_format_mix": landing.file_format_mix,
    "late_arrivals": daily.late_arrivals,
    "label_bursts": daily.label_bursts,
    "table_freshness": daily.table_freshness,
    "approx_distinct_ids_per_day": daily.approx_distinct_ids_per_day,
    "distinct_ids_any_period": summaries.distinct_ids_by_period,
    "approx_distinct_labels": daily.approx_distinct_labels,
    "approx_delay_quantiles": daily.approx_delay_quantiles,
    "daily_table_stats": daily.daily_table_stats,
    "rows_rollup": daily.rows_rollup,
    "cumulative_rows_by_day": daily.cumulative_rows_by_day,
    "top_labels_per_table": daily.top_labels_per_table,
    "id_set_comparison": daily.id_set_comparison,
    # orchestrator log
    "latest_task_state": orchestration.latest_task_state,
    "run_outcomes": orchestration.run_outcomes,
    "task_duration_stats": orchestration.task_duration_stats,
    "retry_summary": orchestration.retry_summary,
    "rows_per_run": orchestration.rows_per_run,
    "files_never_loaded": orchestration.files_never_loaded,
    "files_landed_during_run": orchestration.files_landed_during_run,
    # change feed
    "latest_record_per_id": changes.latest_record_per_id,
    "apply_change_feed": changes.apply_change_feed,
    "merge_rows": changes.merge_rows,
    "state_as_of": changes.state_as_of,
    "trace_record_origin": origin.trace_record_origin,
    "scd2_history": changes.scd2_history,
    "stream_apply_changes": stream_changes.stream_apply_changes,
    # SQL
    "adhoc_sql": adhoc.adhoc_sql,
}

# Jobs whose result is a check report; the runner fails when a row did not pass.
CHECK_JOBS = ("expect_row_count", "expect_file_counts", "expect_null_before_add", "expect_path_dt",
              "referential_check", "orchestrated_load_verify")
