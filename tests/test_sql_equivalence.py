"""Every query that plain SQL can state gives the same rows as its SQL.

Report queries run on the odd tables (NULLs, repeats, repeated keys); the
table-writing jobs run on the smallest scale, since each writes and rereads
partitioned tables several times.
"""

from __future__ import annotations

import pytest

from table_checks import assert_same, tables_dir
from fleetlake.plans import delivery as dl
from fleetlake.plans import ingestion as ing
from fleetlake.plans import refresh as rf
from fleetlake.plans import reports as rp

REPORT_CASES = [
    (rp.average_time_by_type, rp.AVERAGE_TIME_BY_TYPE_SQL),
    (rp.average_time_by_type_gaps_only, rp.AVERAGE_TIME_GAPS_ONLY_SQL),
    (rp.average_time_by_type_per_day, rp.AVERAGE_TIME_PER_DAY_SQL),
    (rp.measurement_gaps, rp.MEASUREMENT_GAPS_SQL),
    (rp.vehicle_day_cadence, rp.VEHICLE_DAY_CADENCE_SQL),
    (rp.avg_gap_per_vehicle, rp.AVG_GAP_PER_VEHICLE_SQL),
    (rp.gap_percentiles_by_type, rp.GAP_PERCENTILES_SQL),
    (rp.gap_histogram_by_type, rp.GAP_HISTOGRAM_SQL),
    (rp.long_gap_alerts, rp.LONG_GAP_ALERTS_SQL),
    (rp.gap_outliers_per_vehicle, rp.GAP_OUTLIERS_SQL),
    (rp.measurement_sessions, rp.MEASUREMENT_SESSIONS_SQL),
    (rp.distinct_vehicles, rp.DISTINCT_VEHICLES_SQL),
    (rp.distinct_readings, rp.DISTINCT_READINGS_SQL),
    (rp.enrich_readings, rp.ENRICH_READINGS_SQL),
    (rp.fact_rows, rp.FACT_ROWS_QUERY_SQL),
    (rp.new_vehicles, rp.NEW_VEHICLES_SQL),
    (rp.new_readings, rp.NEW_READINGS_SQL),
    (rp.unmatched_readings, rp.UNMATCHED_READINGS_SQL),
    (rp.sensor_time_columns, rp.SENSOR_TIME_COLUMNS_SQL),
    (rp.filter_type_range, rp.FILTER_TYPE_RANGE_SQL),
    (rp.fact_partition_counts, rp.FACT_PARTITION_COUNTS_SQL),
    (rp.vehicle_current_attributes, rp.VEHICLE_CURRENT_ATTRIBUTES_SQL),
    (rp.vehicle_history, rp.VEHICLE_HISTORY_SQL),
    (rp.vehicles_with_conflicting_types, rp.CONFLICTING_TYPES_SQL),
    (rp.vehicles_per_type, rp.VEHICLES_PER_TYPE_SQL),
    (rp.stale_vehicles, rp.STALE_VEHICLES_SQL),
    (rp.last_reading_per_vehicle, rp.LAST_READING_SQL),
    (rp.readings_before_vehicle, rp.READINGS_BEFORE_VEHICLE_SQL),
    (rp.unmatched_id_suggestions, rp.UNMATCHED_ID_SUGGESTIONS_SQL),
    (rp.type_spelling_groups, rp.TYPE_SPELLING_GROUPS_SQL),
    (rp.top_vehicles_by_readings, rp.TOP_VEHICLES_SQL),
    (rp.heavy_hitter_vehicles_approx, rp.HEAVY_HITTERS_SQL),
    (rp.sensor_value_stats_by_type, rp.VALUE_STATS_SQL),
    (rp.sensor_value_zscore_outliers, rp.ZSCORE_OUTLIERS_SQL),
    (rp.hourly_resample_per_vehicle, rp.HOURLY_RESAMPLE_SQL),
    (rp.forward_fill_hourly, rp.FORWARD_FILL_SQL),
    (rp.readings_per_hour_by_type, rp.READINGS_PER_HOUR_SQL),
    (rp.sliding_avg_value_by_type, rp.SLIDING_AVG_SQL),
    (rp.daily_active_vehicles_by_type, rp.DAILY_ACTIVE_SQL),
    (rp.load_quality_summary, rp.LOAD_QUALITY_SQL),
    (rp.late_readings, rp.LATE_READINGS_SQL),
    (rp.future_readings, rp.FUTURE_READINGS_SQL),
    (rp.extract_window, rp.EXTRACT_WINDOW_SQL),
    (ing.page_manifest, ing.MANIFEST_SQL),
    (ing.page_outcomes, ing.PAGE_OUTCOMES_SQL),
    (ing.dead_letter_pages, ing.DEAD_LETTER_SQL),
    (ing.load_completeness, ing.LOAD_COMPLETENESS_SQL),
    (ing.replay_failed_pages, ing.REPLAY_FAILED_SQL),
    (ing.page_row_reconciliation, ing.RECONCILIATION_SQL),
    (ing.fetch_attempt_stats, ing.FETCH_STATS_SQL),
    (ing.decode_page_tasks, ing.DECODE_TASKS_SQL),
    (ing.duplicate_task_messages, ing.DUPLICATE_TASKS_SQL),
    (ing.feed_volume_by_account, ing.FEED_VOLUME_SQL),
    (ing.land_raw_pages, ing.LAND_RAW_PAGES_SQL),
    (rp.cadence_changes, rp.CADENCE_CHANGES_SQL),
    (rf.unify_spellings, rf.UNIFY_SPELLINGS_SQL),
    (rf.remove_account_data, rf.REMOVE_ACCOUNT_SQL),
    (dl.gap_trend_by_account, dl.GAP_TREND_SQL),
    (dl.late_vehicle_recovery, dl.LATE_VEHICLE_SQL),
    (dl.report_restatement, dl.REPORT_RESTATEMENT_SQL),
    (dl.pages_without_task, dl.PAGES_WITHOUT_TASK_SQL),
    (dl.sensor_data_type_history, dl.TYPE_HISTORY_SQL),
    (dl.peak_active_vehicles, dl.PEAK_ACTIVE_SQL),
]

JOB_CASES = [
    (rf.daily_refresh, rf.DAILY_REFRESH_SQL),
    (rf.create_vehicles_table, rf.CREATE_VEHICLES_TABLE_SQL),
    (rf.append_vehicles, rf.APPEND_VEHICLES_SQL),
    (rf.append_vehicles_idempotent, rf.APPEND_VEHICLES_IDEMPOTENT_SQL),
    (rf.create_sensor_table, rf.CREATE_SENSOR_TABLE_SQL),
    (rf.append_sensor, rf.APPEND_SENSOR_SQL),
    (rf.append_sensor_idempotent, rf.APPEND_SENSOR_IDEMPOTENT_SQL),
    (rf.refresh_restart, rf.REFRESH_RESTART_SQL),
    (rf.sensor_table_calendar_layout, rf.SENSOR_TABLE_CALENDAR_LAYOUT_SQL),
    (rf.compact_sensor_partitions, rf.COMPACT_SENSOR_PARTITIONS_SQL),
    (rf.reprocess_days, rf.REPROCESS_DAYS_SQL),
    (rf.report_history_append, rf.REPORT_HISTORY_SQL),
    (rf.average_time_incremental, rf.AVERAGE_TIME_INCREMENTAL_SQL),
    (rf.average_time_incremental_idempotent, rf.AVERAGE_TIME_INCREMENTAL_IDEMPOTENT_SQL),
    (rf.repair_fact_table, rf.REPAIR_FACT_TABLE_SQL),
    (rf.sensor_data_current_type, rf.SENSOR_DATA_CURRENT_TYPE_SQL),
]


@pytest.mark.parametrize("query,sql", REPORT_CASES, ids=[q.__name__ for q, _ in REPORT_CASES])
def test_report_matches_sql(spark, odd, query, sql):
    assert_same(query(spark, odd), sql, odd)


@pytest.mark.parametrize("query,sql", JOB_CASES, ids=[q.__name__ for q, _ in JOB_CASES])
def test_job_matches_sql(spark, query, sql):
    folder = tables_dir("sf0.001")
    assert_same(query(spark, folder), sql, folder)
