"""Every job that has result SQL returns the same rows as DuckDB running it."""

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck
from tidemark.plans import history as H
from tidemark.plans import history_checks as HC
from tidemark.plans import landing as L
from tidemark.plans import reconcile as RC
from tidemark.plans import replicate as REP

CASES = {
    "check_one_current": (HC.check_one_current_job, HC.CHECK_ONE_CURRENT_SQL),
    "check_version_sequence": (HC.check_version_sequence_job, HC.CHECK_VERSION_SEQUENCE_SQL),
    "check_open_ended": (HC.check_open_ended_job, HC.CHECK_OPEN_ENDED_SQL),
    "check_no_gaps": (HC.check_no_gaps_job, HC.CHECK_NO_GAPS_SQL),
    "validation_report": (HC.validation_report_job, HC.VALIDATION_REPORT_SQL),
    "sample_violations": (HC.sample_violations_job, HC.SAMPLE_VIOLATIONS_SQL),
    "check_lineage": (HC.check_lineage_job, HC.CHECK_LINEAGE_SQL),
    "check_keys_current": (HC.check_keys_current_job, HC.CHECK_KEYS_CURRENT_SQL),
    "check_soft_deletes": (HC.check_soft_deletes_job, HC.CHECK_SOFT_DELETES_SQL),
    "scd2_summary": (HC.scd2_summary_job, HC.SCD2_SUMMARY_SQL),
    "version_trail": (HC.version_trail_job, HC.VERSION_TRAIL_SQL),
    "key_history": (HC.key_history_job, HC.KEY_HISTORY_SQL),
    "tombstoned_keys": (HC.tombstoned_keys_job, HC.TOMBSTONED_KEYS_SQL),
    "customers_as_of": (HC.customers_as_of_job, HC.CUSTOMERS_AS_OF_SQL),
    "orders_with_customer_as_of": (HC.orders_with_customer_as_of_job,
                                   HC.ORDERS_WITH_CUSTOMER_AS_OF_SQL),
    "status_durations": (HC.status_durations_job, HC.STATUS_DURATIONS_SQL),
    "customer_state_changes": (HC.customer_state_changes_job, HC.CUSTOMER_STATE_CHANGES_SQL),
    "active_rows": (RC.active_rows_job, RC.ACTIVE_ROWS_SQL),
    "missing_keys": (RC.missing_keys_job, RC.MISSING_KEYS_SQL),
    "extra_keys": (RC.extra_keys_job, RC.EXTRA_KEYS_SQL),
    "value_mismatches": (RC.value_mismatches_job, RC.VALUE_MISMATCHES_SQL),
    "side_by_side": (RC.side_by_side_job, RC.SIDE_BY_SIDE_SQL),
    "key_overlap": (RC.key_overlap_job, RC.KEY_OVERLAP_SQL),
    "row_count_parity": (RC.row_count_parity_job, RC.ROW_COUNT_PARITY_SQL),
    "table_checksums": (RC.table_checksums_job, RC.TABLE_CHECKSUMS_SQL),
    "reconcile_customers": (RC.reconcile_customers_job, RC.RECONCILE_CUSTOMERS_SQL),
    "hard_deleted_keys": (RC.hard_deleted_keys_job, RC.HARD_DELETED_KEYS_SQL),
    "unreplicated_changes": (RC.unreplicated_changes_job, RC.UNREPLICATED_CHANGES_SQL),
    "enrich_customers": (RC.enrich_customers_job, RC.ENRICH_CUSTOMERS_SQL),
    "resync_replica": (RC.resync_replica_job, RC.RESYNC_REPLICA_SQL),
    "sweep_hard_deletes": (H.sweep_hard_deletes_job, H.SWEEP_HARD_DELETES_SQL),
    "version_timestamp": (L.version_timestamp_job, L.VERSION_TIMESTAMP_SQL),
    "row_hash": (L.row_hash_job, L.ROW_HASH_SQL),
    "plain_hash_collisions": (L.plain_hash_collisions_job, L.PLAIN_HASH_COLLISIONS_SQL),
    "replayed_rows": (L.replayed_rows_job, L.REPLAYED_ROWS_SQL),
    "late_arrivals": (L.late_arrivals_job, L.LATE_ARRIVALS_SQL),
    "daily_change_volume": (L.daily_change_volume_job, L.DAILY_CHANGE_VOLUME_SQL),
    "busiest_keys": (L.busiest_keys_job, L.BUSIEST_KEYS_SQL),
    "conform_landing_customers": (L.conform_landing_customers_job, L.CONFORM_LANDING_CUSTOMERS_SQL),
    "extract_incremental": (L.extract_incremental_job, L.EXTRACT_INCREMENTAL_SQL),
    "discover_tables": (L.discover_tables_job, L.DISCOVER_TABLES_SQL),
    "landing_columns": (L.landing_columns_job, L.LANDING_COLUMNS_SQL),
    "replicate_snapshots": (REP.replicate_snapshots_job, REP.REPLICATE_SNAPSHOTS_SQL),
    "replicate_cdc": (REP.replicate_cdc_job, REP.REPLICATE_CDC_SQL),
    "replicate_scd2": (REP.replicate_scd2_job, REP.REPLICATE_SCD2_SQL),
    "high_watermarks": (REP.high_watermarks_job, REP.HIGH_WATERMARKS_SQL),
    "unversioned_rows": (H.customer_rejects_job, H.UNVERSIONED_ROWS_SQL),
    "history_by_ingest_time": (H.order_history_by_ingest_job, H.HISTORY_BY_INGEST_TIME_SQL),
    "one_row_per_key": (HC.one_row_per_key_job, HC.ONE_ROW_PER_KEY_SQL),
    "extract_pages": (L.extract_pages_job, L.EXTRACT_PAGES_SQL),
    "replicate_schema": (REP.replicate_schema_job, REP.REPLICATE_SCHEMA_SQL),
    "create_landing_tables": (REP.create_landing_tables_job, REP.CREATE_LANDING_TABLES_SQL),
    "order_status_changes": (HC.order_status_changes_job, HC.ORDER_STATUS_CHANGES_SQL),
    "version_count_histogram": (HC.version_count_histogram_job, HC.VERSION_COUNT_HISTOGRAM_SQL),
    "current_key_overlap": (RC.current_key_overlap_job, RC.CURRENT_KEY_OVERLAP_SQL),
    "route_by_table": (L.route_by_table_job, L.ROUTE_BY_TABLE_SQL),
    "feed_reject_summary": (L.feed_reject_summary_job, L.FEED_REJECT_SUMMARY_SQL),
    "json_to_records": (L.json_to_records_job, L.JSON_TO_RECORDS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_dir
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_result_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql), name)
