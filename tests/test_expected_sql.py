"""Each standard job against its expected SQL, on two scales and on the
odd tables (NULL labels, repeated bindings, dirty values)."""

from __future__ import annotations

import pytest

from qualigate.plans import jobs
from qualigate.plans import expected_sql as ref
from tests.conftest import assert_same, data_dir

CASES = {
    "validate_table": (jobs.validate_table, ref.APP_VIOLATIONS_SQL),
    "validate_table_for_label": (jobs.validate_table_for_label, ref.APP_VIOLATIONS_OWN_LABEL_SQL),
    "validate_infra_records": (jobs.validate_infra_records, ref.INFRA_VIOLATIONS_SQL),
    "validate_all_tables": (jobs.validate_all_tables, ref.BOTH_INVENTORIES_OWN_LABEL_VIOLATIONS_SQL),
    "violation_report": (jobs.violation_report, ref.VIOLATION_REPORT_SQL),
    "violation_report_compat": (jobs.violation_report_compat, ref.VIOLATION_REPORT_LEGACY_TEXTS_SQL),
    "count_violations": (jobs.count_violations, ref.VIOLATION_COUNTS_SQL),
    "violation_json_lines": (jobs.violation_json_lines, ref.VIOLATION_JSON_SQL),
    "passed_attributes": (jobs.passed_attributes, ref.PASSED_ATTRIBUTES_SQL),
    "audit_report": (jobs.audit_report, ref.AUDIT_REPORT_SQL),
    "audit_report_compat": (jobs.audit_report_compat, ref.AUDIT_REPORT_WITH_VALUES_ONLY_SQL),
    "accepted_records": (jobs.accepted_records, ref.RECORDS_WITHOUT_REJECT_SQL),
    "accepted_records_compat": (jobs.accepted_records_compat, ref.WARNING_ONLY_RECORDS_WITH_VALUES_SQL),
    "rejected_records": (jobs.rejected_records, ref.RECORDS_WITH_REJECT_SQL),
    "run_summary": (jobs.run_summary, ref.RUN_SUMMARY_SQL),
    "record_quality_score": (jobs.record_quality_score, ref.RECORD_QUALITY_SCORE_SQL),
    "normalized_bindings": (jobs.normalized_bindings, ref.NORMALIZED_BINDINGS_SQL),
    "expand_rule_list": (jobs.expand_rule_list, ref.EXPANDED_RULE_LIST_SQL),
    "applicable_bindings": (jobs.applicable_bindings, ref.APPLICABLE_BINDINGS_SQL),
    "binding_issues": (jobs.binding_issues, ref.BINDING_ISSUES_SQL),
    "governed_attribute_matrix": (jobs.governed_attribute_matrix, ref.GOVERNED_ATTRIBUTE_MATRIX_SQL),
    "unchecked_columns": (jobs.unchecked_columns, ref.UNCHECKED_COLUMNS_SQL),
    "rule_catalog_coverage": (jobs.rule_catalog_coverage, ref.RULE_CATALOG_COVERAGE_SQL),
    "null_cells": (jobs.null_cells, ref.NULL_CELLS_SQL),
    "unpivot_governed_cells": (jobs.unpivot_governed_cells, ref.GOVERNED_CELLS_SQL),
    "fully_empty_records": (jobs.fully_empty_records, ref.FULLY_EMPTY_RECORDS_SQL),
    "attribute_completeness": (jobs.attribute_completeness, ref.ATTRIBUTE_COMPLETENESS_SQL),
    "duplicate_records": (jobs.duplicate_records, ref.DUPLICATE_LINES_SQL),
    "app_id_variants": (jobs.app_id_variants, ref.APP_ID_VARIANTS_SQL),
    "violations_per_record_histogram": (jobs.violations_per_record_histogram, ref.VIOLATIONS_PER_RECORD_HISTOGRAM_SQL),
    "top_offending_records": (jobs.top_offending_records, ref.TOP_OFFENDING_RECORDS_SQL),
    "top_offending_source_files": (jobs.top_offending_source_files, ref.TOP_OFFENDING_SOURCE_FILES_SQL),
    "quality_by_app_id": (jobs.quality_by_app_id, ref.QUALITY_BY_APP_ID_SQL),
    "completeness_by_owner": (jobs.completeness_by_owner, ref.COMPLETENESS_BY_OWNER_SQL),
    "late_loaded_lines": (jobs.late_loaded_lines, ref.LATE_LOADED_LINES_SQL),
    "late_lines_missed_by_last_run": (jobs.late_lines_missed_by_last_run, ref.LATE_LINES_MISSED_BY_LAST_RUN_SQL),
    "violation_summary_by_run": (jobs.violation_summary_by_run, ref.VIOLATION_SUMMARY_BY_RUN_SQL),
    "violation_trend_daily": (jobs.violation_trend_daily, ref.VIOLATION_TREND_DAILY_SQL),
    "new_and_resolved_violations": (jobs.new_and_resolved_violations, ref.NEW_AND_RESOLVED_VIOLATIONS_SQL),
    "latest_run_violations": (jobs.latest_run_violations, ref.LATEST_RUN_VIOLATIONS_SQL),
    "restart_failed_runs": (jobs.restart_failed_runs, ref.RESTART_FAILED_RUNS_SQL),
    "stored_violation_report": (jobs.stored_violation_report, ref.STORED_VIOLATION_REPORT_SQL),
    "stored_audit_report": (jobs.stored_audit_report, ref.STORED_AUDIT_REPORT_SQL),
    "stored_accepted_records": (jobs.stored_accepted_records, ref.STORED_ACCEPTED_RECORDS_SQL),
    "violation_store_reconciliation": (jobs.violation_store_reconciliation, ref.STORE_RECONCILIATION_SQL),
    "violation_age": (jobs.violation_age, ref.VIOLATION_AGE_SQL),
    "assign_record_keys": (jobs.assign_record_keys, ref.RECORD_KEYS_IN_FILE_ORDER_SQL),
    "export_violation_report_csv": (jobs.export_violation_report_csv, ref.EXPORTED_VIOLATION_REPORT_SQL),
    "export_audit_report_csv": (jobs.export_audit_report_csv, ref.EXPORTED_AUDIT_REPORT_SQL),
    "export_accepted_records_csv": (jobs.export_accepted_records_csv, ref.EXPORTED_ACCEPTED_RECORDS_SQL),
    "incremental_validate_new_lines": (jobs.incremental_validate_new_lines, ref.NEW_LINES_VIOLATIONS_SQL),
    "merge_accepted_into_app_master": (jobs.merge_accepted_into_app_master, ref.APP_MASTER_SQL),
    "app_master_history": (jobs.app_master_history, ref.APP_HISTORY_SQL),
    "validate_with_custom_rules": (jobs.validate_with_custom_rules, ref.CALLER_RULE_VIOLATIONS_SQL),
    "streaming_validate_records": (jobs.streaming_validate_records, ref.APP_VIOLATIONS_SQL),
    "streaming_accepted_records": (jobs.streaming_accepted_records, ref.RECORDS_WITHOUT_REJECT_SQL),
    "streaming_hourly_violation_counts": (jobs.streaming_hourly_violation_counts, ref.HOURLY_VIOLATION_COUNTS_SQL),
    "streaming_violation_counts_by_file": (jobs.streaming_violation_counts_by_file, ref.VIOLATION_COUNTS_BY_FILE_SQL),
    "audit_infra_report": (jobs.audit_infra_report, ref.INFRA_AUDIT_SQL),
    "audit_report_all_tables": (jobs.audit_report_all_tables, ref.BOTH_INVENTORIES_AUDIT_SQL),
    "accepted_infra_records": (jobs.accepted_infra_records, ref.INFRA_RECORDS_WITHOUT_REJECT_SQL),
    "rejected_infra_records": (jobs.rejected_infra_records, ref.INFRA_RECORDS_WITH_REJECT_SQL),
    "hosts_without_accepted_app": (jobs.hosts_without_accepted_app, ref.HOSTS_WITHOUT_ACCEPTED_APP_SQL),
    "rejected_record_repairs": (jobs.rejected_record_repairs, ref.REJECTED_RECORD_REPAIRS_SQL),
    "monthly_app_master_load": (jobs.monthly_app_master_load, ref.MONTHLY_LOADS_SQL),
    "binding_changes": (jobs.binding_changes, ref.BINDING_CHANGES_SQL),
    "binding_change_impact": (jobs.binding_change_impact, ref.BINDING_CHANGE_IMPACT_SQL),
    "validate_with_bindings_in_force": (jobs.validate_with_bindings_in_force, ref.VIOLATIONS_IN_FORCE_SQL),
    "repair_rejected_records": (jobs.repair_rejected_records, ref.REPAIRED_RECORDS_SQL),
    "publish_host_inventory": (jobs.publish_host_inventory, ref.HOST_INVENTORY_SQL),
    "check_extract_files": (jobs.check_extract_files, ref.JUDGED_FILES_SQL),
    "draft_bindings": (jobs.draft_bindings, ref.DRAFTED_BINDINGS_SQL),
    "stored_run_report": (jobs.stored_run_report, ref.STORED_RUN_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same(job(spark, d), d, sql)
