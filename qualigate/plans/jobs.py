"""Standard jobs over an inventory folder.

Each job takes the session and the folder holding the inventory tables
(`app_records`, `infra_records`, `dq_bindings`, `dq_rule_catalog`, `dq_runs`,
`violation_log`, one Parquet table each) and returns a DataFrame. Jobs that
stamp a run use REPORT_RUN, the run identity of the scheduled batch check;
callers pass their own stamp to the operators directly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from qualigate.functions.rules import DEFAULT_RULES, Rule
from qualigate.operators import bindings as bnd
from qualigate.operators import binding_versions as history
from qualigate.operators import extracts, follow_up, keys, master, repairs
from qualigate.operators import profiles as prof
from qualigate.operators import quality as qual
from qualigate.operators import reports as rep
from qualigate.operators import violation_log as vlog
from qualigate.operators.checks import CheckPlan, RunStamp
from qualigate.plans import pipeline
from qualigate.schemas import AUDIT_COLUMNS, REPORT_COLUMNS, VIOLATION_COLUMNS, attribute_columns
from qualigate.sources import csv_io
from qualigate.sources.store import RunHistory, ViolationStore
from qualigate.sources.tables import (
    APP_LABEL,
    APP_RECORDS,
    BINDING_VERSIONS,
    BINDINGS,
    INFRA_LABEL,
    INFRA_RECORDS,
    RULE_CATALOG,
    RUNS,
    VIOLATION_LOG,
    read_table,
    table_path,
)
from qualigate.sources.workspace import fresh_work_path
from qualigate.streaming import checks as streams

# Run identity stamped on the reports of the scheduled batch check.
REPORT_RUN = RunStamp("run-0001", "2025-07-01 00:00:00")
RECORD_KEY = "rec_id"


def _app(spark: SparkSession, sf_dir: str):
    """The application records and the bindings."""
    records = read_table(spark, sf_dir, APP_RECORDS)
    bindings = read_table(spark, sf_dir, BINDINGS)
    return records, bindings


def app_plan(spark: SparkSession, sf_dir: str, compat: bool = False, table_label: str | None = None):
    """The application records and the check plan of the bindings naming them."""
    records, bindings = _app(spark, sf_dir)
    return records, CheckPlan.build(bindings, records.columns, table_label=table_label, compat=compat)


# ------------------------------------------------------------ bindings
def normalized_bindings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct bindings with their trimmed action and numeric priority, in priority order."""
    return bnd.normalized_bindings(read_table(spark, sf_dir, BINDINGS))


def expand_rule_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per distinct binding and rule code of its pipe-separated list."""
    return bnd.expand_rule_list(read_table(spark, sf_dir, BINDINGS))


def applicable_bindings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bindings naming an application column, flagged when they can yield violations."""
    records, bindings = _app(spark, sf_dir)
    return bnd.applicable_bindings(bindings, records.columns)


def binding_issues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bindings a run would skip or misread, with the reason; each is also logged."""
    app = read_table(spark, sf_dir, APP_RECORDS).columns
    infra = read_table(spark, sf_dir, INFRA_RECORDS).columns
    return bnd.binding_issues(read_table(spark, sf_dir, BINDINGS), sorted(set(app) | set(infra)))


def governed_attribute_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable Reject and Warning bindings and the most urgent priority per label and attribute."""
    return bnd.governed_attribute_matrix(read_table(spark, sf_dir, BINDINGS))


def unchecked_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inventory columns that no usable binding checks: gaps in the configuration."""
    tables = {
        APP_RECORDS: attribute_columns(read_table(spark, sf_dir, APP_RECORDS).columns),
        INFRA_RECORDS: attribute_columns(read_table(spark, sf_dir, INFRA_RECORDS).columns),
    }
    return bnd.unchecked_columns(read_table(spark, sf_dir, BINDINGS), tables)


def rule_catalog_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogued and bound rule codes side by side: bound, unknown, inactive, enforced."""
    return bnd.rule_catalog_coverage(
        read_table(spark, sf_dir, RULE_CATALOG), read_table(spark, sf_dir, BINDINGS)
    )


# ------------------------------------------------------------ one run
def validate_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations of the application records under every binding that names one of their columns."""
    records, plan = app_plan(spark, sf_dir)
    return plan.violations(records, RECORD_KEY, REPORT_RUN)


def validate_table_for_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations of the application records under the bindings of their own label only."""
    records, plan = app_plan(spark, sf_dir, table_label=APP_LABEL)
    return plan.violations(records, RECORD_KEY, REPORT_RUN)


def validate_infra_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations of the host records under every binding that names one of their columns."""
    records = read_table(spark, sf_dir, INFRA_RECORDS)
    plan = CheckPlan.build(read_table(spark, sf_dir, BINDINGS), records.columns)
    return plan.violations(records, RECORD_KEY, REPORT_RUN)


# Each inventory and the Table_Name label of its own bindings.
OWN_LABELS = ((APP_RECORDS, APP_LABEL), (INFRA_RECORDS, INFRA_LABEL))


def _own_label_plan(spark: SparkSession, sf_dir: str, name: str, label: str):
    """Records of one inventory and the plan of the bindings of its label."""
    records = read_table(spark, sf_dir, name)
    return records, CheckPlan.build(read_table(spark, sf_dir, BINDINGS), records.columns, table_label=label)


def _own_label_plans(spark: SparkSession, sf_dir: str):
    return [_own_label_plan(spark, sf_dir, name, label) for name, label in OWN_LABELS]


def validate_all_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations of both inventories in one run, each under its own label's bindings."""
    parts = [plan.violations(r, RECORD_KEY, REPORT_RUN) for r, plan in _own_label_plans(spark, sf_dir)]
    return parts[0].unionByName(parts[1])


def violation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twelve-column violation report in priority, then record order."""
    return rep.violation_report(validate_table(spark, sf_dir))


def violation_report_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The violation report with the legacy messages and plain-text priority order."""
    records, plan = app_plan(spark, sf_dir, compat=True)
    return rep.violation_report(plan.violations(records, RECORD_KEY, REPORT_RUN), compat=True)


def count_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations and distinct records per attribute and severity."""
    records, plan = app_plan(spark, sf_dir)
    return rep.count_violations_of_records(plan, records)


def violation_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each violation with a compact JSON object of attribute and error value."""
    return rep.violation_json_lines(validate_table(spark, sf_dir))


def passed_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each offending record, its governed attributes that hold a value."""
    records, plan = app_plan(spark, sf_dir)
    return rep.passed_attributes(plan, records, RECORD_KEY)


def audit_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One audit row per offending record and label, ordered by record."""
    records, plan = app_plan(spark, sf_dir)
    return rep.audit_report(plan, records, REPORT_RUN, RECORD_KEY, ordered=True)


def audit_report_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit without offending records that hold no governed value, as the legacy audit had it."""
    records, plan = app_plan(spark, sf_dir)
    return rep.audit_report(plan, records, REPORT_RUN, RECORD_KEY, compat=True, ordered=True)


def audit_report_all_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit rows of both inventories, each against its own label's bindings."""
    parts = [rep.audit_report(plan, r, REPORT_RUN, RECORD_KEY) for r, plan in _own_label_plans(spark, sf_dir)]
    return parts[0].unionByName(parts[1])


def audit_infra_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit of the host records under their own label's bindings, ordered by record."""
    records, plan = _own_label_plan(spark, sf_dir, INFRA_RECORDS, INFRA_LABEL)
    return rep.audit_report(plan, records, REPORT_RUN, RECORD_KEY, ordered=True)


def accepted_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Application records without a Reject violation, unchanged: the downstream feed."""
    records, plan = app_plan(spark, sf_dir)
    return rep.accepted_records(plan, records)


def accepted_records_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warning-only records with some governed value, as the legacy accepted output held them."""
    records, plan = app_plan(spark, sf_dir)
    return rep.accepted_records(plan, records, compat=True)


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine: application records with a Reject violation and the attributes at fault."""
    records, plan = app_plan(spark, sf_dir)
    return rep.rejected_records(plan, records)


def accepted_infra_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host records that no Reject binding of their own label rejects."""
    records, plan = _own_label_plan(spark, sf_dir, INFRA_RECORDS, INFRA_LABEL)
    return rep.accepted_records(plan, records)


def rejected_infra_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host records rejected by a binding of their own label, with the attributes at fault."""
    records, plan = _own_label_plan(spark, sf_dir, INFRA_RECORDS, INFRA_LABEL)
    return rep.rejected_records(plan, records)


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row of counts for the run, for monitoring and reconciliation."""
    records, plan = app_plan(spark, sf_dir)
    return rep.run_summary(plan, records, REPORT_RUN)


def record_quality_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of governed attributes holding a value, with violation counts, per record."""
    records, plan = app_plan(spark, sf_dir)
    return rep.record_quality_score(plan, records, RECORD_KEY)


# ------------------------------------------------------------ profiles
def _attributes(records: DataFrame) -> list[str]:
    return attribute_columns(records.columns)


def null_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every missing cell of the application attributes."""
    records = read_table(spark, sf_dir, APP_RECORDS)
    return prof.null_cells(records, _attributes(records), RECORD_KEY)


def unpivot_governed_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Governed cells holding a value, in long form with their tokens."""
    records, plan = app_plan(spark, sf_dir)
    return qual.unpivot_governed_cells(plan, records, RECORD_KEY)


def fully_empty_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records whose governed attributes are all missing."""
    records, plan = app_plan(spark, sf_dir)
    return qual.fully_empty_records(plan, records, RECORD_KEY)


def attribute_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing, blank and placeholder values per application attribute."""
    records = read_table(spark, sf_dir, APP_RECORDS)
    return prof.attribute_completeness(records, _attributes(records))


def approx_distinct_values_per_attribute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct values per application attribute (HyperLogLog++)."""
    records = read_table(spark, sf_dir, APP_RECORDS)
    return prof.approx_distinct_values(records, _attributes(records))


def approx_value_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and tail value lengths per attribute, and the exact maximum."""
    records = read_table(spark, sf_dir, APP_RECORDS)
    return prof.approx_length_quantiles(records, _attributes(records))


def duplicate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines delivered more than once, which the check keeps as separate records."""
    records = read_table(spark, sf_dir, APP_RECORDS)
    return prof.duplicate_lines(records, _attributes(records))


def app_id_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Application ids written in several ways that differ only in case or outer spaces."""
    return prof.id_variants(read_table(spark, sf_dir, APP_RECORDS), "AppID")


def violations_per_record_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many records carry 0, 1, 2... violations."""
    records, plan = app_plan(spark, sf_dir)
    return qual.violations_per_record_histogram(plan, records)


def top_offending_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 100 records with the most violations."""
    records, plan = app_plan(spark, sf_dir)
    return qual.top_offending_records(plan, records, 100, RECORD_KEY)


def top_offending_source_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 extract files with the highest share of rejected lines."""
    records, plan = app_plan(spark, sf_dir)
    return qual.top_offending_source_files(plan, records, 20)


def quality_by_app_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines, rejects, warning-only lines and missing cells per application id."""
    records, plan = app_plan(spark, sf_dir)
    return qual.quality_by_app_id(plan, records, _attributes(records), "AppID")


def completeness_by_owner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing cells and rejected lines per owner, as stored."""
    records, plan = app_plan(spark, sf_dir)
    return qual.completeness_by_owner(plan, records, _attributes(records), "AppOwner")


def late_loaded_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines that arrived more than a day after their extract time."""
    records, plan = app_plan(spark, sf_dir)
    return qual.late_loaded_lines(plan, records, 24, RECORD_KEY)


def late_lines_missed_by_last_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines extracted before the last successful run started but loaded after it."""
    records = read_table(spark, sf_dir, APP_RECORDS)
    last = vlog.latest_run(read_table(spark, sf_dir, RUNS), APP_LABEL)
    if last is None:
        return records.where(F.lit(False)).select(RECORD_KEY, "src_file", "extract_ts", "loaded_at")
    # The run start is a literal here, so both bounds reach the Parquet scan.
    t = last.started_at()
    return records.where((F.col("extract_ts") < t) & (F.col("loaded_at") >= t)).select(
        RECORD_KEY, "src_file", "extract_ts", "loaded_at"
    )


# ------------------------------------------------------------ stored runs
def _log(spark: SparkSession, sf_dir: str):
    return read_table(spark, sf_dir, VIOLATION_LOG), read_table(spark, sf_dir, RUNS)


def violation_summary_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored violations per run, label, attribute and severity."""
    log, runs = _log(spark, sf_dir)
    return vlog.summary_by_run(vlog.counted_rows(log, runs))


def violation_trend_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored violations per day, label and severity."""
    log, runs = _log(spark, sf_dir)
    return vlog.trend_daily(vlog.counted_rows(log, runs))


def new_and_resolved_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations that appeared or disappeared between the two latest successful runs."""
    log, runs = _log(spark, sf_dir)
    latest = vlog.latest_runs(runs, APP_LABEL, n=2)
    if not latest:
        return spark.createDataFrame(
            [], "Primary_key_val long, Attribute_Name string, severity string, change string"
        )
    ids = [r.run_id for r in latest]
    counted = vlog.counted_rows(log, runs, ids)
    return vlog.new_and_resolved(counted, ids[0], ids[1] if len(ids) > 1 else None)


def latest_run_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored violations of the latest successful run of each label."""
    log, runs = _log(spark, sf_dir)
    latest = vlog.latest_run_of_each_label(runs)
    return vlog.counted_rows(log.join(latest, ["Table_Name", "RunID"], "left_semi"), runs)


def restart_failed_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs whose last attempt did not succeed, with the rows they left in the store."""
    log, runs = _log(spark, sf_dir)
    return vlog.restart_candidates(runs, log)


def _stored_app_run(spark: SparkSession, sf_dir: str):
    log, runs = _log(spark, sf_dir)
    last = vlog.latest_run(runs, APP_LABEL)
    run_id = last.run_id if last else None
    return run_id, vlog.counted_rows(log, runs, [run_id] if run_id else [])


def stored_violation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violation report of the latest successful application run, from the store."""
    _, counted = _stored_app_run(spark, sf_dir)
    return vlog.stored_report(counted)


def stored_run_report(spark: SparkSession, sf_dir: str, run_id: str | None = None) -> DataFrame:
    """Violation report of any stored run, in report order; without `run_id`,
    of the run that took the most attempts."""
    log, runs = _log(spark, sf_dir)
    if run_id is None:
        most = runs.groupBy("RunID").count().orderBy(F.desc("count"), "RunID").first()
        run_id = most["RunID"] if most else None
    return vlog.stored_report(vlog.counted_rows(log, runs, [run_id] if run_id else []))


def stored_audit_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit of the latest successful application run, from the store and the current records."""
    run_id, counted = _stored_app_run(spark, sf_dir)
    records, plan = app_plan(spark, sf_dir)
    return vlog.stored_audit(counted, run_id or "", plan, records, RECORD_KEY)


def stored_accepted_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records the latest successful application run did not reject, without checking again."""
    _, counted = _stored_app_run(spark, sf_dir)
    return vlog.stored_accepted(counted, read_table(spark, sf_dir, APP_RECORDS), RECORD_KEY)


# ------------------------------------------------------------ keys and CSV
def assign_record_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dense keys 1..N in file and line order."""
    records = read_table(spark, sf_dir, APP_RECORDS)
    return keys.assign_record_keys(records.select(RECORD_KEY, "src_file", "src_line")).select(RECORD_KEY, "row_key")


def export_violation_report_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the violation report as one CSV file and read it back numbered."""
    path = fresh_work_path(spark, "violation_report_csv")
    csv_io.write_single_csv(validate_table(spark, sf_dir), path, rep.report_order(), REPORT_COLUMNS)
    schema = csv_io.text_schema(REPORT_COLUMNS, {"Primary_key_val": LongType()})
    return csv_io.read_with_line_numbers(spark, path, schema)


def export_audit_report_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the audit report as one CSV file and read it back numbered."""
    path = fresh_work_path(spark, "audit_report_csv")
    records, plan = app_plan(spark, sf_dir)
    # Sorted by key (then label) before the audit columns are built.
    csv_io.write_single_csv(rep.audit_report(plan, records, REPORT_RUN, RECORD_KEY, ordered=True), path, None)
    schema = csv_io.text_schema(AUDIT_COLUMNS, {"primary_key_val": LongType()})
    return csv_io.read_with_line_numbers(spark, path, schema)


def export_accepted_records_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the accepted records as CSV and read them back typed."""
    path = fresh_work_path(spark, "accepted_records_csv")
    accepted = accepted_records(spark, sf_dir)
    csv_io.write_csv(accepted, path)
    return csv_io.read_csv(spark, path, accepted.schema)


# ------------------------------------------------------------ runs and stores
def incremental_validate_new_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check lines loaded since the last successful run as run `run-0002`,
    stored in a new store in the shared work folder with the attempt recorded."""
    records, bindings = _app(spark, sf_dir)
    root = fresh_work_path(spark, "incremental")
    return pipeline.incremental_check(
        spark,
        records,
        bindings,
        read_table(spark, sf_dir, RUNS),
        APP_LABEL,
        ViolationStore(spark, f"{root}/violations"),
        RunHistory(spark, f"{root}/runs"),
        RunStamp("run-0002", REPORT_RUN.run_time),
        RECORD_KEY,
    )


def _arrivals(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Accepted records loaded before the last successful run, and those since;
    records without a load time count as loaded before."""
    accepted = accepted_records(spark, sf_dir)
    last = vlog.latest_run(read_table(spark, sf_dir, RUNS), APP_LABEL)
    if last is None:
        return [accepted]
    since = F.coalesce(F.col("loaded_at") >= last.started_at(), F.lit(False))
    return [accepted.where(~since), accepted.where(since)]


def merge_accepted_into_app_master(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the accepted records, as they arrived, into a master kept in the
    shared work folder."""
    root = fresh_work_path(spark, "app_master")
    return [master.merge_master(spark, root, rows) for rows in _arrivals(spark, sf_dir)][-1]


def app_master_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the accepted records, as they arrived, into a versioned history in
    the work folder."""
    root = fresh_work_path(spark, "app_history")
    return [master.merge_history(spark, root, rows) for rows in _arrivals(spark, sf_dir)][-1]


def monthly_app_master_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the master and its history month by month, and report what each
    load changed."""
    records, plan = app_plan(spark, sf_dir)
    return pipeline.load_master_by_month(spark, records, plan, fresh_work_path(spark, "monthly_master"))


# ------------------------------------------------------------ configuration over time
def binding_changes(spark: SparkSession, sf_dir: str, new: datetime | None = None, old: datetime | None = None) -> DataFrame:
    """Bindings added, removed or changed between two published versions, the
    two latest unless their times are given."""
    versions = read_table(spark, sf_dir, BINDING_VERSIONS)
    if new is None and old is None:
        return history.binding_changes(*history.latest_two(versions))
    return history.binding_changes(history.version(versions, new), history.version(versions, old))


def binding_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Application records whose outcome the latest configuration change alters."""
    new, old = history.latest_two(read_table(spark, sf_dir, BINDING_VERSIONS))
    return history.change_impact(read_table(spark, sf_dir, APP_RECORDS), new, old, RECORD_KEY)


def validate_with_bindings_in_force(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations of each application line under the configuration that was in
    force when it arrived."""
    versions = read_table(spark, sf_dir, BINDING_VERSIONS)
    return history.violations_in_force(read_table(spark, sf_dir, APP_RECORDS), versions, REPORT_RUN, RECORD_KEY)


# ------------------------------------------------------------ follow-up
def hosts_without_accepted_app(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted host records whose application has no accepted record."""
    apps, plan = app_plan(spark, sf_dir)
    return follow_up.hosts_without_accepted_app(accepted_infra_records(spark, sf_dir), plan, apps)


def rejected_record_repairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected application records with the accepted line that later repaired them."""
    records, plan = app_plan(spark, sf_dir)
    return follow_up.rejected_record_repairs(plan, records)


def repair_rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected application records, filled from earlier lines and checked
    again; those that now pass are written apart from those that still fail."""
    records, plan = app_plan(spark, sf_dir)
    repaired = repairs.repair_rejected_records(plan, records)
    root = fresh_work_path(spark, "repaired")
    repaired.write.partitionBy("accepted").parquet(root)
    return spark.read.schema(repaired.schema).parquet(root).select(*repaired.columns)


def publish_host_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each host's latest accepted line with the application that it runs."""
    return repairs.host_inventory(accepted_infra_records(spark, sf_dir), accepted_records(spark, sf_dir))


# ------------------------------------------------------------ extracts and new tables
def check_extract_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing lines and unusually empty attributes of every extract file."""
    tables = {name: read_table(spark, sf_dir, name) for name in (APP_RECORDS, INFRA_RECORDS)}
    apps, hosts = (extracts.judge_files(t, attribute_columns(t.columns), name) for name, t in tables.items())
    return apps.unionByName(hosts)


def draft_bindings(spark: SparkSession, sf_dir: str, until: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Bindings drafted from the application lines loaded before `until`, and
    the violations that they find in all other lines."""
    records = read_table(spark, sf_dir, APP_RECORDS)
    early = F.coalesce(F.col("loaded_at") < F.timestamp_seconds(F.lit(int(until.timestamp()))), F.lit(False))
    severities = extracts.draft_severities(records.where(early), attribute_columns(records.columns))
    path = fresh_work_path(spark, "drafted_bindings")
    extracts.drafted_bindings(severities, APP_LABEL).write.parquet(path)
    plan = CheckPlan.build(spark.read.parquet(path), records.columns)
    found = rep.count_violations_of_records(plan, records.where(~early)).select("Attribute_Name", "violations")
    return severities.join(found, "Attribute_Name", "left").na.fill(0, ["violations"])


# ------------------------------------------------------------ custom rules
def _outer_spaces(c):
    return c.isNotNull() & (c != F.trim(c))


# A caller's rule set: the built-in not-null rule plus a predicate of the
# caller's own, "no leading or trailing spaces", for bindings that list `DQ1`.
CALLER_RULES = DEFAULT_RULES.with_rule(
    Rule(
        code="DQ1",
        error_code="ER1",
        fails=_outer_spaces,
        error_value=lambda c: c,
        message=lambda a: a + " column has outer spaces",
        constant_error_value=None,
    )
)


def validate_with_custom_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations under the built-in rule plus a caller's format rule for `DQ1`."""
    records, bindings = _app(spark, sf_dir)
    plan = CheckPlan.build(bindings, records.columns, CALLER_RULES)
    return plan.violations(records, RECORD_KEY, REPORT_RUN)


# ------------------------------------------------------------ streaming
def _app_stream(spark: SparkSession, sf_dir: str):
    records, bindings = _app(spark, sf_dir)
    stream = streams.table_stream(spark, table_path(sf_dir, APP_RECORDS), records.schema)
    return records, stream, CheckPlan.build(bindings, records.columns)


def streaming_validate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the application records through the check into a violation
    sink that keeps its progress in a checkpoint."""
    _, stream, plan = _app_stream(spark, sf_dir)
    root = fresh_work_path(spark, "stream_violations")
    streams.run_to_end(streams.stream_violations(plan, stream, REPORT_RUN, f"{root}/sink", f"{root}/checkpoint", RECORD_KEY))
    return spark.read.parquet(f"{root}/sink").select(*VIOLATION_COLUMNS)


def streaming_accepted_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the records into an accepted sink and a quarantine sink."""
    records, stream, plan = _app_stream(spark, sf_dir)
    root = fresh_work_path(spark, "stream_routing")
    streams.run_to_end(
        streams.route_records(plan, stream, f"{root}/accepted", f"{root}/quarantine", f"{root}/checkpoint")
    )
    return streams.read_routed(spark, f"{root}/accepted", records.columns)


def streaming_hourly_violation_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running violation counts per extract hour, attribute and severity over a stream."""
    _, stream, plan = _app_stream(spark, sf_dir)
    root = fresh_work_path(spark, "stream_hourly")
    streams.run_to_end(streams.maintain_table(streams.hourly_counts(plan, stream), f"{root}/table", f"{root}/checkpoint", streams.HOURLY_KEYS))
    return streams.current_counts(spark, f"{root}/table", streams.HOURLY_KEYS)


def streaming_violation_counts_by_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running line, reject, warning-only and clean counts per source file over a stream."""
    _, stream, plan = _app_stream(spark, sf_dir)
    root = fresh_work_path(spark, "stream_files")
    streams.run_to_end(streams.maintain_table(streams.file_counts(plan, stream), f"{root}/table", f"{root}/checkpoint", streams.FILE_KEYS))
    return streams.current_counts(spark, f"{root}/table", streams.FILE_KEYS)


def violation_store_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What compaction of the violation store would remove, per run."""
    log, runs = _log(spark, sf_dir)
    return vlog.store_reconciliation(log, runs)


def violation_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long each stored violation has been seen, and whether it is still open."""
    log, runs = _log(spark, sf_dir)
    return vlog.violation_age(vlog.counted_rows(log, runs), runs)
