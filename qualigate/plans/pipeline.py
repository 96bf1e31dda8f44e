"""Whole check runs: read, check, store and report.

`run_check` is the batch job: CSV extracts in; the run's violations stored
under its run id; the violation report, the audit and the accepted records
written as CSV, and the rejected records written apart as a quarantine table. The other plans rerun or extend runs against an existing
store and run history.
"""

from __future__ import annotations

import calendar
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualigate.functions.expressions import quoted
from qualigate.functions.rules import DEFAULT_RULES, RuleSet
from qualigate.operators import master
from qualigate.operators import reports as rep
from qualigate.operators import violation_log as vlog
from qualigate.operators.bindings import bindings_for_attribute
from qualigate.operators.checks import CheckPlan, RunStamp
from qualigate.operators.keys import file_order_keys
from qualigate.schemas import REJECT
from qualigate.sources.csv_io import read_csv, write_csv, write_single_csv
from qualigate.sources.store import RunHistory, ViolationStore, partition_dir
from qualigate.sources.workspace import checkpoint_root, temporary_work_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOutputs:
    """Where one run writes: the store shared by all runs, its own three
    reports and its quarantine."""

    store: str
    violation_report: str
    audit_report: str
    accepted_records: str
    quarantine: str

    @staticmethod
    def under(root: str, run_id: str) -> RunOutputs:
        """The standard layout: one store for all runs, and a folder for the
        reports of each run."""
        root = root.rstrip("/")
        own = f"{root}/reports/{partition_dir(run_id)}"
        return RunOutputs(
            f"{root}/violations",
            f"{own}/violation_report.csv",
            f"{own}/audit_report.csv",
            f"{own}/accepted_records.csv",
            f"{own}/quarantine",
        )


def run_check(
    spark: SparkSession,
    records_path: str,
    bindings_path: str,
    outputs: RunOutputs,
    run: RunStamp,
    key: str = "rec_id",
    rules_path: str | None = None,
    rules: RuleSet = DEFAULT_RULES,
    multi_line: bool = False,
) -> DataFrame:
    """Check CSV records against CSV bindings and write the run's outputs.

    multi_line: declares that fields of the extract may hold line breaks. Each
    file is then read by one task; otherwise large files are split across tasks.

    Every CSV column is read as text; `key` is read back as a long, and when
    the extract has no such column the lines are numbered 1..N in file and
    line order (the generated key is not written to the accepted records). A key
    that is not a whole number stops the run before it writes anything. The rule
    catalog, when given, is read but changes no result. Rerunning the same run
    id replaces that run's stored rows and the reports. Returns the stored
    violation report of the run.
    """
    # The extract is parsed once into a columnar copy; the store and the
    # reports read that copy, each only the columns it needs.
    extract = read_csv(spark, records_path, multi_line=multi_line)
    source_columns = list(extract.columns)
    if key not in source_columns:
        # No key in the extract: number the lines 1..N in file and line order.
        extract = file_order_keys(extract, key)
    else:
        bad = quoted(key).isNotNull() & quoted(key).try_cast("long").isNull()
        message = F.concat(F.lit(f"record key {key} is not a whole number: "), quoted(key))
        extract = extract.withColumn(key, F.when(bad, F.raise_error(message)).otherwise(quoted(key)))
    with temporary_work_path(spark, "extract") as copy:
        extract.write.parquet(copy, compression="zstd")
        return _write_outputs(spark, spark.read.parquet(copy), source_columns, bindings_path, outputs, run, key, rules_path, rules)


def _write_outputs(
    spark: SparkSession,
    records: DataFrame,
    source_columns: list[str],
    bindings_path: str,
    outputs: RunOutputs,
    run: RunStamp,
    key: str,
    rules_path: str | None,
    rules: RuleSet,
) -> DataFrame:
    """Check the records of a run, store its violations and write its reports."""
    bindings = read_csv(spark, bindings_path)
    if rules_path is not None:
        catalog = read_csv(spark, rules_path)
        log.info("rule catalog columns: %s (not used by any check)", catalog.columns)
    keyed = records.withColumn(key, F.col(key).try_cast("long"))
    plan = CheckPlan.build(bindings, records.columns, rules)
    store = ViolationStore(spark, outputs.store)
    store.write_run(plan.violations(keyed, key, run), run.run_id)
    stored = store.read([run.run_id])
    # Rejected records go apart from the accepted ones, as a table for repair
    # (Parquet keeps the list of attributes that rejected each record).
    quarantine = rep.rejected_records(plan, records).select(*source_columns, "reject_attributes")
    writes = [
        lambda: write_single_csv(stored, outputs.violation_report, rep.report_order(), rep.REPORT_COLUMNS),
        # Sorted by key (then label) before the audit columns are built.
        lambda: write_single_csv(rep.audit_report(plan, keyed, run, key, ordered=True), outputs.audit_report, None),
        lambda: write_csv(rep.accepted_records(plan, records).select(*source_columns), outputs.accepted_records),
        lambda: quarantine.write.mode("overwrite").parquet(outputs.quarantine),
    ]
    # The four outputs are independent jobs; submitted together they share
    # the executors, so a single-file writer does not leave the others idle.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    return rep.violation_report(stored)


def incremental_check(
    spark: SparkSession,
    records: DataFrame,
    bindings: DataFrame,
    runs: DataFrame,
    table_label: str,
    store: ViolationStore,
    history: RunHistory,
    run: RunStamp,
    key: str = "rec_id",
) -> DataFrame:
    """Check only lines loaded since the latest successful run of the label
    started, store them as `run`, and record the attempt and its outcome."""
    last = vlog.latest_run(runs, table_label)
    fresh = records if last is None else records.where(F.col("loaded_at") >= last.started_at())
    attempt = history.next_attempt(run.run_id)
    started = datetime.now(timezone.utc)
    history.record(run.run_id, table_label, attempt, started, "RUNNING")
    try:
        plan = CheckPlan.build(bindings, records.columns)
        store.write_run(plan.violations(fresh, key, run), run.run_id)
    except Exception as exc:
        history.record(run.run_id, table_label, attempt, started, "FAILED", str(exc))
        raise
    history.record(run.run_id, table_label, attempt, started, "SUCCEEDED")
    return store.read([run.run_id])


def rerun(
    records: DataFrame,
    bindings: DataFrame,
    store: ViolationStore,
    run: RunStamp,
    key: str = "rec_id",
    table_label: str | None = None,
) -> DataFrame:
    """Check the records again as `run` and replace only that run's stored
    rows. Returns the whole store afterwards."""
    plan = CheckPlan.build(bindings, records.columns, table_label=table_label)
    store.write_run(plan.violations(records, key, run), run.run_id)
    return store.read()


def recheck_attribute(records: DataFrame, bindings: DataFrame, store: ViolationStore, run: RunStamp, attribute: str, key: str = "rec_id") -> DataFrame:
    """Check one attribute again and replace only its stored violations of
    `run`. Returns the whole store afterwards; a second call changes nothing."""
    plan = CheckPlan.build(bindings_for_attribute(bindings, attribute), records.columns)
    others = store.read([run.run_id]).where(~F.col("Attribute_Name").eqNullSafe(attribute))
    checkpoint_root(store.spark)
    # The rows to keep are read before their folder is replaced.
    rows = others.unionByName(plan.violations(records, key, run)).checkpoint(eager=True)
    store.write_run(rows, run.run_id)
    return store.read()


def load_master_by_month(spark: SparkSession, records: DataFrame, plan: CheckPlan, root: str) -> DataFrame:
    """Merge the accepted records into the master and the history under `root`,
    one calendar month (UTC) of arrival after the other.

    Returns one row for each month: its lines and accepted lines, the
    applications it inserted, replaced or kept, and the rows of both tables
    after it."""
    month = F.trunc(F.to_utc_timestamp("loaded_at", F.current_timezone()), "month")
    accepted = F.count(F.when(~plan.any_failure(REJECT), 1))
    months = records.groupBy(month.alias("load_month")).agg(F.count("*").alias("lines"), accepted.alias("accepted"))
    report = []
    # One row for each calendar month reaches the driver.
    for load in months.where("load_month IS NOT NULL").orderBy("load_month").collect():
        first = load["load_month"]
        after = (first + timedelta(days=31)).replace(day=1)
        start, end = (F.timestamp_seconds(F.lit(calendar.timegm(day.timetuple()))) for day in (first, after))
        loaded = records.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        arrived = rep.accepted_records(plan, loaded)
        report.append((*load, *master.load(spark, root, arrived)))
    return spark.createDataFrame(
        report, "load_month date, lines long, accepted long, inserted long, replaced long, kept long, master_rows long, history_rows long"
    )


def compact(store: ViolationStore, runs: DataFrame) -> DataFrame:
    """Reduce the store to its counted rows: no exact repeats, no rows of
    stopped attempts. Only runs that hold such rows are rewritten; their
    counted rows are checkpointed to the shared checkpoint folder first, so
    the rewrite never reads the files it replaces."""
    summary = vlog.store_reconciliation(store.read(), runs)
    affected = [
        r["RunID"]
        for r in summary.where((F.col("repeated_rows") > 0) | (F.col("stale_rows") > 0)).select("RunID").collect()
    ]
    if affected:
        checkpoint_root(store.spark)
        counted = vlog.counted_rows(store.read(affected), runs, affected).checkpoint(eager=True)
        store.replace_runs(counted, affected)
    return store.read()
