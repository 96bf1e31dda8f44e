"""The violation store and the run history: what past runs recorded.

The store holds the violations of many runs, 13 columns each, and may hold
leftovers: exact repeats, and rows written by an attempt that was stopped and
later rerun under the same RunID. The run history (one row per attempt) tells
which attempt counts. Everything here reads the store through filters that
Spark pushes to the scan (the run id), and aggregates with partial
aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualigate.functions.expressions import (
    quoted,
    render_list,
    trim_spaces,
    utc_time_of_text,
)
from qualigate.operators.checks import CheckPlan
from qualigate.operators.reports import report_order
from qualigate.schemas import AUDIT_COLUMNS, REJECT, REPORT_COLUMNS, VIOLATION_COLUMNS, WARNING

SUCCEEDED = "SUCCEEDED"


@dataclass(frozen=True)
class RunAttempt:
    """A run id and the start of its attempt, in microseconds since the epoch
    (kept as a number so that no local time zone is involved)."""

    run_id: str
    started_micros: int

    def started_at(self):
        """The start as a timestamp literal, which Spark pushes to scans."""
        return F.timestamp_micros(F.lit(self.started_micros))


def highest_attempts(runs: DataFrame) -> DataFrame:
    """Per RunID: its highest attempt's start, status and label, and how many
    attempts it has."""
    last = F.max_by(F.struct("started_at", "status", "Table_Name"), "attempt")
    return runs.groupBy("RunID").agg(
        last.alias("_dq_last"), F.count(F.lit(1)).alias("attempts")
    ).select(
        "RunID",
        F.col("_dq_last.started_at").alias("started_at"),
        F.col("_dq_last.status").alias("last_status"),
        F.col("_dq_last.Table_Name").alias("Table_Name"),
        "attempts",
    )


def latest_runs(runs: DataFrame, table_label: str, status: str = SUCCEEDED, n: int = 1) -> list[RunAttempt]:
    """The `n` most recent RunIDs with an attempt of `status` for a label,
    newest first. The run history is small; only n rows reach the driver."""
    rows = (
        runs.where((F.col("status") == status) & (F.col("Table_Name") == table_label))
        .groupBy("RunID")
        .agg(F.max(F.unix_micros("started_at")).alias("started"))
        .orderBy(F.col("started").desc(), F.col("RunID").desc())
        .limit(n)
        .collect()
    )
    return [RunAttempt(r["RunID"], r["started"]) for r in rows]


def latest_run(runs: DataFrame, table_label: str, status: str = SUCCEEDED) -> RunAttempt | None:
    """The most recent run of a label with an attempt of `status`, if any."""
    found = latest_runs(runs, table_label, status, 1)
    return found[0] if found else None


def latest_run_of_each_label(runs: DataFrame) -> DataFrame:
    """`Table_Name` and `RunID` of each label's most recent run with a
    successful attempt."""
    starts = runs.where(F.col("status") == SUCCEEDED).groupBy("Table_Name", "RunID").agg(F.max("started_at").alias("_dq_at"))
    return starts.groupBy("Table_Name").agg(F.max(F.struct("_dq_at", "RunID")).alias("_dq_last")).select("Table_Name", F.col("_dq_last.RunID").alias("RunID"))


def counted_rows(log: DataFrame, runs: DataFrame, run_ids: list[str] | None = None) -> DataFrame:
    """Distinct stored rows that count: for a RunID in the run history, only
    rows stamped at or after the start of its highest attempt. A row whose time
    cannot be read counts, so that it is never lost.

    `run_ids` restricts the read to those runs (pushed to the scan)."""
    if run_ids is not None:
        log = log.where(F.col("RunID").isin(run_ids))
        runs = runs.where(F.col("RunID").isin(run_ids))
    # One row per run id, which Spark broadcasts while it is small; in a shuffle
    # join, adaptive execution splits a run that holds many of the rows.
    since = highest_attempts(runs).select("RunID", F.col("started_at").alias("_dq_since"))
    kept = log.join(since, "RunID", "left").where(
        F.col("_dq_since").isNull() | F.coalesce(utc_time_of_text("Run_Timestamp") >= F.col("_dq_since"), F.lit(True))
    )
    return kept.select(*VIOLATION_COLUMNS).distinct()


def summary_by_run(counted: DataFrame) -> DataFrame:
    """Counted rows and distinct records per run, label, attribute and severity."""
    return counted.groupBy(
        "RunID", "Table_Name", "Attribute_Name", trim_spaces("Action").alias("severity")
    ).agg(F.count(F.lit(1)).alias("violations"), F.countDistinct("Primary_key_val").alias("records"))


def trend_daily(counted: DataFrame) -> DataFrame:
    """Counted rows, distinct records and runs per day, label and severity."""
    # The date part of the text; a malformed text gives NULL, not an error.
    day = F.to_date(F.try_to_timestamp(F.substring("Run_Timestamp", 1, 10), F.lit("yyyy-MM-dd")))
    return counted.groupBy(day.alias("day"), "Table_Name", trim_spaces("Action").alias("severity")).agg(
        F.count(F.lit(1)).alias("violations"),
        F.countDistinct("Primary_key_val").alias("records"),
        F.countDistinct("RunID").alias("runs"),
    )


def new_and_resolved(counted: DataFrame, current: str, previous: str | None) -> DataFrame:
    """Violation identities (key, attribute, severity) present in one run and
    not in the other, in one aggregation over both runs."""
    ident = counted.where(F.col("RunID").isin([r for r in (current, previous) if r])).select(
        "Primary_key_val",
        "Attribute_Name",
        trim_spaces("Action").alias("severity"),
        (F.col("RunID") == current).alias("_dq_cur"),
    )
    flags = ident.groupBy("Primary_key_val", "Attribute_Name", "severity").agg(
        F.max(F.col("_dq_cur").cast("int")).alias("_dq_in_cur"),
        F.max((~F.col("_dq_cur")).cast("int")).alias("_dq_in_prev"),
    )
    change = (
        F.when((F.col("_dq_in_cur") == 1) & (F.col("_dq_in_prev") == 0), F.lit("new"))
        .when((F.col("_dq_in_cur") == 0) & (F.col("_dq_in_prev") == 1), F.lit("resolved"))
    )
    return flags.select("Primary_key_val", "Attribute_Name", "severity", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def restart_candidates(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Runs whose highest attempt did not succeed, with their stored rows."""
    failed = highest_attempts(runs).where(F.col("last_status") != SUCCEEDED)
    stored = log.groupBy("RunID").agg(F.count(F.lit(1)).alias("stored_rows"))
    return failed.join(stored, "RunID", "left").select(
        "RunID",
        "Table_Name",
        "attempts",
        "last_status",
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
    )


def stored_report(counted: DataFrame) -> DataFrame:
    """Violation report of stored rows, in report order."""
    return counted.orderBy(*report_order()).select(*REPORT_COLUMNS)


def stored_audit(counted: DataFrame, run_id: str, plan: CheckPlan, records: DataFrame, key: str = "rec_id") -> DataFrame:
    """Audit rebuilt from stored violations: tokens `<attribute>:<ErrVal>` per
    (record, label), passed attributes from the current records."""
    sev = trim_spaces("Action")
    token = F.concat(F.col("Attribute_Name"), F.lit(":"), F.col("ErrVal"))
    groups = counted.groupBy("Primary_key_val", "Table_Name").agg(
        F.sort_array(F.collect_set(F.when(sev == REJECT, token))).alias("_dq_rej"),
        F.sort_array(F.collect_set(F.when(sev == WARNING, token))).alias("_dq_warn"),
        F.sort_array(F.collect_set(F.when(sev == WARNING, F.col("inComingRule")))).alias("_dq_rules"),
    )
    # The tokens are built after the join, so only for offending records.
    values = records.select(F.col(key).cast("long").alias("_dq_key"), *[quoted(a) for a in plan.governed if a != key])
    if key in plan.governed:
        values = values.withColumn(key, F.col("_dq_key"))
    named = groups.select(F.col("Primary_key_val").alias("_dq_record"), F.col("Table_Name").alias("_dq_label"), "_dq_rej", "_dq_warn", "_dq_rules")
    joined = named.join(values, F.col("_dq_record") == F.col("_dq_key"), "left").withColumn("_dq_pass", plan.passed_tokens())
    return joined.select(
        F.lit(run_id).alias("RunId"),
        F.col("_dq_label").alias("table_name"),
        F.col("_dq_record").alias("primary_key_val"),
        render_list(F.col("_dq_rej")).alias("Rejected_attributes"),
        render_list(F.coalesce("_dq_pass", F.array().cast("array<string>"))).alias("Pass_attribute"),
        render_list(F.col("_dq_warn")).alias("Warning_attributes"),
        F.when(F.size("_dq_rules") > 0, F.array_join("_dq_rules", "|")).alias("inComingRule"),
    ).select(*AUDIT_COLUMNS)


def stored_accepted(counted: DataFrame, records: DataFrame, key: str = "rec_id") -> DataFrame:
    """Records not rejected by the stored run (clean records included)."""
    rejected = counted.where(trim_spaces("Action") == REJECT).select(F.col("Primary_key_val").alias(key))
    return records.join(rejected, key, "left_anti")


def store_reconciliation(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per stored RunID: stored rows, exact repeats, distinct rows left by a
    stopped attempt (stamped before the start of the run's highest attempt)
    and the rows that count. stored = repeated + stale + counted.

    One aggregation over distinct rows with their copy counts; the run
    history is small and joined by run id."""
    copies = log.groupBy(*VIOLATION_COLUMNS).agg(F.count(F.lit(1)).alias("_dq_copies"))
    since = highest_attempts(runs).select("RunID", F.col("started_at").alias("_dq_since"))
    flagged = copies.join(since, "RunID", "left").withColumn(
        "_dq_counts",
        F.col("_dq_since").isNull() | F.coalesce(utc_time_of_text("Run_Timestamp") >= F.col("_dq_since"), F.lit(True)),
    )
    return flagged.groupBy("RunID").agg(
        F.sum("_dq_copies").cast("long").alias("stored_rows"),
        F.sum(F.col("_dq_copies") - 1).cast("long").alias("repeated_rows"),
        F.count(F.when(~F.col("_dq_counts"), 1)).alias("stale_rows"),
        F.count(F.when(F.col("_dq_counts"), 1)).alias("counted_rows"),
    )


def violation_age(counted: DataFrame, runs: DataFrame) -> DataFrame:
    """For each violation identity (label, record, attribute, severity) seen
    in a successful run: first and last time seen, in how many runs, and
    whether the latest successful run of the same table still has it. The run
    history says which table a run checked; a binding may carry another label.

    Counted rows of runs whose highest attempt succeeded are grouped by
    identity (a record carries few identities, so no group is large); the
    latest run per label is a run-history lookup."""
    last = highest_attempts(runs)
    succeeded = last.where(F.col("last_status") == SUCCEEDED).select("RunID", F.col("Table_Name").alias("_dq_label"))
    latest = (
        last.where(F.col("last_status") == SUCCEEDED)
        .groupBy(F.col("Table_Name").alias("_dq_label"))
        .agg(F.max_by("RunID", "started_at").alias("_dq_latest"))
    )
    rows = counted.join(succeeded, "RunID").join(latest, "_dq_label", "left")
    seen = utc_time_of_text("Run_Timestamp")
    return rows.groupBy(
        "Table_Name", "Primary_key_val", "Attribute_Name", trim_spaces("Action").alias("severity")
    ).agg(
        F.min(seen).alias("first_seen"),
        F.max(seen).alias("last_seen"),
        F.countDistinct("RunID").alias("runs"),
        F.coalesce(F.max((F.col("RunID") == F.col("_dq_latest")).cast("int")), F.lit(0)).cast("boolean").alias("open"),
    )
