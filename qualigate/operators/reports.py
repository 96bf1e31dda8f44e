"""Reports of one check run: violation report, passed attributes, audit,
accepted and rejected records, and per-record and per-run counts.

The main path derives everything from the check plan inside one scan of the
records. Only the final ordering of a written report needs a (range) shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualigate.functions.expressions import priority_number, quoted, trim_spaces
from qualigate.operators.checks import CheckPlan, RunStamp
from qualigate.schemas import REJECT, REPORT_COLUMNS, WARNING


def report_order(priority: str = "Priority", key: str = "Primary_key_val"):
    """Report order: numeric priority (non-numbers and NULL last, by text),
    then record key, attribute and rule; remaining ties by labels and action."""
    return [
        priority_number(priority).asc_nulls_last(),
        F.col(priority).asc_nulls_last(),
        F.col(key).asc(),
        F.col("Attribute_Name").asc_nulls_first(),
        F.col("inComingRule").asc_nulls_first(),
        F.col("Data_Source_Name").asc_nulls_first(),
        F.col("Application_Name").asc_nulls_first(),
        F.col("Table_Name").asc_nulls_first(),
        F.col("Action").asc_nulls_first(),
    ]


def compat_report_order(priority: str = "Priority", key: str = "Primary_key_val"):
    """Legacy report order: priority as plain text (NULL first), then key."""
    return [F.col(priority).asc_nulls_first(), F.col(key).asc()]


def violation_report(violations: DataFrame, compat: bool = False) -> DataFrame:
    """The twelve report columns, both severities, in report order."""
    order = compat_report_order() if compat else report_order()
    return violations.orderBy(*order).select(*REPORT_COLUMNS)


def count_violations(violations: DataFrame) -> DataFrame:
    """Violations and distinct records per attribute and trimmed severity, over
    a violation table (such as a stored run)."""
    return violations.groupBy(
        "Attribute_Name", trim_spaces("Action").alias("severity")
    ).agg(
        F.count(F.lit(1)).alias("violations"),
        F.countDistinct("Primary_key_val").alias("records"),
    )


def count_violations_of_records(plan: CheckPlan, records: DataFrame) -> DataFrame:
    """The same counts computed from the records: each record contributes one
    cell per (attribute, severity) it violates, so distinct records are a plain
    count and only partial aggregates are shuffled."""
    if not plan.bound:
        return records.sparkSession.createDataFrame(
            [], "Attribute_Name string, severity string, violations long, records long"
        )
    cells = records.select(F.explode(plan.severity_cells()).alias("_dq_c")).where(F.col("_dq_c").isNotNull())
    return cells.groupBy(F.col("_dq_c.Attribute_Name").alias("Attribute_Name"), F.col("_dq_c.severity").alias("severity")).agg(
        F.sum("_dq_c.n").cast("long").alias("violations"), F.count(F.lit(1)).alias("records")
    )


def violation_json_lines(violations: DataFrame) -> DataFrame:
    """Each violation with a compact JSON object of attribute and error value."""
    from qualigate.functions.expressions import violation_json

    return violations.select(
        "Primary_key_val",
        "Attribute_Name",
        "Action",
        violation_json(F.col("Attribute_Name"), F.col("ErrVal")).alias("json"),
    )


def passed_attributes(plan: CheckPlan, records: DataFrame, key: str = "rec_id") -> DataFrame:
    """For each record with a violation, its governed attributes that hold a
    value, as sorted `name:value` tokens (NULL when there is none)."""
    k = quoted(key).cast("long")
    return records.where(plan.any_failure()).select(
        k.alias("ID"), plan.passed_tokens().alias("pass_attribute"), k.alias("Primary_key_val")
    )


def audit_report(
    plan: CheckPlan, records: DataFrame, run: RunStamp, key: str = "rec_id", compat: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """One row per offending record and label; in compat mode, records without
    any governed value are dropped, as the legacy audit did. `ordered` gives
    the rows by record key, then label."""
    audit = plan.audit(records, key, run, ordered)
    if compat:
        audit = audit.where(F.col("Pass_attribute").isNotNull())
    return audit


def accepted_records(plan: CheckPlan, records: DataFrame, compat: bool = False) -> DataFrame:
    """Records without a Reject violation, in their source schema.

    compat: only records with a Warning and some governed value, as the
    legacy accepted output held them."""
    keep = ~plan.any_failure(REJECT)
    if compat:
        keep = keep & plan.any_failure(WARNING) & plan.passed_tokens().isNotNull()
    return records.where(keep).select(*[quoted(c) for c in records.columns])


def rejected_records(plan: CheckPlan, records: DataFrame) -> DataFrame:
    """Records with a Reject violation, plus the attributes that rejected them."""
    return records.where(plan.any_failure(REJECT)).select(
        *[quoted(c) for c in records.columns],
        plan.failing_attributes(REJECT).alias("reject_attributes"),
    )


def record_quality_score(plan: CheckPlan, records: DataFrame, key: str = "rec_id") -> DataFrame:
    """Share of governed attributes holding a value, with violation counts."""
    governed = plan.governed_count()
    filled = plan.filled_count()
    return records.select(
        quoted(key).cast("long").alias("rec_id"),
        governed.alias("governed"),
        filled.alias("filled"),
        F.when(governed > 0, filled.cast("double") / governed.cast("double")).alias("score"),
        plan.violation_count(REJECT).alias("rejects"),
        plan.violation_count(WARNING).alias("warnings"),
    )


def run_summary(plan: CheckPlan, records: DataFrame, run: RunStamp) -> DataFrame:
    """One row of counts for a run: records, violations by severity, record
    categories, audit rows and accepted records. A single aggregation."""
    rej = plan.violation_count(REJECT)
    warn = plan.violation_count(WARNING)
    audit_rows = plan.label_failure_count()
    per_record = records.select(
        rej.alias("r"), warn.alias("w"), audit_rows.cast("long").alias("a")
    )
    agg = per_record.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("r") + F.col("w")).alias("violations"),
        F.sum("r").alias("reject_violations"),
        F.sum("w").alias("warning_violations"),
        F.count(F.when((F.col("r") > 0) & (F.col("w") == 0), 1)).alias("reject_only"),
        F.count(F.when((F.col("r") > 0) & (F.col("w") > 0), 1)).alias("both"),
        F.count(F.when((F.col("r") == 0) & (F.col("w") > 0), 1)).alias("warning_only"),
        F.count(F.when((F.col("r") == 0) & (F.col("w") == 0), 1)).alias("clean"),
        F.sum("a").alias("audit_rows"),
    )
    return agg.select(
        F.lit(run.run_id).alias("RunID"),
        "records",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("violations", "reject_violations", "warning_violations")],
        "reject_only",
        "both",
        "warning_only",
        "clean",
        F.coalesce(F.col("audit_rows"), F.lit(0)).cast("long").alias("audit_rows"),
        (F.col("warning_only") + F.col("clean")).alias("accepted"),
    )
