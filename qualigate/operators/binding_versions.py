"""Published versions of the configuration: what changed between two of them,
which records a change affects, and which version was in force for a record.

A version is all rows with one `published_at`. Only the publication times and
the bindings of the checked table's own columns reach the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualigate.functions.expressions import quoted, trim_spaces
from qualigate.functions.rules import DEFAULT_RULES, RuleSet
from qualigate.operators.bindings import distinct_bindings, rule_codes
from qualigate.operators.checks import CheckPlan, RunStamp
from qualigate.schemas import BINDING_COLUMNS, REJECT, VIOLATION_COLUMNS

# Bindings of one attribute of one table.
SUBJECT = ("Data_Source_Name", "Application_Name", "Table_Name", "Attribute_Name")


def publication_times(versions: DataFrame) -> list[int]:
    """Publication times in microseconds since the epoch, newest first."""
    times = versions.select(F.unix_micros("published_at").alias("t")).where("t IS NOT NULL").distinct()
    return sorted((r["t"] for r in times.collect()), reverse=True)


def _time(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def version(versions: DataFrame, published: int | datetime | None) -> DataFrame:
    """The bindings of one version; none for None."""
    if published is None:
        rows = versions.where(F.lit(False))
    else:
        at = _time(published) if isinstance(published, int) else F.lit(published)
        rows = versions.where(F.col("published_at") == at)
    return rows.select(*BINDING_COLUMNS)


def latest_two(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The bindings of the newest version and of the one before it."""
    new, old = [*publication_times(versions), None, None][:2]
    return version(versions, new), version(versions, old)


def binding_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Distinct bindings that only one version has: `changed` when both
    versions have such a binding for the same labels and attribute, otherwise
    `added` or `removed`. Columns are compared exactly; NULL equals NULL."""
    both = distinct_bindings(new).withColumn("in_new", F.lit(True)).unionAll(
        distinct_bindings(old).withColumn("in_new", F.lit(False))
    )
    single = both.groupBy(*BINDING_COLUMNS).agg(F.count("*").alias("_dq_n"), F.max("in_new").alias("in_new")).where("_dq_n = 1")
    subject = Window.partitionBy(*SUBJECT)
    changed = F.max("in_new").over(subject) != F.min("in_new").over(subject)
    change = F.when(changed, "changed").when(F.col("in_new"), "added").otherwise("removed")
    return single.select(*BINDING_COLUMNS, "in_new", change.alias("change"))


def _outcome(plan: CheckPlan) -> Column:
    return F.when(plan.any_failure(REJECT), "rejected").when(plan.any_failure(), "warned").otherwise("clean")


def change_impact(records: DataFrame, new: DataFrame, old: DataFrame, key: str = "rec_id", rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Records whose outcome (rejected, warned or clean) differs under two sets
    of bindings, with the attributes that reject them. Both are judged in one
    scan of the records."""
    now, before = (CheckPlan.build(b, records.columns, rules) for b in (new, old))
    return records.select(
        quoted(key).cast("long").alias("rec_id"),
        _outcome(before).alias("old_outcome"),
        _outcome(now).alias("new_outcome"),
        before.failing_attributes(REJECT).cast("array<string>").alias("old_reject_attributes"),
        now.failing_attributes(REJECT).cast("array<string>").alias("new_reject_attributes"),
    ).where("old_outcome != new_outcome")


def newest_by(arrived: Column, times: list[int]) -> Column:
    """The newest of `times` (ascending microseconds) that is not after
    `arrived`, or NULL. The list is halved, so thousands of times cost a dozen
    comparisons for each record."""
    known = F.lit(times).cast("array<bigint>")
    steps = F.lit([1 << b for b in reversed(range(len(times).bit_length()))]).cast("array<int>")
    micros = F.unix_micros(arrived)
    passed = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(known, n + step - 1) <= micros, n + step).otherwise(n))
    return F.timestamp_micros(F.get(known, passed - 1))


def violations_in_force(
    records: DataFrame,
    versions: DataFrame,
    run: RunStamp,
    key: str = "rec_id",
    arrived: str = "loaded_at",
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Violations of each record under the newest version published by the time
    it arrived, with that version's `published_at`.

    The checks of all versions run in one scan. Each failing cell then meets
    the bindings of its record's version; a record older than every version
    has none. Unusable bindings are skipped with a warning."""
    own = versions.where(F.col("Attribute_Name").isin(records.columns))
    plan = CheckPlan.build(own, records.columns, rules)
    times = publication_times(versions)
    if not plan.bound:
        return plan.violations(records, key, run).withColumn("published_at", F.lit(None).cast("timestamp"))
    in_force = newest_by(quoted(arrived), times[::-1])
    cells = []
    for check, (attribute, code) in sorted(plan.checks.items()):
        rule = rules.get(code)
        value = F.lit(rule.constant_error_value) if rule.constant_error_value is not None else rule.error_value(quoted(attribute)).cast("string")
        cells.append(F.when(plan.fails(check), F.struct(F.lit(check).alias("check"), value.alias("ErrVal"))))
    failing = (
        records.select(quoted(key).cast("long").alias("Primary_key_val"), in_force.alias("published_at"), F.explode(F.array(*cells)).alias("_dq_f"))
        .where("_dq_f IS NOT NULL AND published_at IS NOT NULL")
        .select("Primary_key_val", "published_at", "_dq_f.*")
    )
    checks = records.sparkSession.createDataFrame(
        [(c, a, code, rules.get(code).error_code, rules.get(code).message(a)) for c, (a, code) in plan.checks.items()],
        "check int, Attribute_Name string, inComingRule string, ErrCd string, ErrMsg string",
    )
    bound = (
        own.select("published_at", *BINDING_COLUMNS)
        .distinct()
        .where(trim_spaces("Action").isin(sorted({b.severity for b in plan.bound})))
        .withColumn("inComingRule", F.explode(rule_codes(F.col("Rules_Applicable"))))
        .join(F.broadcast(checks), ["Attribute_Name", "inComingRule"])
    )
    stamped = failing.join(bound, ["published_at", "check"]).withColumns({"RunID": F.lit(run.run_id), "Run_Timestamp": F.lit(run.run_time)})
    return stamped.select(*VIOLATION_COLUMNS, "published_at")
