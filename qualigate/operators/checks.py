"""The check plan: applicable bindings turned into Column expressions.

Bindings are collected once (they are configuration, bounded by a limit that
is checked) and compiled into expressions over the record columns. Every
check looks at one row only, so violations, the audit and the accepted and
rejected records are all projections and filters of one scan of the
records: no shuffle, and Catalyst prunes the scan to the key and the checked
columns.

Violations carry the lineage labels of their binding. Each failing cell
yields a small (check id, error value) pair inside the scan; the labels are
attached by a broadcast join with the compiled binding table, which holds
only the bindings of the checked table's columns.
"""

from __future__ import annotations

import functools
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualigate.functions.expressions import (
    attribute_token,
    balanced_or,
    balanced_sum,
    quoted,
    render_list,
    sorted_tokens,
    sql_name,
    trim_spaces,
)
from qualigate.functions.rules import DEFAULT_RULES, RuleSet, legacy_message
from qualigate.operators.bindings import project_bindings, rule_codes
from qualigate.schemas import (
    AUDIT_COLUMNS,
    BINDING_COLUMNS,
    AUDIT_SCHEMA,
    REJECT,
    SEVERITIES,
    VIOLATION_COLUMNS,
    VIOLATION_SCHEMA,
    WARNING,
)

log = logging.getLogger(__name__)

# More bindings than this for one table are reported as a likely mistake.
MANY_BINDINGS = 100_000

# Checks packed into one 64-bit number.
WORD_BITS = 60


@dataclass(frozen=True)
class RunStamp:
    """Identity of one check run: its id and its time as report text."""

    run_id: str
    run_time: str

    @staticmethod
    def now(spark: SparkSession, run_id: str | None = None) -> RunStamp:
        """A run named after the Spark application, timed once, in UTC."""
        rid = run_id or spark.sparkContext.applicationId
        return RunStamp(rid, datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S"))


@dataclass(frozen=True)
class BoundRule:
    """One usable (binding, enforced rule code) pair."""

    check_id: int
    attribute: str
    code: str
    data_source: str | None
    application: str | None
    table: str | None
    action: str
    severity: str
    priority: str | None


class CheckPlan:
    """Compiled bindings for one record table."""

    def __init__(
        self,
        spark: SparkSession,
        bound: Sequence[BoundRule],
        governed: Sequence[str],
        rules: RuleSet = DEFAULT_RULES,
        compat: bool = False,
    ):
        self.spark = spark
        self.bound = list(bound)
        self.governed = sorted(set(governed))
        self.rules = rules
        self.compat = compat
        # One check per distinct (attribute, code): a cell is tested once even
        # when several bindings share it.
        self.checks: dict[int, tuple[str, str]] = {}
        for b in self.bound:
            self.checks.setdefault(b.check_id, (b.attribute, b.code))
        # Each check's predicate is built once and shared by every expression
        # that uses it (building Columns costs a call into the JVM each).
        self._fails: dict[int, Column] = {}

    # ---------------------------------------------------------------- build
    @staticmethod
    def build(
        bindings: DataFrame,
        columns: Sequence[str],
        rules: RuleSet = DEFAULT_RULES,
        table_label: str | None = None,
        compat: bool = False,
    ) -> CheckPlan:
        """Compile the bindings that apply to a table with `columns`.

        A binding applies when its Attribute_Name equals a column exactly.
        With `table_label`, only bindings of that Table_Name apply. Bindings
        with an unknown action or rule code are skipped with a warning.
        """
        names = set(columns)
        applicable = project_bindings(bindings)
        if table_label is not None:
            applicable = applicable.where(F.col("Table_Name") == F.lit(table_label))
        # Bindings of other tables' columns stay in Spark; what is collected
        # grows with this table's own configuration alone.
        rows = (
            applicable.where(F.col("Attribute_Name").isin(sorted(names)))
            .distinct()
            .select(
                "*",
                trim_spaces("Action").alias("_dq_severity"),
                rule_codes(F.col("Rules_Applicable")).alias("_dq_codes"),
            )
            .collect()
        )
        if len(rows) > MANY_BINDINGS:
            log.warning("%d bindings apply to one table; is this configuration?", len(rows))
        # A fixed order gives the same check ids on every run.
        rows.sort(key=lambda r: tuple((r[c] is None, r[c] or "") for c in BINDING_COLUMNS))
        governed = {r["Attribute_Name"] for r in rows}
        check_ids: dict[tuple[str, str], int] = {}
        bound: list[BoundRule] = []
        for r in rows:
            severity = r["_dq_severity"]
            if severity not in SEVERITIES:
                log.warning("skipping binding with unknown action %r: %s", r["Action"], tuple(r)[:7])
                continue
            if not r["_dq_codes"]:
                log.warning("skipping binding without rule codes: %s", tuple(r)[:7])
            for code in r["_dq_codes"]:
                if rules.get(code) is None:
                    if not rules.knows(code):
                        log.warning("skipping unknown rule code %r: %s", code, tuple(r)[:7])
                    continue
                cid = check_ids.setdefault((r["Attribute_Name"], code), len(check_ids))
                bound.append(
                    BoundRule(
                        cid,
                        r["Attribute_Name"],
                        code,
                        r["Data_Source_Name"],
                        r["Application_Name"],
                        r["Table_Name"],
                        r["Action"],
                        severity,
                        r["Priority"],
                    )
                )
        return CheckPlan(bindings.sparkSession, bound, governed, rules, compat)

    # ------------------------------------------------------ row expressions
    def fails(self, check_id: int) -> Column:
        """True where the record breaks this check; never NULL."""
        if check_id not in self._fails:
            attribute, code = self.checks[check_id]
            rule = self.rules.get(code)
            predicate = rule.fails(quoted(attribute))
            self._fails[check_id] = predicate if rule.never_null else F.coalesce(predicate, F.lit(False))
        return self._fails[check_id]

    def _bound(self, severity: str | None = None, table: object = ...) -> list[BoundRule]:
        return [
            b
            for b in self.bound
            if (severity is None or b.severity == severity) and (table is ... or b.table == table)
        ]

    def any_failure(self, severity: str | None = None) -> Column:
        """True where the record has at least one violation (of a severity)."""
        ids = sorted({b.check_id for b in self._bound(severity)})
        return balanced_or([self.fails(i) for i in ids])

    def label_failure_count(self) -> Column:
        """Number of Table_Name labels under which the record has a violation,
        which is its number of audit rows."""
        flags = []
        for label in self.labels:
            ids = sorted({b.check_id for b in self._bound(table=label)})
            flags.append(F.when(balanced_or([self.fails(i) for i in ids]), 1).otherwise(0).cast("long"))
        return balanced_sum(flags)

    def severity_cells(self) -> Column:
        """Per record, an array with one struct per (attribute, severity) it
        violates: the attribute, the severity and the number of violation rows
        behind it. Empty when the record is clean."""
        pairs = sorted({(b.attribute, b.severity) for b in self.bound})
        cells = []
        for attribute, severity in pairs:
            n = balanced_sum(
                [
                    F.when(self.fails(b.check_id), 1).otherwise(0).cast("long")
                    for b in self.bound
                    if (b.attribute, b.severity) == (attribute, severity)
                ]
            )
            cells.append(
                F.when(
                    n > 0,
                    F.struct(F.lit(attribute).alias("Attribute_Name"), F.lit(severity).alias("severity"), n.alias("n")),
                )
            )
        if not cells:
            return F.array().cast("array<struct<Attribute_Name:string,severity:string,n:bigint>>")
        return F.array(*cells)

    def violation_count(self, severity: str | None = None) -> Column:
        """Number of violation rows the record yields (of a severity)."""
        per_check: dict[int, int] = defaultdict(int)
        for b in self._bound(severity):
            per_check[b.check_id] += 1
        return balanced_sum(
            [F.when(self.fails(i), F.lit(n)).otherwise(F.lit(0)).cast("long") for i, n in sorted(per_check.items())]
        )

    def failing_attributes(self, severity: str | None = None) -> Column:
        """Distinct names of attributes with a violation, ascending."""
        ids = sorted({b.check_id for b in self._bound(severity)})
        return sorted_tokens([F.when(self.fails(i), F.lit(self.checks[i][0])) for i in ids])

    def passed_tokens(self) -> Column:
        """`name:value` of every governed attribute holding a value, ascending;
        NULL when there is none."""
        arr = sorted_tokens(
            [F.when(quoted(a).isNotNull(), attribute_token(a, quoted(a))) for a in self.governed]
        )
        return F.when(F.size(arr) > 0, arr)

    def governed_count(self) -> Column:
        """Number of governed attributes, as a column."""
        return F.lit(len(self.governed)).cast("long")

    def filled_count(self) -> Column:
        """Number of governed attributes holding a value in the record."""
        return balanced_sum(
            [F.when(quoted(a).isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long") for a in self.governed]
        )

    def _token(self, check_id: int) -> Column:
        attribute, code = self.checks[check_id]
        rule = self.rules.get(code)
        if rule.constant_error_value is not None:
            return F.lit(f"{attribute}:{rule.constant_error_value}")
        return attribute_token(attribute, rule.error_value(quoted(attribute)))

    @property
    def labels(self) -> list[str | None]:
        """Table_Name labels of the bound rules, NULL first."""
        seen: dict[str | None, None] = {}
        for b in self.bound:
            seen.setdefault(b.table, None)
        return sorted(seen, key=lambda t: (t is not None, t or ""))

    def label_groups(self) -> Column:
        """Per record, one struct per Table_Name label with a violation:
        rendered rejected and warned tokens and the warning rule codes."""
        groups = []
        for label in self.labels:
            rej_ids = sorted({b.check_id for b in self._bound(REJECT, label)})
            warn = self._bound(WARNING, label)
            warn_ids = sorted({b.check_id for b in warn})
            rejected = sorted_tokens([F.when(self.fails(i), self._token(i)) for i in rej_ids])
            warned = sorted_tokens([F.when(self.fails(i), self._token(i)) for i in warn_ids])
            codes = sorted_tokens(
                [F.when(self.fails(i), F.lit(self.checks[i][1])) for i in warn_ids]
            )
            groups.append(
                F.when(
                    (F.size(rejected) + F.size(warned)) > 0,
                    F.struct(
                        F.lit(label).cast("string").alias("table_name"),
                        render_list(rejected).alias("Rejected_attributes"),
                        render_list(warned).alias("Warning_attributes"),
                        F.when(F.size(codes) > 0, F.array_join(codes, "|")).alias("inComingRule"),
                    ),
                )
            )
        return F.array(*groups)

    # ------------------------------------------------------------ tables
    def binding_table(self, run: RunStamp) -> DataFrame:
        """The compiled bindings, one row per bound rule, keyed by check id."""
        rows = []
        for b in self.bound:
            rule = self.rules.get(b.code)
            msg = legacy_message(b.attribute, b.severity) if self.compat else rule.message(b.attribute)
            rows.append(
                (
                    b.check_id,
                    rule.constant_error_value,
                    run.run_id,
                    b.data_source,
                    b.application,
                    b.table,
                    b.attribute,
                    b.code,
                    rule.error_code,
                    b.action,
                    msg,
                    run.run_time,
                    b.priority,
                )
            )
        schema = (
            "_dq_check int, ErrVal string, RunID string, Data_Source_Name string, Application_Name string, "
            "Table_Name string, Attribute_Name string, inComingRule string, ErrCd string, "
            "Action string, ErrMsg string, Run_Timestamp string, Priority string"
        )
        return self.spark.createDataFrame(rows, schema)

    def _failure_words(self) -> list[Column]:
        """The failed checks of a record as numbers of `WORD_BITS` bits each;
        bit b of number w stands for check w * `WORD_BITS` + b."""
        words = []
        for start in range(0, len(self.checks), WORD_BITS):
            group = [(i, *self.checks[i]) for i in range(start, min(start + WORD_BITS, len(self.checks)))]
            as_sql = [self.rules.get(code).fails_sql for _, _, code in group]
            if all(as_sql):
                # One expression for the whole number: building it costs one
                # call into the JVM instead of several per check.
                bits = [f"IF({fails(sql_name(a))}, {1 << (i - start)}L, 0L)" for fails, (i, a, _) in zip(as_sql, group)]
                words.append(F.expr(" | ".join(bits)))
            else:
                bits = [F.when(self.fails(i), F.lit(1 << (i - start))).otherwise(F.lit(0)).cast("long") for i, _, _ in group]
                words.append(functools.reduce(Column.bitwiseOR, bits))
        return words

    def _failed_checks(self, records: DataFrame, key: Column) -> DataFrame:
        """`Primary_key_val` and `_dq_check` of each failed check, in one scan.

        Few columns leave the scan however wide the table is, and records
        without a failure are dropped before any row is multiplied."""
        words = self._failure_words()
        # Each number is used twice, so Spark computes it in a method of its
        # own; a single method for all checks would be too long to compile.
        pairs = [F.struct((w != 0).alias("some"), w.alias("bits")).alias(f"_dq_w{i}") for i, w in enumerate(words)]
        packed = records.select(key, *pairs)
        some = packed.select("Primary_key_val", F.posexplode(F.array(*packed.columns[1:])).alias("_dq_w", "_dq_p")).where("_dq_p.some")
        each = F.expr("explode(array(" + ", ".join(f"IF(_dq_p.bits & {1 << b}L <> 0, {b}, NULL)" for b in range(min(WORD_BITS, len(self.checks)))) + "))")
        failed = some.select("Primary_key_val", "_dq_w", each.alias("_dq_b")).where("_dq_b IS NOT NULL")
        return failed.select("Primary_key_val", (F.col("_dq_w") * WORD_BITS + F.col("_dq_b")).alias("_dq_check"))

    def _failed_checks_with_values(self, records: DataFrame, key: Column) -> DataFrame:
        """The same with `_dq_value`, the error value taken from the record."""
        cells = []
        for i, (attribute, code) in sorted(self.checks.items()):
            value = self.rules.get(code).error_value(quoted(attribute)).cast("string")
            cells.append(F.when(self.fails(i), F.struct(F.lit(i).alias("c"), value.alias("v"))))
        failed = records.select(key, F.explode(F.array(*cells)).alias("_dq_f")).where("_dq_f IS NOT NULL")
        return failed.select("Primary_key_val", F.col("_dq_f.c").alias("_dq_check"), F.col("_dq_f.v").alias("_dq_value"))

    def violations(self, records: DataFrame, key: str, run: RunStamp) -> DataFrame:
        """One row per (record, distinct usable binding, rule) that fails.

        One scan of the records yields the id of each failed check (and its
        error value when that depends on the data), whatever the number of
        columns; the compiled binding table, broadcast, then fans each check out
        to its bindings.
        """
        if not self.bound:
            # Empty, but still a projection of the records, which may be a stream.
            nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in VIOLATION_SCHEMA.fields]
            return records.where(F.lit(False)).select(*nothing)
        constant = all(self.rules.get(code).constant_error_value is not None for _, code in self.checks.values())
        key_col = quoted(key).cast("long").alias("Primary_key_val")
        failing = self._failed_checks(records, key_col) if constant else self._failed_checks_with_values(records, key_col)
        # The compiled table holds this table's configuration, not its data.
        table = F.broadcast(self.binding_table(run))
        joined = failing.join(table, "_dq_check")
        if not constant:
            joined = joined.withColumn("ErrVal", F.coalesce(F.col("_dq_value"), F.col("ErrVal")))
        return joined.select(*VIOLATION_COLUMNS)

    def audit(self, records: DataFrame, key: str, run: RunStamp, ordered: bool = False) -> DataFrame:
        """One audit row per offending record and Table_Name label, computed
        inside the scan of the records.

        ordered: rows by key, then label. The offending records are sorted
        before the audit columns are built, so the sort's sampling pass reads
        only the filtered records and the audit is computed once."""
        if not self.bound:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        offending = records.where(self.any_failure())
        if ordered:
            offending = offending.orderBy(quoted(key).cast("long"))
        return (
            offending
            .select(
                quoted(key).cast("long").alias("primary_key_val"),
                render_list(F.coalesce(self.passed_tokens(), F.array().cast("array<string>"))).alias(
                    "Pass_attribute"
                ),
                F.explode(self.label_groups()).alias("_dq_g"),
            )
            .where(F.col("_dq_g").isNotNull())
            .select(
                F.lit(run.run_id).alias("RunId"),
                F.col("_dq_g.table_name").alias("table_name"),
                "primary_key_val",
                F.col("_dq_g.Rejected_attributes").alias("Rejected_attributes"),
                "Pass_attribute",
                F.col("_dq_g.Warning_attributes").alias("Warning_attributes"),
                F.col("_dq_g.inComingRule").alias("inComingRule"),
            )
            .select(*AUDIT_COLUMNS)
        )
