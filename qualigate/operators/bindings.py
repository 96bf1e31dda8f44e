"""Bindings: the configuration that ties rule codes, a severity and a priority
to the attributes of a table.

Everything here is a DataFrame transformation over the bindings table. The
table is configuration (one row per attribute and rule set), so its size
follows the number of governed columns, never the data volume.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qualigate.functions.expressions import priority_number, trim_spaces
from qualigate.functions.rules import DEFAULT_RULES, RuleSet
from qualigate.schemas import BINDING_COLUMNS, SEVERITIES

log = logging.getLogger(__name__)


def project_bindings(bindings: DataFrame) -> DataFrame:
    """Keep the seven binding columns, as text, in their standard order."""
    return bindings.select(*[F.col(c).cast("string").alias(c) for c in BINDING_COLUMNS])


def distinct_bindings(bindings: DataFrame) -> DataFrame:
    """One row per distinct binding (NULL equals NULL); extra columns ignored."""
    return project_bindings(bindings).distinct()


def rule_codes(rules_applicable: Column) -> Column:
    """Split a pipe-separated rule list into distinct trimmed codes.

    Blank pieces are dropped and case is kept; a NULL list gives an empty array.
    """
    pieces = F.transform(F.split(F.coalesce(rules_applicable, F.lit("")), r"\|"), trim_spaces)
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def normalized_bindings(bindings: DataFrame) -> DataFrame:
    """Distinct bindings with the trimmed action and numeric priority used for
    ordering, ordered by that priority (NULL last), then the priority text."""
    return (
        distinct_bindings(bindings)
        .withColumn("action_trimmed", trim_spaces("Action"))
        .withColumn("priority_num", priority_number("Priority"))
        .orderBy(F.col("priority_num").asc_nulls_last(), F.col("Priority").asc_nulls_last())
    )


def expand_rule_list(bindings: DataFrame) -> DataFrame:
    """One row per distinct binding and rule code in its list."""
    return distinct_bindings(bindings).select(
        *BINDING_COLUMNS, F.explode(rule_codes(F.col("Rules_Applicable"))).alias("rule_code")
    )


def usable_flag(rules: RuleSet = DEFAULT_RULES) -> Column:
    """True for a binding whose trimmed action is a known severity and whose
    rule list holds at least one enforced code."""
    codes = rule_codes(F.col("Rules_Applicable"))
    enforced = F.array(*[F.lit(c) for c in rules.enforced_codes])
    known_action = F.coalesce(trim_spaces("Action").isin(*SEVERITIES), F.lit(False))
    return known_action & F.arrays_overlap(codes, enforced).eqNullSafe(True)


def applicable_bindings(
    bindings: DataFrame,
    columns: Sequence[str],
    rules: RuleSet = DEFAULT_RULES,
    table_label: str | None = None,
) -> DataFrame:
    """Distinct bindings that name one of `columns` exactly (case matters),
    with `usable` marking those that can produce violations.

    Table_Name is only a label; pass `table_label` to keep bindings of that
    label alone.
    """
    df = distinct_bindings(bindings).where(F.col("Attribute_Name").isin(list(columns)))
    if table_label is not None:
        df = df.where(F.col("Table_Name") == F.lit(table_label))
    return df.withColumn("usable", usable_flag(rules))


def binding_issues(
    bindings: DataFrame,
    known_columns: Sequence[str],
    rules: RuleSet = DEFAULT_RULES,
    log_issues: bool = True,
) -> DataFrame:
    """Each binding that a run will skip or misread, with the reason.

    Issues: unknown_column, unknown_action, no_rules, unknown_code, repeated.
    Every issue is also logged as a warning; a run goes on regardless.
    """
    projected = project_bindings(bindings)
    counted = projected.groupBy(*BINDING_COLUMNS).agg(F.count(F.lit(1)).alias("_dq_copies"))
    codes = rule_codes(F.col("Rules_Applicable"))
    known = F.array(*[F.lit(c) for c in sorted(set(rules.rules) | set(rules.no_op))])
    checks = [
        ("unknown_column", ~F.col("Attribute_Name").isin(list(known_columns)) | F.col("Attribute_Name").isNull()),
        ("unknown_action", ~F.coalesce(trim_spaces("Action").isin(*SEVERITIES), F.lit(False))),
        ("no_rules", F.size(codes) == 0),
        ("unknown_code", F.size(F.array_except(codes, known)) > 0),
        ("repeated", F.col("_dq_copies") > 1),
    ]
    flagged = counted.select(
        *BINDING_COLUMNS,
        F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])).alias("issue"),
    ).where(F.col("issue").isNotNull())
    if log_issues:
        # The configuration is small; listing its issues costs one tiny job.
        for row in flagged.collect():
            log.warning("binding %s: %s", row["issue"], tuple(row[c] for c in BINDING_COLUMNS))
    return flagged


def governed_attribute_matrix(bindings: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Per label and attribute: usable Reject and Warning bindings and the most
    urgent (least numeric) priority."""
    usable = distinct_bindings(bindings).where(usable_flag(rules))
    sev = trim_spaces("Action")
    return usable.groupBy("Table_Name", "Attribute_Name").agg(
        F.count(F.when(sev == "Reject", 1)).alias("reject_bindings"),
        F.count(F.when(sev == "Warning", 1)).alias("warning_bindings"),
        F.min(priority_number("Priority")).alias("min_priority"),
    )


def unchecked_columns(
    bindings: DataFrame,
    tables: Mapping[str, Sequence[str]],
    rules: RuleSet = DEFAULT_RULES,
) -> DataFrame:
    """Columns of each table that no usable binding names exactly.

    `tables` maps a table name to its attribute columns. `bindings` counts the
    distinct binding rows naming the column, usable or not.
    """
    spark = bindings.sparkSession
    cols = spark.createDataFrame(
        [(t, c) for t, cs in tables.items() for c in cs], "table_name string, column_name string"
    )
    per_name = (
        distinct_bindings(bindings)
        .groupBy(F.col("Attribute_Name").alias("column_name"))
        .agg(
            F.count(F.lit(1)).alias("bindings"),
            F.max(usable_flag(rules).cast("int")).alias("_dq_usable"),
        )
    )
    return (
        cols.join(per_name, "column_name", "left")
        .where(F.coalesce(F.col("_dq_usable"), F.lit(0)) == 0)
        .select("table_name", "column_name", F.coalesce("bindings", F.lit(0)).alias("bindings"))
    )


def rule_catalog_coverage(
    catalog: DataFrame, bindings: DataFrame, rules: RuleSet = DEFAULT_RULES
) -> DataFrame:
    """Every code of the catalog or of a binding: whether it is catalogued, its
    active flag, how many distinct bindings use it and whether it is enforced."""
    used = expand_rule_list(bindings).groupBy(F.col("rule_code").alias("code")).agg(
        F.count(F.lit(1)).alias("bindings")
    )
    cat = catalog.select(
        F.col("Rule_Code").alias("code"),
        F.lit(True).alias("in_catalog"),
        F.col("Is_Active").cast("string").alias("is_active"),
    )
    enforced = F.col("code").isin(*rules.enforced_codes)
    return cat.join(used, "code", "full").select(
        "code",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        "is_active",
        F.coalesce("bindings", F.lit(0).cast("long")).alias("bindings"),
        F.coalesce(enforced, F.lit(False)).alias("enforced"),
    )


def bindings_for_attribute(bindings: DataFrame, attribute: str) -> DataFrame:
    """Distinct bindings of one attribute (exact name)."""
    return distinct_bindings(bindings).where(F.col("Attribute_Name") == F.lit(attribute))
