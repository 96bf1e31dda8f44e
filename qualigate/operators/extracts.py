"""Judge extract files as a whole, and draft checks for a table without any."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualigate.functions.expressions import quoted, sorted_tokens
from qualigate.schemas import REJECT, WARNING

# Days of earlier files that a file is compared with.
COMPARED_DAYS = 90
# Lines of one file whose numbers are compared within one task.
_BLOCK_LINES = 100_000
_GAP = "array<struct<first:bigint,last:bigint>>"


def missing_lines(records: DataFrame) -> DataFrame:
    """`gaps` of each `src_file`: the line numbers from 2 (line 1 is the header)
    to its highest that no record has, as ranges.

    Numbers are compared within blocks of lines first and then from block to
    block, so that one large file is spread over many tasks."""
    lines = records.where("src_line >= 2").select("src_file", F.col("src_line").cast("long").alias("line")).distinct()
    lines = lines.withColumn("block", F.floor(F.col("line") / _BLOCK_LINES))
    in_block = Window.partitionBy("src_file", "block").orderBy("line")
    blocks = lines.groupBy("src_file", "block").agg(F.min("line").alias("line"), F.max("line").alias("top"))
    between = Window.partitionBy("src_file").orderBy("block")
    steps = lines.select("src_file", F.lag("line").over(in_block).alias("before"), "line").where("before IS NOT NULL")
    steps = steps.unionByName(blocks.select("src_file", F.lag("top", 1, 1).over(between).alias("before"), "line"))
    gap = F.struct((F.col("before") + 1).alias("first"), (F.col("line") - 1).alias("last"))
    return steps.where("line > before + 1").groupBy("src_file").agg(F.sort_array(F.collect_list(gap)).alias("gaps"), F.sum(F.expr("line - before - 1")).alias("missing_lines"))


def judge_files(records: DataFrame, attributes: Sequence[str], table_name: str) -> DataFrame:
    """One row for each extract file: its lines, the lines that never arrived,
    and `alarms`, the attributes that are missing far more often than in the
    files of the `COMPARED_DAYS` days before it (by over three standard
    deviations of the number to expect)."""
    names = [f"_dq_m{i}" for i in range(len(attributes))]
    missing = [F.count(F.when(quoted(a).isNull(), 1)).alias(n) for a, n in zip(attributes, names)]
    day = F.date_from_unix_date(F.floor(F.min(F.unix_micros("extract_ts")) / 86_400_000_000).cast("int"))
    files = records.groupBy("src_file").agg(day.alias("extract_day"), F.count("*").alias("lines"), *missing)
    # One row for each day.
    days = files.groupBy("extract_day").agg(F.sum("lines").alias("_dq_lines"), *[F.sum(n).alias(n) for n in names])
    past = Window.orderBy(F.unix_date("extract_day")).rangeBetween(-COMPARED_DAYS, -1)
    days = days.select("extract_day", *[F.sum(n).over(past).alias(f"{n}_past") for n in names], F.sum("_dq_lines").over(past).alias("_dq_past"))
    known = files.join(days, "extract_day").join(missing_lines(records), "src_file", "left")
    alarms = []
    for attribute, name in zip(attributes, names):
        # m > n p + 3 sqrt(n p (1 - p)) with p = M / N, multiplied by N.
        m, n, past_m, past_n = (F.col(c).cast("double") for c in (name, "lines", f"{name}_past", "_dq_past"))
        excess = m * past_n - n * past_m
        alarms.append(F.when((excess > 0) & (excess * excess > 9 * n * past_m * (past_n - past_m)), F.lit(attribute)))
    return known.select(
        F.lit(table_name).alias("table_name"),
        "src_file",
        "extract_day",
        "lines",
        F.coalesce("missing_lines", F.lit(0)).cast("long").alias("missing_lines"),
        F.coalesce("gaps", F.array().cast(_GAP)).alias("gaps"),
        sorted_tokens(alarms).alias("alarms"),
    )


def draft_severities(records: DataFrame, attributes: Sequence[str], reject_percent: int = 5, warning_percent: int = 20) -> DataFrame:
    """A severity for each attribute by how often `records` lack it: `Reject` up
    to `reject_percent`, `Warning` up to `warning_percent`, else none."""
    counts = records.agg(F.count("*").alias("lines"), *[F.count(F.when(quoted(a).isNull(), 1)).alias(f"m{i}") for i, a in enumerate(attributes)])
    each = F.explode(F.array(*[F.struct(F.lit(a).alias("Attribute_Name"), F.col(f"m{i}").alias("missing")) for i, a in enumerate(attributes)])).alias("a")
    rows = counts.select("lines", each).select("a.Attribute_Name", F.col("lines").alias("lines_before"), F.col("a.missing").alias("missing_before"))
    within = lambda percent: (F.col("lines_before") > 0) & (F.col("missing_before") * 100 <= F.col("lines_before") * percent)
    action = F.when(within(reject_percent), REJECT).when(within(warning_percent), WARNING)
    return rows.select("Attribute_Name", action.alias("Action"), "lines_before", "missing_before")


def drafted_bindings(severities: DataFrame, table_label: str) -> DataFrame:
    """Not-null bindings of the attributes that have a severity, Rejects first."""
    none = F.lit(None).cast("string")
    return severities.where("Action IS NOT NULL").select(
        none.alias("Data_Source_Name"),
        none.alias("Application_Name"),
        F.lit(table_label).alias("Table_Name"),
        "Attribute_Name",
        F.lit("DQ6").alias("Rules_Applicable"),
        "Action",
        F.when(F.col("Action") == REJECT, "1").otherwise("2").alias("Priority"),
    )
