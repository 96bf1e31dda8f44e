"""Quality breakdowns of one check run: per record, per source file, per
application id and per owner, plus the long form of governed cells.

Per-record measures come from the check plan inside the scan; breakdowns are
aggregations whose partial (map-side) step collapses hot keys such as a
placeholder id before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualigate.functions.expressions import balanced_or, balanced_sum, quoted, trim_spaces
from qualigate.operators.checks import CheckPlan
from qualigate.operators.profiles import delay_seconds
from qualigate.schemas import REJECT, WARNING


def missing_cells(attributes: Sequence[str]) -> Column:
    """Number of SQL NULL cells among `attributes` in a row."""
    return balanced_sum([F.when(quoted(a).isNull(), 1).otherwise(0).cast("long") for a in attributes])


def unpivot_governed_cells(plan: CheckPlan, records: DataFrame, key: str = "rec_id") -> DataFrame:
    """One row per record and governed attribute that holds a value."""
    if not plan.governed:
        return records.sparkSession.createDataFrame(
            [], "rec_id long, Attribute_Name string, value string, token string"
        )
    long = records.select(
        quoted(key).cast("long").alias("rec_id"), *[quoted(a).cast("string").alias(a) for a in plan.governed]
    ).unpivot("rec_id", plan.governed, "Attribute_Name", "value")
    return long.where(F.col("value").isNotNull()).select(
        "rec_id",
        "Attribute_Name",
        "value",
        F.concat(F.col("Attribute_Name"), F.lit(":"), F.col("value")).alias("token"),
    )


def fully_empty_records(plan: CheckPlan, records: DataFrame, key: str = "rec_id") -> DataFrame:
    """Records in which every governed attribute is NULL."""
    if not plan.governed:
        return records.sparkSession.createDataFrame(
            [], "rec_id long, src_file string, src_line long, governed long"
        )
    any_value = balanced_or([quoted(a).isNotNull() for a in plan.governed])
    return records.where(~any_value).select(
        quoted(key).cast("long").alias("rec_id"), "src_file", "src_line", plan.governed_count().alias("governed")
    )


def violations_per_record_histogram(plan: CheckPlan, records: DataFrame) -> DataFrame:
    """How many records carry 0, 1, 2... violations."""
    return records.groupBy(plan.violation_count().alias("violations")).agg(
        F.count(F.lit(1)).alias("records")
    )


def top_offending_records(plan: CheckPlan, records: DataFrame, n: int = 100, key: str = "rec_id") -> DataFrame:
    """The `n` records with most violations (ties by key); a per-partition
    top-n then a merge of at most n rows per partition."""
    counted = records.select(
        quoted(key).cast("long").alias("rec_id"),
        plan.violation_count().alias("violations"),
        plan.violation_count(REJECT).alias("rejects"),
        "src_file",
        "src_line",
    ).where(F.col("violations") > 0)
    top = counted.orderBy(F.col("violations").desc(), F.col("rec_id").asc()).limit(n)
    # At most n rows remain, so a window without partitioning is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("violations").desc(), F.col("rec_id").asc()))
    return top.select(rank.cast("long").alias("rank"), "rec_id", "violations", "rejects", "src_file", "src_line")


def top_offending_source_files(plan: CheckPlan, records: DataFrame, n: int = 20) -> DataFrame:
    """The `n` extract files with the highest share of rejected lines."""
    per_file = records.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(plan.any_failure(REJECT), 1)).alias("rejected"),
    ).withColumn("reject_share", F.col("rejected").cast("double") / F.col("lines"))
    order = [F.col("reject_share").desc(), F.col("lines").desc(), F.col("src_file").asc_nulls_first()]
    top = per_file.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("long").alias("rank"), "src_file", "lines", "rejected", "reject_share")


def quality_by_app_id(plan: CheckPlan, records: DataFrame, attributes: Sequence[str], id_column: str = "AppID") -> DataFrame:
    """Lines, rejected, warning-only and missing cells per trimmed id."""
    rej = plan.any_failure(REJECT)
    warn = plan.any_failure(WARNING)
    return records.groupBy(trim_spaces(quoted(id_column)).alias("app_key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(rej, 1)).alias("rejected"),
        F.count(F.when(~rej & warn, 1)).alias("warned_only"),
        F.sum(missing_cells(attributes)).cast("long").alias("missing_cells"),
    )


def completeness_by_owner(plan: CheckPlan, records: DataFrame, attributes: Sequence[str], owner: str = "AppOwner") -> DataFrame:
    """Lines, missing cells and rejected lines per owner exactly as stored."""
    rej = plan.any_failure(REJECT)
    return (
        records.groupBy(quoted(owner).alias(owner))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(missing_cells(attributes)).cast("long").alias("missing_cells"),
            F.count(F.when(rej, 1)).alias("rejected"),
        )
        .withColumn("reject_share", F.col("rejected").cast("double") / F.col("lines"))
    )


def late_loaded_lines(plan: CheckPlan, records: DataFrame, max_delay_hours: int = 24, key: str = "rec_id") -> DataFrame:
    """Lines loaded more than `max_delay_hours` after their extract time."""
    delay_micros = F.unix_micros("loaded_at") - F.unix_micros("extract_ts")
    return records.where(delay_micros > F.lit(max_delay_hours * 3600 * 1_000_000)).select(
        quoted(key).cast("long").alias("rec_id"),
        "src_file",
        delay_seconds(F.col("extract_ts"), F.col("loaded_at")).alias("delay_seconds"),
        plan.any_failure(REJECT).alias("rejected"),
    )


