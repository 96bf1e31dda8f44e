"""What became of rejected records, and what accepted records still lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualigate.functions.expressions import quoted
from qualigate.operators.checks import CheckPlan
from qualigate.operators.master import app_key
from qualigate.schemas import REJECT

_DAY = 86_400_000_000


def hosts_without_accepted_app(hosts: DataFrame, app_plan: CheckPlan, apps: DataFrame, id_column: str = "AppID") -> DataFrame:
    """Host records whose application has no accepted record, with the reason:
    `no_id`, `app_rejected` (all its records are rejected) or `app_unknown`."""
    backing = (
        apps.select(app_key(id_column).alias("app_key"), (~app_plan.any_failure(REJECT)).alias("_dq_ok"))
        .where("app_key != ''")
        .groupBy("app_key")
        .agg(F.max("_dq_ok").alias("_dq_ok"))
    )
    keyed = hosts.select("rec_id", "HostName", app_key(id_column).alias("app_key"))
    reason = (
        F.when(F.coalesce(F.col("app_key"), F.lit("")) == "", "no_id")
        .when(F.col("_dq_ok").isNull(), "app_unknown")
        .when(~F.col("_dq_ok"), "app_rejected")
    )
    return keyed.join(backing, "app_key", "left").select("rec_id", "HostName", "app_key", reason.alias("reason")).where("reason IS NOT NULL")


def rejected_record_repairs(plan: CheckPlan, records: DataFrame, id_column: str = "AppID") -> DataFrame:
    """Each rejected record with the first accepted record of its application
    that was extracted later, and the whole seconds in between.

    The search runs within each day of an application first and then over the
    first accepted record of each of its days, so that an application with a
    large share of all records is spread over many tasks."""
    micros = F.unix_micros("extract_ts")
    rejected = plan.any_failure(REJECT)
    keyed = app_key(id_column)
    fix = F.struct(micros.alias("at"), F.col("loaded_at"), F.col("rec_id"))
    rows = records.select(
        quoted("rec_id"),
        keyed.alias("app_key"),
        "extract_ts",
        micros.alias("_dq_at"),
        F.floor(micros / _DAY).alias("_dq_day"),
        rejected.alias("_dq_rejected"),
        F.when(~rejected & (keyed != ""), fix).alias("_dq_fix"),
    )
    # Newest first, so that the frame of later records grows row by row.
    later = Window.partitionBy("app_key", "_dq_day").orderBy(F.col("_dq_at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    same_day = rows.withColumn("_dq_same_day", F.min("_dq_fix").over(later)).where("_dq_rejected")
    later_days = Window.partitionBy("app_key").orderBy(F.col("_dq_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        rows.where("app_key != ''")
        .groupBy("app_key", "_dq_day")
        .agg(F.min("_dq_fix").alias("_dq_first"))
        .select("app_key", "_dq_day", F.min("_dq_first").over(later_days).alias("_dq_later_day"))
    )
    found = same_day.join(days, ["app_key", "_dq_day"], "left").withColumn("_dq_by", F.coalesce("_dq_same_day", "_dq_later_day"))
    return found.select(
        "rec_id",
        "app_key",
        "extract_ts",
        F.col("_dq_by.rec_id").alias("repaired_by"),
        F.expr("(_dq_by.at - _dq_at) div 1000000").alias("repair_seconds"),
    )
