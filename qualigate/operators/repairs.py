"""Repair rejected records from earlier lines of the same application, and
publish hosts with the application that they run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualigate.functions.expressions import quoted, sorted_tokens, trim_spaces
from qualigate.operators.checks import CheckPlan
from qualigate.operators.master import ORDER, app_key
from qualigate.schemas import REJECT

# A faulty feed writes this id for many applications.
PLACEHOLDER_ID = "APP-9999999"
_DAY = 86_400_000_000

HOST_COLUMNS = ("rec_id", "extract_ts", "Environment", "OSName", "DataCenter", "SupportGroup")
APP_COLUMNS = ("AppFullName", "AppOwner", "AppStatus", "BusinessUnit", "Criticality")


def _own_key(key: Column) -> Column:
    """`key` where it names one application, else NULL."""
    return F.when((key != "") & (F.upper(key) != PLACEHOLDER_ID), key)


def _earlier_values(records: DataFrame, attributes: list[str], id_column: str) -> DataFrame:
    """For each record, `rec_id` and the last value that each of `attributes`
    had on an earlier line of the same application.

    The search runs within each day of an application, then over the last value
    of each of its days, so that an application with a large share of all
    records is spread over many tasks."""
    day = F.floor(F.unix_micros("extract_ts") / _DAY)
    rows = records.select(_own_key(app_key(id_column)).alias("_dq_key"), day.alias("_dq_day"), *ORDER, *map(quoted, attributes)).where("_dq_key IS NOT NULL")
    order = F.struct(*ORDER)
    before = Window.partitionBy("_dq_key", "_dq_day").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("_dq_key").orderBy("_dq_day").rowsBetween(Window.unboundedPreceding, -1)
    last = [F.max_by(quoted(a), F.when(quoted(a).isNotNull(), order)).alias(f"_dq_l{i}") for i, a in enumerate(attributes)]
    days = rows.groupBy("_dq_key", "_dq_day").agg(*last)
    days = days.select("_dq_key", "_dq_day", *[F.last(f"_dq_l{i}", True).over(days_before).alias(f"_dq_d{i}") for i in range(len(attributes))])
    same_day = rows.select("rec_id", "_dq_key", "_dq_day", *[F.last(quoted(a), True).over(before).alias(f"_dq_s{i}") for i, a in enumerate(attributes)])
    found = [F.coalesce(f"_dq_s{i}", f"_dq_d{i}").alias(f"_dq_v{i}") for i in range(len(attributes))]
    return same_day.join(days, ["_dq_key", "_dq_day"]).select("rec_id", *found)


def repair_rejected_records(plan: CheckPlan, records: DataFrame, id_column: str = "AppID") -> DataFrame:
    """Each rejected record with the attributes that rejected it filled from the
    last earlier line of its application that has them.

    Adds `filled` (names of the filled attributes, ascending) and `accepted`
    (whether the filled record passes the check). Records with no id, or with
    the placeholder id, are not filled; `records` stay as they are."""
    attributes = sorted({b.attribute for b in plan.bound if b.severity == REJECT})
    rejected = records.where(plan.any_failure(REJECT)).withColumn("_dq_rejects", plan.failing_attributes(REJECT))
    known = rejected.join(_earlier_values(records, attributes, id_column), "rec_id", "left")
    fills = {a: F.array_contains("_dq_rejects", a) & F.col(f"_dq_v{i}").isNotNull() for i, a in enumerate(attributes)}
    values = {a: F.when(fills[a], F.col(f"_dq_v{i}")).otherwise(quoted(a)) for i, a in enumerate(attributes)}
    filled = sorted_tokens([F.when(fills[a], F.lit(a)) for a in attributes])
    repaired = known.select(*[values.get(c, quoted(c)).alias(c) for c in records.columns], filled.alias("filled"))
    return repaired.withColumn("accepted", ~plan.any_failure(REJECT))


def latest_rows(rows: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """`columns` of the row with the latest (extract_ts, loaded_at, rec_id) of
    each `key`."""
    best = F.max_by(F.struct(*map(quoted, columns)), F.struct(*ORDER)).alias("_dq_row")
    return rows.groupBy(key).agg(best).select(key, *[F.col("_dq_row").getField(c).alias(c) for c in columns])


def host_inventory(hosts: DataFrame, apps: DataFrame) -> DataFrame:
    """One row for each host name in the accepted `hosts`: its latest line, and
    the latest line in the accepted `apps` of the application it runs.

    Hosts whose application is missing, unknown or the placeholder stay, with
    no application columns."""
    named = hosts.withColumn("host_key", trim_spaces("HostName")).where("host_key != ''").withColumn("app_key", app_key())
    latest = latest_rows(named, "host_key", (*HOST_COLUMNS, "app_key")).withColumn("_dq_key", _own_key(F.col("app_key")))
    keyed = apps.select(_own_key(app_key()).alias("_dq_key"), *ORDER, *APP_COLUMNS).where("_dq_key IS NOT NULL")
    owners = latest_rows(keyed, "_dq_key", ("rec_id", *APP_COLUMNS)).withColumnRenamed("rec_id", "app_rec_id")
    # Hosts without an application of their own would meet in one task.
    matched = latest.where("_dq_key IS NOT NULL").join(owners, "_dq_key", "left")
    alone = latest.where("_dq_key IS NULL")
    return matched.unionByName(alone, allowMissingColumns=True).select("host_key", *HOST_COLUMNS, "app_key", "app_rec_id", *APP_COLUMNS)
