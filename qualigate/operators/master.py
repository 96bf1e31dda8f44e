"""Master data built from accepted records: the latest row per application
and a versioned history of each application's tracked attributes.

Both tables are split into parts by a hash of the application key. A merge
reads and rewrites only the parts of the applications that it brings rows for,
then names the current files of every part in a small manifest. A failed merge
leaves the earlier manifest current.

The placeholder id carries a tenth of all lines, so nothing here gathers one
application's rows into one task: the master uses partial aggregation
(`max`, `count`) per key, and the history compares each row with its
predecessor within slices of a range-partitioned order, whose edges are then
matched through a table of one row per slice.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from qualigate.functions.expressions import quoted, trim_spaces
from qualigate.operators.keys import partitions_for
from qualigate.sources.workspace import checkpoint_root

ORDER = ("extract_ts", "loaded_at", "rec_id")
TRACKED = ("AppStatus", "ApplicationType", "AppFullName", "AppShortName", "AppOwner", "BusinessUnit", "Criticality")

# Applications whose keys are broadcast rather than shuffled with their rows.
BROADCAST_APPS = 200_000


def app_key(id_column: str = "AppID"):
    """Application key: the id with outer spaces removed, case kept."""
    return trim_spaces(quoted(id_column))


def keyed_rows(accepted: DataFrame, id_column: str = "AppID") -> DataFrame:
    """Accepted rows with an app_key; rows whose key is NULL or empty are left out."""
    k = app_key(id_column)
    return accepted.where(k.isNotNull() & (k != "")).withColumn("app_key", k)


def not_merged_before(rows: DataFrame, past: DataFrame | None) -> DataFrame:
    """`rows` without those that are in `past`, by record id. The whole rows are
    joined only when some of them did arrive before."""
    if past is None or rows.select("rec_id").join(past.select("rec_id"), "rec_id", "left_semi").isEmpty():
        return rows
    return rows.join(past.select("rec_id"), "rec_id", "left_anti").select(*rows.columns)


class PartedTable:
    """A table in parts by `app_key`, changed by numbered merges.

    Merge n writes `merge=<n>/part=<p>` for the parts that it changes, then
    `manifest/merge=<n>` with one row for each part: the merge that wrote its
    current files. Rows that merges have taken in are kept beside it in
    `merged/merge=<n>/part=<p>`, so that none counts twice."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.number = self._last_merge()
        named = self._manifest(self.number)
        self.parts = named[0]["parts"] if named else None
        self.current = {r["part"]: r["written_by"] for r in named}

    def _last_merge(self) -> int:
        """Number of the last complete merge, from the names of the manifests."""
        try:
            files = self.spark.read.parquet(f"{self.root}/manifest").inputFiles()
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return 0
        return max(int(m.group(1)) for f in files if (m := re.search(r"/merge=(\d+)/", f)))

    def _manifest(self, number: int) -> list[Row]:
        return self.spark.read.parquet(f"{self.root}/manifest/merge={number}").collect() if number else []

    def with_part(self, rows: DataFrame) -> DataFrame:
        """`rows` with `part`, the part that their `app_key` belongs to."""
        return rows.withColumn("part", F.pmod(F.xxhash64("app_key"), F.lit(self.parts)).cast("int"))

    def touched(self, rows: DataFrame, parts: int | None) -> list[int]:
        """Parts that `rows` belong to. The first rows decide how many parts the
        table has, unless `parts` does."""
        self.parts = self.parts or parts or partitions_for(rows)
        return sorted(r["part"] for r in self.with_part(rows).select("part").distinct().collect())

    def read(self, parts: Collection[int] | None = None, number: int | None = None) -> DataFrame | None:
        """The rows (of some parts only) now or after merge `number`; None if
        those parts have none."""
        current = self.current if number is None else {r["part"]: r["written_by"] for r in self._manifest(number)}
        paths = [f"{self.root}/merge={n}/part={p}" for p, n in sorted(current.items()) if parts is None or p in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def merged_rows(self, parts: Collection[int]) -> DataFrame | None:
        """Rows of some parts that earlier merges have taken in."""
        if not self.number:
            return None
        rows = self.spark.read.parquet(f"{self.root}/merged")
        return rows.where((F.col("merge") <= self.number) & F.col("part").isin(parts)).drop("merge", "part")

    def write(self, rows: DataFrame, parts: Collection[int], taken_in: DataFrame) -> None:
        """Replace `parts` with `rows`, and add `taken_in` to the merged rows.
        Files that a failed merge left under this number are replaced."""
        number = self.number + 1

        def save(some: DataFrame, path: str) -> None:
            some.write.mode("overwrite").partitionBy("part").parquet(path)

        # Merged rows of one part come together, so each part gets few files.
        # The table's own rows are written where they were computed.
        taken_in = self.with_part(taken_in).hint("rebalance", "part")
        rows = self.with_part(rows)
        with ThreadPoolExecutor(max_workers=2) as pool:
            jobs = [pool.submit(save, taken_in, f"{self.root}/merged/merge={number}"), pool.submit(save, rows, f"{self.root}/merge={number}")]
            for job in jobs:
                job.result()
        self.current |= dict.fromkeys(parts, number)
        manifest = self.spark.createDataFrame([(p, n, self.parts) for p, n in self.current.items()], "part int, written_by int, parts int")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/manifest/merge={number}")
        self.number = number

    def superseded(self) -> list[str]:
        """Folders that only earlier states of the table read. They can be
        removed once nobody needs those."""
        written = {(r["written_by"], r["part"]) for n in range(1, self.number) for r in self._manifest(n)}
        return [f"{self.root}/merge={n}/part={p}" for n, p in sorted(written) if self.current[p] != n]


# ------------------------------------------------------------------ master
MASTER_COLUMNS = (
    "app_key", "rec_id", "extract_ts", "AppID", "AppStatus", "ApplicationType", "AppFullName",
    "AppShortName", "AppDescription", "AppOwner", "BusinessUnit", "Criticality", "GoLiveDate",
    "Action", "versions",
)


def merge_master(spark: SparkSession, root: str, accepted: DataFrame, id_column: str = "AppID", parts: int | None = None) -> DataFrame:
    """Upsert accepted rows into the master at `root`: per app_key the row
    with the latest (extract_ts, loaded_at, rec_id), and `versions`, the
    number of distinct accepted rows merged for that key.

    Only the parts of the arriving applications are read and written. Rows
    merged before are skipped, so merging the same input again changes no row,
    and an earlier extract never replaces a later one. `parts` counts for a new
    master only; by default its first rows decide.
    """
    table = PartedTable(spark, f"{root}/master")
    rows = keyed_rows(accepted, id_column)
    touched = table.touched(rows, parts)
    attrs = [c for c in MASTER_COLUMNS if c not in ("app_key", "versions")]
    current = table.read(touched)
    rows = not_merged_before(rows, table.merged_rows(touched))
    # The latest row is the largest, since it begins with the order.
    row = F.struct(*ORDER, *[quoted(c).alias(c) for c in attrs if c not in ORDER]).alias("_dq_row")
    best = rows.select("app_key", row, F.lit(1).cast("long").alias("_dq_n"))
    if current is not None:
        # Each application's row so far stands for all that it was chosen from.
        best = best.unionAll(current.select("app_key", row, "versions"))
    merged = best.groupBy("app_key").agg(F.max("_dq_row").alias("_dq_row"), F.sum("_dq_n").alias("versions"))
    merged = merged.select("app_key", *[F.col(f"_dq_row.{c}").alias(c) for c in (*attrs, "loaded_at")], "versions")
    if touched:
        table.write(merged, touched, rows.select("rec_id", "app_key"))
    whole = table.read()
    return (merged if whole is None else whole).select(*MASTER_COLUMNS)


# ----------------------------------------------------------------- history
HISTORY_COLUMNS = ("app_key", "rec_id", *TRACKED, "valid_from", "valid_to", "is_current")


def build_history(rows: DataFrame, tracked: Sequence[str] = TRACKED, groups: Sequence[str] = ()) -> DataFrame:
    """Versions of each app_key: a row opens a version when it is the key's
    first or any tracked value differs from the previous row's (NULL equals
    NULL). `rows` needs app_key, rec_id, extract_ts, loaded_at and the tracked
    columns; the result keeps loaded_at for later merges. Applications that are
    equal in the columns `groups` stay together."""
    order = [*groups, "app_key", *ORDER]
    values = F.struct("app_key", *[quoted(c) for c in tracked])
    # The sampler splits an application with many rows over several slices.
    slices = rows.repartitionByRange(partitions_for(rows), *order).withColumn("_dq_slice", F.spark_partition_id())
    within = Window.partitionBy("_dq_slice").orderBy(*order)
    before = slices.withColumn("_dq_before", F.lag(values).over(within))
    # A slice's first row is kept too; the slice before decides whether it opens a version.
    opens = before.where(~values.eqNullSafe(F.col("_dq_before"))).select(
        "*", F.col("_dq_before").isNull().alias("_dq_first"), F.lead(F.struct("app_key", "extract_ts")).over(within).alias("_dq_next")
    )
    checkpoint_root(rows.sparkSession)
    opens = opens.drop("_dq_before").checkpoint()  # the slices come from a sample, so they are made once
    found = opens.join(F.broadcast(_slice_edges(opens, values)), "_dq_slice").where("NOT _dq_first OR _dq_new")
    following = F.coalesce("_dq_next", "_dq_following")
    same_key_next = F.coalesce(following["app_key"] == F.col("app_key"), F.lit(False))
    return found.select(
        "app_key",
        "rec_id",
        *[quoted(c) for c in tracked],
        F.col("extract_ts").alias("valid_from"),
        F.when(same_key_next, following["extract_ts"]).alias("valid_to"),
        (~same_key_next).alias("is_current"),
        "loaded_at",
    )


def _slice_edges(opens: DataFrame, values: Column) -> DataFrame:
    """For each slice whether its first row opens a version (`_dq_new`), and the
    first version that opens after the slice (`_dq_following`)."""
    first = F.col("_dq_first")
    # At most two rows of each slice; no version opens after the last one, so
    # its values are those of the slice's last row.
    edges = opens.where(first | F.col("_dq_next").isNull()).groupBy("_dq_slice").agg(
        F.max(F.when(first, values)).alias("first"),
        F.max(F.when(F.col("_dq_next").isNull(), values)).alias("last"),
        F.max(F.when(first, F.struct("app_key", "extract_ts"))).alias("opening"),
        F.max(F.when(first, F.col("_dq_next"))).alias("second"),
    )
    by_slice = Window.orderBy("_dq_slice")
    new = edges.withColumn("_dq_new", ~F.col("first").eqNullSafe(F.lag("last").over(by_slice)))
    opening = F.when(F.col("_dq_new"), F.col("opening")).otherwise(F.col("second"))
    later = by_slice.rowsBetween(1, Window.unboundedFollowing)
    return new.select("_dq_slice", "_dq_new", F.first(opening, ignorenulls=True).over(later).alias("_dq_following"))


def _late_apps(past: DataFrame, new: DataFrame) -> DataFrame:
    """Applications with a new row that does not come after all their past ones."""
    line = F.struct(*ORDER)
    seen = past.select("app_key", line.alias("past"), F.lit(None).alias("new")).unionAll(new.select("app_key", F.lit(None), line))
    spans = seen.groupBy("app_key").agg(F.max("past").alias("past"), F.min("new").alias("new"))
    checkpoint_root(past.sparkSession)
    late = spans.where("new <= past").select("app_key").checkpoint()
    return F.broadcast(late) if late.count() <= BROADCAST_APPS else late


def merge_history(spark: SparkSession, root: str, accepted: DataFrame, id_column: str = "AppID", parts: int | None = None) -> DataFrame:
    """Merge accepted rows into the versioned history at `root`, closing the
    previous current version of a key when a new version opens.

    Rows that come after all earlier ones of their application continue its
    current version; its closed versions are copied. The narrow form of every
    accepted row is kept: an application with a late row is versioned again from
    all its rows, since that row may split an earlier version. Parts without new
    rows are not touched. Merging the same input twice gives the same history.
    `parts` counts for a new history only; by default its first rows decide."""
    table = PartedTable(spark, f"{root}/history")
    new = keyed_rows(accepted, id_column).select("app_key", "rec_id", "extract_ts", "loaded_at", *TRACKED)
    touched = table.touched(new, parts)
    past, current = table.merged_rows(touched), table.read(touched)
    new = rows = not_merged_before(new, past)
    if current is not None:
        late = _late_apps(past, new)
        current = current.join(late, "app_key", "left_anti")
        # All rows since a current version opened have its values, so it stands for them.
        latest = current.where("is_current").withColumnRenamed("valid_from", "extract_ts").select(*new.columns)
        rows = new.unionByName(latest).unionByName(past.join(late, "app_key", "left_semi").select(*new.columns))
    versions = build_history(table.with_part(rows), groups=["part"])
    if current is not None:
        versions = current.where("NOT is_current").select(*versions.columns).unionByName(versions)
    if touched:
        table.write(versions, touched, new)
    whole = table.read()
    return (versions if whole is None else whole).select(*HISTORY_COLUMNS)


def load(spark: SparkSession, root: str, accepted: DataFrame, id_column: str = "AppID") -> tuple[int, int, int, int, int]:
    """Merge accepted rows into the master and the history at `root`.

    Returns how many of their applications were new to the master, got another
    row or kept theirs, and the rows of the master and of the history."""
    before = PartedTable(spark, f"{root}/master").read()
    after = merge_master(spark, root, accepted, id_column)
    old = (after.where(F.lit(False)) if before is None else before).select("app_key", F.col("rec_id").alias("_dq_old"))
    arrived = keyed_rows(accepted, id_column).select("app_key").distinct()
    merged = arrived.join(after.select("app_key", "rec_id"), "app_key").join(old, "app_key", "left")
    changes = merged.agg(
        F.count(F.when(F.col("_dq_old").isNull(), 1)),
        F.count(F.when(F.col("_dq_old") != F.col("rec_id"), 1)),
        F.count(F.when(F.col("_dq_old") == F.col("rec_id"), 1)),
    ).first()
    return (*changes, after.count(), merge_history(spark, root, accepted, id_column).count())
