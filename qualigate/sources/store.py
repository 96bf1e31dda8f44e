"""The violation store: one folder per run id under a root folder.

A run's violations live in `<root>/RunID=<id>/`, so writing a run replaces
that folder alone, readers of one run touch only its folder (partition
pruning), and a rerun of a stopped run cannot mix with its earlier rows.
The run history is a separate Parquet table of attempts.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from qualigate.schemas import VIOLATION_COLUMNS, VIOLATION_SCHEMA

RUN_COLUMNS = ("RunID", "Table_Name", "attempt", "started_at", "ended_at", "status", "note")
RUN_SCHEMA = StructType(
    [
        StructField("RunID", StringType(), True),
        StructField("Table_Name", StringType(), True),
        StructField("attempt", IntegerType(), True),
        StructField("started_at", TimestampType(), True),
        StructField("ended_at", TimestampType(), True),
        StructField("status", StringType(), True),
        StructField("note", StringType(), True),
    ]
)


# Characters that Spark writes as %XX in the names of partition folders.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def partition_dir(run_id: str) -> str:
    """The folder of one run, named as Spark names it when it partitions by
    run id, so that both ways of writing reach the same folder."""
    if not run_id:
        raise ValueError("a run id must not be empty")
    return "RunID=" + ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", run_id)


class ViolationStore:
    """Stored violations of many runs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, run_ids: list[str] | None = None) -> DataFrame:
        """All stored rows (or those of `run_ids`), in the 13 standard columns."""
        try:
            df = self.spark.read.schema(VIOLATION_SCHEMA).option("basePath", self.root).parquet(self.root)
        except Exception as exc:  # no run stored yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            df = self.spark.createDataFrame([], VIOLATION_SCHEMA)
        if run_ids is not None:
            df = df.where(F.col("RunID").isin(run_ids))
        return df.select(*VIOLATION_COLUMNS)

    def write_run(self, violations: DataFrame, run_id: str) -> None:
        """Replace the stored rows of `run_id` with `violations` (whose RunID
        must be `run_id`). Other runs are untouched; an empty run leaves an
        empty folder, so stale rows never survive a rerun."""
        rows = violations.select(*[c for c in VIOLATION_COLUMNS if c != "RunID"])
        # Violations are produced per scan task; a rebalance lets adaptive
        # execution write files of a useful size instead of one small file per
        # task (it shuffles only the narrow violation rows).
        rows.hint("rebalance").write.mode("overwrite").parquet(f"{self.root}/{partition_dir(run_id)}")

    def replace_runs(self, rows: DataFrame, run_ids: list[str]) -> None:
        """Replace the stored rows of exactly `run_ids` with `rows` (which
        must not depend on the store's own files; checkpoint them first).
        Folders of other runs are not touched."""
        if not run_ids:
            return
        (
            rows.where(F.col("RunID").isin(run_ids))
            .select(*VIOLATION_COLUMNS)
            .hint("rebalance", "RunID")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("RunID")
            .parquet(self.root)
        )
        # Dynamic overwrite leaves a run without rows untouched; empty it.
        kept = {r["RunID"] for r in rows.select("RunID").distinct().collect()}
        for run_id in run_ids:
            if run_id not in kept:
                self.write_run(rows.where(F.lit(False)), run_id)

    def replace_all(self, rows: DataFrame) -> None:
        """Rewrite the whole store from `rows`, which must not depend on the
        store's own files (checkpoint them first)."""
        # Rows of one run come together, so each run gets few files.
        rows = rows.select(*VIOLATION_COLUMNS).hint("rebalance", "RunID")
        rows.write.mode("overwrite").partitionBy("RunID").parquet(self.root)


class RunHistory:
    """Attempts of check runs, one row per attempt.

    Each attempt is its own folder (`RunID=<id>/attempt=<n>/`), rewritten when
    its status changes, so an attempt never has two rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """All recorded attempts."""
        try:
            df = self.spark.read.schema(RUN_SCHEMA).option("basePath", self.path).parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return df.select(*RUN_COLUMNS)

    def next_attempt(self, run_id: str) -> int:
        """The attempt number a new attempt of `run_id` takes."""
        last = self.read().where(F.col("RunID") == run_id).agg(F.max("attempt")).collect()[0][0]
        return (last or 0) + 1

    def record(self, run_id: str, table_name: str, attempt: int, started_at: datetime, status: str, note: str | None = None) -> None:
        """Write (or rewrite) the row of one attempt."""
        ended = None if status == "RUNNING" else datetime.now(timezone.utc)
        row = [(table_name, started_at, ended, status, note)]
        schema = StructType([f for f in RUN_SCHEMA.fields if f.name not in ("RunID", "attempt")])
        folder = f"{self.path}/{partition_dir(run_id)}/attempt={attempt}"
        self.spark.createDataFrame(row, schema).write.mode("overwrite").parquet(folder)
