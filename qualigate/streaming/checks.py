"""Checks over records that arrive as a stream.

Every check looks at one row, so a micro-batch is checked exactly like a
table; the bindings are static and compiled once. Sinks keep progress in a
checkpoint folder so that a restart neither repeats nor loses rows:

- violations go to a Parquet file sink (exactly-once through its commit log);
- accepted and quarantined records are written per batch id, replacing the
  batch's folder, so a replayed batch rewrites the same files;
- running counts are streaming aggregations whose state lives in the
  checkpoint. By default no watermark is set, because every line counts
  however late it arrives; the state holds one entry per (hour, attribute,
  severity) or per source file, which grows with time and files, not with
  rows. The hourly counts take an optional watermark to finalise old hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from qualigate.functions.expressions import quoted
from qualigate.operators import reports as rep
from qualigate.operators.checks import CheckPlan, RunStamp
from qualigate.schemas import REJECT, WARNING


# Files of one micro-batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000
# Batches after which a table of running counts is gathered into one folder.
BATCHES_PER_STRETCH = 100


def record_stream(spark: SparkSession, path: str, schema, glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files under `path` as a stream of records."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def table_stream(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """A Parquet table as a stream, whether it is one file or a folder of
    part files (a single file is streamed from its folder, filtered by name)."""
    files = spark.read.parquet(table_path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + table_path.rstrip("/").rsplit("/", 1)[-1]):
        folder, name = table_path.rstrip("/").rsplit("/", 1)
        return record_stream(spark, folder, schema, glob=name)
    return record_stream(spark, table_path, schema)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query to finish and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_violations(plan: CheckPlan, stream: DataFrame, run: RunStamp, sink: str, checkpoint: str, key: str = "rec_id", available_now: bool = True) -> StreamingQuery:
    """Append each batch's violations to a Parquet sink."""
    writer = (
        plan.violations(stream, key, run)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def route_records(plan: CheckPlan, stream: DataFrame, accepted_sink: str, quarantine_sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Send each record to the accepted or the quarantine sink by its Reject
    violations. Each batch replaces its own `batch=<id>` folder in both
    sinks, so a replay after a failure rewrites rather than duplicates."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Reading the batch's files twice is cheaper than keeping whole records.
        rep.accepted_records(plan, batch).write.mode("overwrite").parquet(f"{accepted_sink}/batch={batch_id}")
        rep.rejected_records(plan, batch).write.mode("overwrite").parquet(f"{quarantine_sink}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_routed(spark: SparkSession, sink: str, columns) -> DataFrame:
    """Rows of a routed sink, without the batch folder column."""
    return spark.read.parquet(sink).select(*[quoted(c) for c in columns])


def severity_cells(plan: CheckPlan, stream: DataFrame, *keep: str) -> DataFrame:
    """Per record, one row per (attribute, severity) it violates, with the
    number of violation rows behind it."""
    return (
        stream.select(*[quoted(c) for c in keep], F.explode(plan.severity_cells()).alias("_dq_c"))
        .where(F.col("_dq_c").isNotNull())
        .select(*[quoted(c) for c in keep], "_dq_c.*")
    )


def hourly_counts(plan: CheckPlan, stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Running violations and records per extract hour (UTC), attribute and
    severity.

    Without `watermark` every line counts however late it arrives, and the
    state keeps every hour. With one (say "30 days"), hours older than the
    watermark are finalised and their state dropped; lines arriving later
    than that are not counted."""
    if watermark is not None:
        stream = stream.withWatermark("extract_ts", watermark)
    cells = severity_cells(plan, stream, "extract_ts")
    return cells.groupBy(F.window("extract_ts", "1 hour").alias("_dq_w"), "Attribute_Name", "severity").agg(
        F.sum("n").cast("long").alias("violations"), F.count(F.lit(1)).alias("records")
    ).select(F.col("_dq_w.start").alias("window_start"), "Attribute_Name", "severity", "violations", "records")


HOURLY_KEYS = ("window_start", "Attribute_Name", "severity")
FILE_KEYS = ("src_file",)


def file_counts(plan: CheckPlan, stream: DataFrame) -> DataFrame:
    """Running lines, rejected, warning-only and clean lines per source file."""
    rej = plan.any_failure(REJECT)
    warn = plan.any_failure(WARNING)
    return stream.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(rej, 1)).alias("rejected"),
        F.count(F.when(~rej & warn, 1)).alias("warned_only"),
        F.count(F.when(~rej & ~warn, 1)).alias("clean"),
    )


def maintain_table(
    counts: DataFrame, table: str, checkpoint: str, keys: Sequence[str], available_now: bool = True, batches_per_stretch: int = BATCHES_PER_STRETCH
) -> StreamingQuery:
    """Keep running counts in a Parquet table that `current_counts` reads.

    Each batch adds a folder with the counts that it changed, so earlier ones
    stay readable, and a batch replayed after a failure replaces its own. After
    `batches_per_stretch` batches a new stretch begins with all counts so far.
    Readers open the last stretch only; earlier ones can be removed."""
    spark = counts.sparkSession

    def begin(first: int, so_far: DataFrame, mode: str) -> None:
        so_far.write.mode(mode).parquet(f"{table}/from={first}/batch=-1")
        # Written last: a stretch without it is not read.
        spark.range(1).write.mode(mode).parquet(f"{table}/begun/from={first}")

    # A table without counts yet is empty, not missing.
    begin(0, spark.createDataFrame([], counts.schema), "ignore")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = _last_stretch(spark, table)
        if batch_id - first >= batches_per_stretch:
            begin(batch_id, current_counts(spark, table, keys), "overwrite")
            first = batch_id
        batch.write.mode("overwrite").parquet(f"{table}/from={first}/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _last_stretch(spark: SparkSession, table: str) -> int:
    """First batch of the newest stretch, from the names of its marker files."""
    return max(int(f.rsplit("/from=", 1)[1].split("/")[0]) for f in spark.read.parquet(f"{table}/begun").inputFiles())


def current_counts(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The newest counts of each key of a table kept by `maintain_table`."""
    rows = spark.read.parquet(f"{table}/from={_last_stretch(spark, table)}")
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_dq_v"))
    return newest.select(*keys, *[F.col(f"_dq_v.{c}").alias(c) for c in values])
