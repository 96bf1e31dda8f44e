"""The shared work folder for outputs, stores and stream checkpoints.

On a cluster every executor must see it, so it is taken from the session's
`spark.checkpoint.dir` (a shared file system). Only a local session may fall
back to a private temporary folder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. A local session without
    that setting gets a temporary folder, kept by its Spark context."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="qualigate-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under `<checkpoint root>/qualigate/`."""
    return "/".join([checkpoint_root(spark), "qualigate", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def temporary_work_path(spark: SparkSession, name: str) -> Iterator[str]:
    """A new path for data that only this block needs; removed at its end."""
    path = fresh_work_path(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
