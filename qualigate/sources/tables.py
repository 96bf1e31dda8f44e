"""Named Parquet tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APP_RECORDS = "app_records"
INFRA_RECORDS = "infra_records"
BINDINGS = "dq_bindings"
BINDING_VERSIONS = "dq_binding_versions"
RULE_CATALOG = "dq_rule_catalog"
RUNS = "dq_runs"
VIOLATION_LOG = "violation_log"

# Table_Name labels under which each inventory's own bindings are written.
APP_LABEL = "APP_INV_T1"
INFRA_LABEL = "INFRA_INV_T2"


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table `name` under `base_dir`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `base_dir`."""
    return spark.read.parquet(table_path(base_dir, name))
