"""Command line: run one check over CSV extracts.

    spark-submit qualigate/cli.py --records extract.csv --bindings bindings.csv \\
        --rules rules.csv --out /shared/dq/run-0001 [--run-id ID] [--run-time TIME] [--key rec_id]

or `python -m qualigate ...` on a local session. Writes the run's violations
under `<out>/violations/RunID=<id>/` and the violation report, audit report and
accepted records as CSV under `<out>/`, and the rejected records as a Parquet
quarantine table under `<out>/quarantine/`.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from qualigate.operators.checks import RunStamp
from qualigate.plans.pipeline import RunOutputs, run_check


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Command-line options of one check run."""
    p = argparse.ArgumentParser(prog="qualigate", description="Check CSV records against CSV bindings.")
    p.add_argument("--records", required=True, help="CSV extract(s) with a header")
    p.add_argument("--bindings", required=True, help="CSV bindings with a header")
    p.add_argument("--rules", help="CSV rule catalog (read, not used by any check)")
    p.add_argument("--out", required=True, help="output folder, shared by all runs")
    p.add_argument("--key", default="rec_id", help="record key column (read as a long)")
    p.add_argument("--run-id", help="run id (default: the Spark application id)")
    p.add_argument("--run-time", help="run time text yyyy-MM-dd HH:mm:ss (default: now, UTC)")
    p.add_argument(
        "--line-breaks",
        action="store_true",
        help="fields may hold line breaks: read each extract file in one task instead of splitting large ones",
    )
    return p.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one check; uses the given session or the launcher's."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName("qualigate").getOrCreate()
    run = RunStamp.now(spark, args.run_id)
    if args.run_time:
        run = RunStamp(run.run_id, args.run_time)
    report = run_check(
        spark, args.records, args.bindings, RunOutputs.under(args.out, run.run_id), run, args.key, args.rules,
        multi_line=args.line_breaks,
    )
    print(f"run {run.run_id}: {report.count()} violations written under {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
