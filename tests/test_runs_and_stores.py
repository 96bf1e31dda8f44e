"""Keys, stores, master data, history, exports and streams: round trips,
reruns, restarts and brute-force comparisons on small made-up inputs."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from pyspark.sql import functions as F

from qualigate import CheckPlan, RunStamp
from qualigate.operators import master
from qualigate.operators import reports as rep
from qualigate.plans import jobs, pipeline
from qualigate.sources.store import ViolationStore
from qualigate.streaming import checks as streams
from tests.conftest import data_dir

BIND_SCHEMA = "Data_Source_Name string, Application_Name string, Table_Name string, Attribute_Name string, Rules_Applicable string, Action string, Priority string"


RUN_IDS = ("prüfung", "nightly+1", "a@b", "x(2)", "a/b=c", "007", "100% [sure]? {x}^~\\", "tab\tand 'quotes\"", "*:#")


def test_any_run_id_reads_back_and_keeps_one_folder(spark, scratch):
    store = ViolationStore(spark, f"{scratch}/store")
    bindings = spark.createDataFrame([("S", "A", "T", "a", "DQ6", "Reject", "1")], BIND_SCHEMA)
    records = spark.createDataFrame([(1, None), (2, None)], "rec_id long, a string")
    no_runs = spark.createDataFrame([], "RunID string, Table_Name string, attempt int, started_at timestamp, ended_at timestamp, status string, note string")
    for run_id in RUN_IDS:
        for _ in range(2):
            pipeline.rerun(records, bindings, store, RunStamp(run_id, "2025-01-01 00:00:00"))
        assert store.read([run_id]).count() == 2
    want = sorted((run_id, key) for run_id in RUN_IDS for key in (1, 2))
    found = lambda: sorted((r.RunID, r.Primary_key_val) for r in store.read().collect())
    assert found() == want
    # Repeats of every run, as a faulty copy of the store would leave them.
    store.replace_all(store.read().unionAll(store.read()).checkpoint())
    assert len(found()) == 2 * len(want)
    pipeline.compact(store, no_runs)
    assert found() == want
    pipeline.rerun(records.limit(0), bindings, store, RunStamp("a/b=c", "2025-01-02 00:00:00"))
    assert found() == [w for w in want if w[0] != "a/b=c"]


def test_attribute_recheck_replaces_only_that_attribute(spark, scratch):
    store, run = ViolationStore(spark, f"{scratch}/store"), RunStamp("r1", "2025-01-01 00:00:00")
    bindings = spark.createDataFrame([("S", "A", "T", c, "DQ6", "Reject", "1") for c in ("a", "b")], BIND_SCHEMA)
    pipeline.rerun(spark.createDataFrame([(1, None, None), (2, None, "x")], "rec_id long, a string, b string"), bindings, store, run)
    repaired = spark.createDataFrame([(1, "now", "now"), (2, None, None)], "rec_id long, a string, b string")
    for _ in range(2):
        after = pipeline.recheck_attribute(repaired, bindings, store, run, "a")
        assert sorted((r.Attribute_Name, r.Primary_key_val) for r in after.collect()) == [("a", 2), ("b", 1)]


def test_rerun_replaces_only_its_own_run(spark, scratch):
    store = ViolationStore(spark, f"{scratch}/store")
    records = spark.createDataFrame([(1, None), (2, None)], "rec_id long, a string")
    bindings = spark.createDataFrame([("S", "A", "T", "a", "DQ6", "Reject", "1")], BIND_SCHEMA)
    pipeline.rerun(records, bindings, store, RunStamp("r1", "2025-01-01 00:00:00"))
    pipeline.rerun(records, bindings, store, RunStamp("r2", "2025-01-02 00:00:00"))
    fixed = spark.createDataFrame([(1, "ok"), (2, None)], "rec_id long, a string")
    after = pipeline.rerun(fixed, bindings, store, RunStamp("r2", "2025-01-03 00:00:00"))
    got = sorted((r.RunID, r.Primary_key_val) for r in after.collect())
    assert got == [("r1", 1), ("r1", 2), ("r2", 2)]
    clean = spark.createDataFrame([(1, "ok"), (2, "ok")], "rec_id long, a string")
    again = pipeline.rerun(clean, bindings, store, RunStamp("r2", "2025-01-04 00:00:00"))
    assert sorted((r.RunID, r.Primary_key_val) for r in again.collect()) == [("r1", 1), ("r1", 2)]


def test_master_merge_is_idempotent_and_keeps_the_latest(spark, scratch):
    d = data_dir("sf0.001")
    accepted = jobs.accepted_records(spark, d)
    first = sorted(tuple(r) for r in master.merge_master(spark, f"{scratch}/m", accepted).collect())
    second = sorted(tuple(r) for r in master.merge_master(spark, f"{scratch}/m", accepted).collect())
    assert first == second
    # A later extract replaces a key's row; an earlier one does not.
    row = accepted.where(F.col("AppID").isNotNull()).limit(1)
    later = row.withColumn("rec_id", F.lit(10**15)).withColumn("extract_ts", F.col("extract_ts") + F.expr("INTERVAL 3650 DAYS")).withColumn("AppStatus", F.lit("Later"))
    earlier = row.withColumn("rec_id", F.lit(10**15 + 1)).withColumn("extract_ts", F.col("extract_ts") - F.expr("INTERVAL 3650 DAYS")).withColumn("AppStatus", F.lit("Earlier"))
    merged = master.merge_master(spark, f"{scratch}/m", later.unionByName(earlier))
    key = row.select(F.trim("AppID")).first()[0]
    got = merged.where(F.col("app_key") == key).first()
    before = [r for r in first if r[0] == key][0]
    assert got.AppStatus == "Later" and got.versions == before[-1] + 2


def test_history_merged_in_two_batches_equals_one_batch(spark, scratch):
    d = data_dir("sf0.01")
    accepted = jobs.accepted_records(spark, d)
    # By arrival, so the second batch holds lines extracted before the first's.
    cut = accepted.agg(F.expr("percentile_approx(unix_seconds(loaded_at), 0.5)")).first()[0]
    early = accepted.where(F.unix_seconds("loaded_at") < cut)
    late = accepted.where(F.unix_seconds("loaded_at") >= cut)
    master.merge_history(spark, f"{scratch}/h2", early)
    two = sorted(tuple(r) for r in master.merge_history(spark, f"{scratch}/h2", late).collect())
    one = sorted(tuple(r) for r in master.merge_history(spark, f"{scratch}/h1", accepted).collect())
    assert two == one
    again = sorted(tuple(r) for r in master.merge_history(spark, f"{scratch}/h1", accepted).collect())
    assert again == one
    current = master.merge_history(spark, f"{scratch}/h3", accepted).groupBy("app_key").agg(F.sum(F.col("is_current").cast("int")).alias("n"))
    assert current.where(F.col("n") != 1).count() == 0


@pytest.mark.parametrize("merge, name", [(master.merge_master, "master"), (master.merge_history, "history")])
def test_merge_leaves_other_parts_as_they_were(spark, scratch, merge, name):
    accepted = jobs.accepted_records(spark, data_dir("sf0.001"))
    merge(spark, scratch, accepted, parts=8)
    files = lambda: {p: set(glob.glob(f"{scratch}/{name}/merge={n}/part={p}/*.parquet")) for p, n in master.PartedTable(spark, f"{scratch}/{name}").current.items()}
    before = files()
    assert len(before) == 8
    # One later line of one application.
    line = accepted.where("AppID IS NOT NULL").limit(1).withColumn("rec_id", F.lit(10**15)).withColumn("AppStatus", F.lit("Later"))
    after_merge = sorted(map(tuple, merge(spark, scratch, line.withColumn("extract_ts", F.col("extract_ts") + F.expr("INTERVAL 3650 DAYS"))).collect()))
    changed = [p for p, kept in files().items() if kept != before[p]]
    assert len(changed) == 1
    table = master.PartedTable(spark, f"{scratch}/{name}")
    old = table.superseded()
    assert old == [f"{scratch}/{name}/merge=1/part={changed[0]}"]
    shutil.rmtree(old[0])
    assert sorted(map(tuple, table.read().select(*(master.MASTER_COLUMNS if name == "master" else master.HISTORY_COLUMNS)).collect())) == after_merge
    assert sorted(map(tuple, merge(spark, scratch, accepted.limit(0)).collect())) == after_merge


def test_first_merge_without_rows_is_empty(spark, scratch):
    accepted = jobs.accepted_records(spark, data_dir("sf0.001")).limit(0)
    assert master.merge_master(spark, scratch, accepted).collect() == []
    assert master.merge_history(spark, scratch, accepted).collect() == []


def test_late_line_splits_an_earlier_version(spark, scratch):
    import datetime as dt

    # Made-up extract lines of one application: owners A, A, B, then a late B between the two A.
    lines = [(1, 1, "A"), (2, 3, "A"), (3, 4, "B"), (4, 2, "B")]
    day = lambda n: dt.datetime(2025, 3, n)
    rows = [("APP-1", i, day(n), day(10 + i), *[owner if c == "AppOwner" else None for c in master.TRACKED]) for i, n, owner in lines]
    schema = "AppID string, rec_id long, extract_ts timestamp, loaded_at timestamp, " + ", ".join(f"{c} string" for c in master.TRACKED)
    master.merge_history(spark, f"{scratch}/late", spark.createDataFrame(rows[:3], schema))
    merged = master.merge_history(spark, f"{scratch}/late", spark.createDataFrame(rows[3:], schema))
    assert [r.AppOwner for r in merged.orderBy("valid_from").collect()] == ["A", "B", "A", "B"]


def test_history_continues_from_current_versions(spark, scratch, monkeypatch):
    import datetime as dt

    # Made-up lines of one application whose owner changes every 7th line, and of 20 others.
    def line(app, i):
        when = dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)
        return (f"APP-{app}", 1000 * app + i, when, when, *[str(i // 7) if c == "AppOwner" else None for c in master.TRACKED])

    schema = "AppID string, rec_id long, extract_ts timestamp, loaded_at timestamp, " + ", ".join(f"{c} string" for c in master.TRACKED)
    lines = [line(0, i) for i in range(600)] + [line(app, i) for app in range(1, 21) for i in range(10)]
    late = [r for r in lines if r[0] == "APP-3" and r[1] % 2]
    built, build = [], master.build_history
    monkeypatch.setattr(master, "build_history", lambda rows, **how: built.append(rows.count()) or build(rows, **how))
    in_time = [r for r in lines if r not in late]
    for rows in ([r for r in in_time if r[1] % 1000 < 500], [r for r in in_time if r[1] % 1000 >= 500], late):
        merged = master.merge_history(spark, f"{scratch}/h", spark.createDataFrame(rows, schema), parts=1)
    # The current version of each application and the new lines; then all lines of the late one too.
    assert built == [500 + 195, 21 + 100, 20 + 10]
    want = []
    for app in range(21):
        opens = [r for r in lines if r[0] == f"APP-{app}" and r[1] % 1000 % 7 == 0]
        want += [(r[0], r[1], r[2], n[2] if n else None, n is None) for r, n in zip(opens, [*opens[1:], None])]
    assert sorted(map(tuple, merged.select("app_key", "rec_id", "valid_from", "valid_to", "is_current").collect()), key=lambda r: r[1]) == sorted(want, key=lambda r: r[1])


def test_exported_report_is_one_ordered_file(spark):
    d = data_dir("sf0.001")
    back = jobs.export_violation_report_csv(spark, d)
    rows = back.orderBy("line_no").collect()
    direct = rep.violation_report(jobs.validate_table(spark, d)).collect()
    assert [tuple(r)[:-1] for r in rows] == [tuple(r) for r in direct]


def test_stream_restart_neither_repeats_nor_loses(spark, scratch):
    d = data_dir("sf0.001")
    records = spark.read.parquet(f"{d}/app_records.parquet")
    src = f"{scratch}/src"
    # Deliver the records as several files in an arbitrary order.
    records.repartition(6, "src_line").write.parquet(src)
    bindings = spark.read.parquet(f"{d}/dq_bindings.parquet")
    plan = CheckPlan.build(bindings, records.columns)
    run = jobs.REPORT_RUN
    stream = streams.record_stream(spark, src, records.schema, max_files_per_trigger=2)
    q = streams.stream_violations(plan, stream, run, f"{scratch}/sink", f"{scratch}/ckpt", available_now=False)
    q.processAllAvailable()
    q.stop()
    # Restart from the same checkpoint with the rest delivered later.
    records.limit(0).write.mode("append").parquet(src)
    q = streams.stream_violations(plan, streams.record_stream(spark, src, records.schema), run, f"{scratch}/sink", f"{scratch}/ckpt")
    streams.run_to_end(q)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/sink").select(*jobs.VIOLATION_COLUMNS).collect())
    want = sorted(tuple(r) for r in plan.violations(records, "rec_id", run).collect())
    assert got == want


def test_stream_routing_and_counts_match_batch(spark, scratch):
    d = data_dir("sf0.001")
    records = spark.read.parquet(f"{d}/app_records.parquet")
    src = f"{scratch}/src"
    records.repartition(4).write.parquet(src)
    plan = CheckPlan.build(spark.read.parquet(f"{d}/dq_bindings.parquet"), records.columns)
    stream = streams.record_stream(spark, src, records.schema, max_files_per_trigger=1)
    streams.run_to_end(streams.route_records(plan, stream, f"{scratch}/acc", f"{scratch}/quar", f"{scratch}/ck1"))
    acc = sorted(tuple(r) for r in streams.read_routed(spark, f"{scratch}/acc", records.columns).collect())
    assert acc == sorted(tuple(r) for r in rep.accepted_records(plan, records).collect())
    quar = streams.read_routed(spark, f"{scratch}/quar", records.columns + ["reject_attributes"])
    assert quar.count() == rep.rejected_records(plan, records).count()
    stream = streams.record_stream(spark, src, records.schema, max_files_per_trigger=1)
    streams.run_to_end(streams.maintain_table(streams.file_counts(plan, stream), f"{scratch}/t", f"{scratch}/ck2", streams.FILE_KEYS))
    got = {r.src_file: (r.lines, r.rejected, r.warned_only, r.clean) for r in streams.current_counts(spark, f"{scratch}/t", streams.FILE_KEYS).collect()}
    assert sum(v[0] for v in got.values()) == records.count()
    assert all(v[0] == v[1] + v[2] + v[3] for v in got.values())


def test_hourly_counts_survive_a_restart(spark, scratch):
    d = data_dir("sf0.001")
    records = spark.read.parquet(f"{d}/app_records.parquet")
    src = f"{scratch}/src"
    # First delivery: lines extracted before June; the late rest arrives after a restart.
    early = records.where(F.col("extract_ts") < F.lit("2025-06-01").cast("timestamp"))
    late = records.where(F.col("extract_ts") >= F.lit("2025-06-01").cast("timestamp"))
    early.write.parquet(f"{src}/part1")
    plan = CheckPlan.build(spark.read.parquet(f"{d}/dq_bindings.parquet"), records.columns)
    def run():
        stream = streams.record_stream(spark, f"{src}/*", records.schema)
        query = streams.maintain_table(streams.hourly_counts(plan, stream), f"{scratch}/table", f"{scratch}/ckpt", streams.HOURLY_KEYS)
        streams.run_to_end(query)

    run()
    late.write.parquet(f"{src}/part2")
    run()
    got = sorted(tuple(r) for r in streams.current_counts(spark, f"{scratch}/table", streams.HOURLY_KEYS).collect())
    want = sorted(tuple(r) for r in streams.hourly_counts(plan, records).collect())
    assert got == want


def test_counts_of_many_batches_are_read_from_the_last_stretch(spark, scratch):
    d = data_dir("sf0.001")
    records = spark.read.parquet(f"{d}/app_records.parquet")
    records.repartition(7).write.parquet(f"{scratch}/src")
    plan = CheckPlan.build(spark.read.parquet(f"{d}/dq_bindings.parquet"), records.columns)
    stream = streams.record_stream(spark, f"{scratch}/src", records.schema, max_files_per_trigger=1)
    counts, table = streams.file_counts(plan, stream), f"{scratch}/table"
    streams.run_to_end(streams.maintain_table(counts, table, f"{scratch}/ckpt", streams.FILE_KEYS, batches_per_stretch=3))
    got = streams.current_counts(spark, table, streams.FILE_KEYS)
    assert {f.split("/from=")[1].split("/")[0] for f in got.inputFiles()} == {"6"}
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, streams.file_counts(plan, records).collect()))


def test_run_history_keeps_one_row_per_attempt(spark, scratch):
    from datetime import datetime, timezone

    from qualigate.sources.store import RunHistory

    history = RunHistory(spark, f"{scratch}/runs")
    start = datetime(2025, 7, 1, tzinfo=timezone.utc)
    assert history.next_attempt("run-x") == 1
    history.record("run-x", "T", 1, start, "RUNNING")
    history.record("run-x", "T", 1, start, "FAILED", "stopped")
    assert history.next_attempt("run-x") == 2
    history.record("run-x", "T", 2, start, "RUNNING")
    history.record("run-x", "T", 2, start, "SUCCEEDED")
    rows = sorted((r.RunID, r.attempt, r.status) for r in history.read().collect())
    assert rows == [("run-x", 1, "FAILED"), ("run-x", 2, "SUCCEEDED")]


def test_compaction_rewrites_only_affected_runs(spark, scratch):
    from datetime import datetime

    from qualigate.schemas import VIOLATION_SCHEMA

    store = ViolationStore(spark, f"{scratch}/store")

    def row(run, key, ts):
        return (run, "S", "A", "T", "a", "DQ6", key, "null", "ER6", "Reject", "a column has null value", ts, "1")

    # Made-up store: r1 clean; r2 has an exact repeat and a row of a stopped attempt.
    rows = [row("r1", 1, "2025-01-01 00:00:10"), row("r2", 1, "2025-02-01 00:00:10"),
            row("r2", 1, "2025-02-01 00:00:10"), row("r2", 2, "2025-01-31 23:00:00")]
    store.replace_all(spark.createDataFrame(rows, VIOLATION_SCHEMA))
    runs = spark.createDataFrame(
        [("r2", "T", 1, datetime(2025, 1, 31, 22, 0), None, "FAILED", None),
         ("r2", "T", 2, datetime(2025, 2, 1, 0, 0), None, "SUCCEEDED", None)],
        "RunID string, Table_Name string, attempt int, started_at timestamp, ended_at timestamp, status string, note string",
    )
    r1_files = sorted(glob.glob(f"{scratch}/store/RunID=r1/*"))
    after = pipeline.compact(store, runs)
    assert sorted(glob.glob(f"{scratch}/store/RunID=r1/*")) == r1_files
    assert sorted((r.RunID, r.Primary_key_val) for r in after.collect()) == [("r1", 1), ("r2", 1)]


def test_stored_path_agrees_with_the_main_path(spark, scratch):
    from qualigate.operators import violation_log as vlog

    d = data_dir("sf0.01")
    records, plan = jobs.app_plan(spark, d)
    run = RunStamp("run-p", "2025-07-01 00:00:00")
    store = ViolationStore(spark, f"{scratch}/store")
    store.write_run(plan.violations(records, "rec_id", run), run.run_id)
    stored = store.read([run.run_id])
    no_runs = spark.createDataFrame([], "RunID string, Table_Name string, attempt int, started_at timestamp, ended_at timestamp, status string, note string")
    counted = vlog.counted_rows(stored, no_runs)
    main_audit = sorted(tuple(r) for r in rep.audit_report(plan, records, run).collect())
    stored_audit = sorted(tuple(r) for r in vlog.stored_audit(counted, run.run_id, plan, records).collect())
    assert main_audit == stored_audit
    main_acc = sorted(r.rec_id for r in rep.accepted_records(plan, records).collect())
    stored_acc = sorted(r.rec_id for r in vlog.stored_accepted(counted, records).collect())
    assert main_acc == stored_acc


def test_hourly_counts_with_a_watermark_finalise_hours(spark, scratch):
    d = data_dir("sf0.001")
    records = spark.read.parquet(f"{d}/app_records.parquet")
    records.write.parquet(f"{scratch}/src")
    plan = CheckPlan.build(spark.read.parquet(f"{d}/dq_bindings.parquet"), records.columns)
    stream = streams.record_stream(spark, f"{scratch}/src", records.schema)
    counts = streams.hourly_counts(plan, stream, watermark="3650 days")
    query = (
        counts.writeStream.outputMode("update").format("memory").queryName("hourly_wm")
        .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start()
    )
    streams.run_to_end(query)
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM hourly_wm").collect())
    want = sorted(tuple(r) for r in streams.hourly_counts(plan, records).collect())
    assert got == want


def test_table_stream_reads_a_file_or_a_folder(spark, scratch):
    d = data_dir("sf0.001")
    records = spark.read.parquet(f"{d}/app_records.parquet")
    records.repartition(3).write.parquet(f"{scratch}/app_records.parquet")
    for i, path in enumerate((f"{d}/app_records.parquet", f"{scratch}/app_records.parquet")):
        stream = streams.table_stream(spark, path, records.schema)
        query = stream.writeStream.format("parquet").option("path", f"{scratch}/out{i}").option(
            "checkpointLocation", f"{scratch}/ck{i}"
        ).trigger(availableNow=True).start()
        streams.run_to_end(query)
        assert spark.read.parquet(f"{scratch}/out{i}").count() == records.count()


def _write_extract(folder, records):
    """A made-up extract and bindings that reject a missing `a`."""
    with open(f"{folder}/rec.csv", "w") as fh:
        fh.write("rec_id,a\n" + records)
    return f"{folder}/rec.csv", _write_bindings(folder)


def _write_bindings(folder):
    with open(f"{folder}/bind.csv", "w") as fh:
        fh.write("Data_Source_Name,Application_Name,Table_Name,Attribute_Name,Rules_Applicable,Action,Priority\nS,A,T,a,DQ6,Reject,1\n")
    return f"{folder}/bind.csv"


def test_key_that_is_no_number_stops_a_run_before_it_writes(spark, scratch):
    out = pipeline.RunOutputs.under(f"{scratch}/out", "r1")
    with pytest.raises(Exception, match="record key rec_id is not a whole number: K-1"):
        pipeline.run_check(spark, *_write_extract(scratch, "1,x\nK-1,\n"), out, RunStamp("r1", "2025-07-01 00:00:00"))
    assert not os.path.exists(f"{scratch}/out")


def test_violation_under_another_label_is_open_while_its_run_is_the_latest(spark):
    from qualigate.operators.violation_log import violation_age
    from qualigate.schemas import VIOLATION_SCHEMA

    # Made-up history: both runs checked table T; the binding carries label X.
    runs = spark.sql(
        "SELECT * FROM VALUES ('r1', 'T', 1, TIMESTAMP '2025-01-01', 'SUCCEEDED'), ('r2', 'T', 1, TIMESTAMP '2025-02-01', 'SUCCEEDED')"
        " AS t(RunID, Table_Name, attempt, started_at, status)"
    )
    row = lambda run, key: (run, "S", "A", "X", "a", "DQ6", key, "null", "ER6", "Reject", "m", "2025-02-01 00:00:10", "1")
    ages = violation_age(spark.createDataFrame([row("r1", 1), row("r1", 2), row("r2", 2)], VIOLATION_SCHEMA), runs)
    assert {r.Primary_key_val: r.open for r in ages.collect()} == {1: False, 2: True}


def test_repeating_a_monthly_load_changes_nothing(spark, scratch):
    d = data_dir("sf0.001")
    records = spark.read.parquet(f"{d}/app_records.parquet").where("loaded_at < '2025-03-01'")
    plan = CheckPlan.build(spark.read.parquet(f"{d}/dq_bindings.parquet"), records.columns)
    first = pipeline.load_master_by_month(spark, records, plan, scratch).collect()
    again = pipeline.load_master_by_month(spark, records, plan, scratch).collect()
    assert all((r.inserted, r.replaced) == (0, 0) for r in again)
    assert {(r.master_rows, r.history_rows) for r in again} == {(first[-1].master_rows, first[-1].history_rows)}


def test_records_without_load_time_reach_master_and_history(spark, scratch):
    source = data_dir("sf0.001")
    for table in ("dq_bindings", "dq_runs"):
        shutil.copy(f"{source}/{table}.parquet", scratch)
    records = spark.read.parquet(f"{source}/app_records.parquet")
    records.withColumn("loaded_at", F.lit(None).cast(records.schema["loaded_at"].dataType)).write.parquet(f"{scratch}/app_records.parquet")
    apps = master.keyed_rows(jobs.accepted_records(spark, scratch)).select("app_key").distinct().count()
    assert apps > 0
    assert jobs.merge_accepted_into_app_master(spark, scratch).count() == apps
    assert jobs.app_master_history(spark, scratch).where("is_current").count() == apps
