"""Behaviour on small inputs built here, including odd rows.

All records and bindings below are made up for the tests.
"""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from qualigate import CheckPlan, RunStamp
from qualigate.operators import reports as rep
from qualigate.schemas import AUDIT_COLUMNS, REPORT_COLUMNS, VIOLATION_COLUMNS

RUN = RunStamp("run-t", "2025-07-01 00:00:00")
BIND_SCHEMA = "Data_Source_Name string, Application_Name string, Table_Name string, Attribute_Name string, Rules_Applicable string, Action string, Priority string"

# Seven attributes with the keys at which each is NULL, its action and priority.
GOLDEN = [
    ("AppID", "Reject", "1", [2, 4, 102]),
    ("AppStatus", "Reject", "1", [7, 8, 11, 33, 40, 45]),
    ("ApplicationType", "Warning", "2", [2, 8, 26, 35, 44, 54, 66, 75, 86, 98, 101]),
    ("AppFullName", "Warning", "2", [4, 13, 31, 52, 73, 93, 99, 101]),
    ("AppShortName", "Warning", "2", [4, 21, 36, 51, 66, 83, 98]),
    ("AppDescription", "Warning", "2", [5, 33, 40, 52, 57, 62, 74, 88, 99]),
    ("AppOwner", "Warning", "2", [6, 8, 28, 43, 58, 70, 81, 93, 98, 101]),
]


def golden(spark):
    rows = []
    for k in range(1, 103):
        rows.append((k, *[None if k in nulls else f"v{k}" for _, _, _, nulls in GOLDEN]))
    schema = "ID long, " + ", ".join(f"{a} string" for a, _, _, _ in GOLDEN)
    records = spark.createDataFrame(rows, schema)
    bindings = spark.createDataFrame(
        [("MS1", "AIT1", "AIT_Table_1", a, "DQ6", act, pri) for a, act, pri, _ in GOLDEN], BIND_SCHEMA
    )
    return records, bindings


def test_golden_sample_in_legacy_mode(spark):
    records, bindings = golden(spark)
    plan = CheckPlan.build(bindings, records.columns, compat=True)
    report = rep.violation_report(plan.violations(records, "ID", RUN), compat=True).collect()
    assert len(report) == 54
    assert sum(r.Action == "Reject" for r in report) == 9
    assert [r.Primary_key_val for r in report[:9]] == [2, 4, 7, 8, 11, 33, 40, 45, 102]
    by_key = {(r.Attribute_Name, r.Primary_key_val): r for r in report}
    assert by_key[("AppID", 2)].ErrMsg == "AppID cloumn has null Value"
    assert by_key[("ApplicationType", 2)].ErrMsg == "A cloumn has null Value"
    assert {r.ErrVal for r in report} == {"null"} and {r.ErrCd for r in report} == {"ER6"}
    assert len(rep.audit_report(plan, records, RUN, "ID").collect()) == 39
    assert rep.accepted_records(plan, records).count() == 93
    assert rep.accepted_records(plan, records, compat=True).count() == 30
    audit = {r.primary_key_val: r for r in rep.audit_report(plan, records, RUN, "ID").collect()}
    for k in (7, 11, 45, 102):
        assert audit[k].Warning_attributes is None and audit[k].inComingRule is None
    for k in (2, 4, 8, 33, 40):
        assert audit[k].Rejected_attributes and audit[k].Warning_attributes


def test_default_messages_hold_the_whole_name(spark):
    records, bindings = golden(spark)
    plan = CheckPlan.build(bindings, records.columns)
    msgs = {r.ErrMsg for r in plan.violations(records, "ID", RUN).where(F.col("Action") == "Warning").collect()}
    assert "ApplicationType column has null value" in msgs


def test_empty_inputs_give_empty_reports_with_schemas(spark):
    records = spark.createDataFrame([(1, "x")], "rec_id long, a string")
    for bindings in (
        spark.createDataFrame([], BIND_SCHEMA),
        spark.createDataFrame([("S", "A", "T", "a", "DQ6", "Reject", "1")], BIND_SCHEMA),
    ):
        plan = CheckPlan.build(bindings, records.columns)
        v = plan.violations(records, "rec_id", RUN)
        assert v.columns == list(VIOLATION_COLUMNS) and v.count() == 0
        assert rep.violation_report(v).columns == list(REPORT_COLUMNS)
        assert rep.audit_report(plan, records, RUN).columns == list(AUDIT_COLUMNS)
        assert rep.accepted_records(plan, records).count() == 1
    no_records = spark.createDataFrame([], "rec_id long, a string")
    plan = CheckPlan.build(spark.createDataFrame([("S", "A", "T", "a", "DQ6", "Reject", "1")], BIND_SCHEMA), ["rec_id", "a"])
    assert plan.violations(no_records, "rec_id", RUN).count() == 0


def test_all_governed_null_with_warnings_only(spark):
    records = spark.createDataFrame([(1, None, None)], "rec_id long, a string, b string")
    bindings = spark.createDataFrame(
        [("S", "A", "T", c, "DQ6", "Warning", "1") for c in "ab"], BIND_SCHEMA
    )
    plan = CheckPlan.build(bindings, records.columns)
    audit = rep.audit_report(plan, records, RUN).collect()
    assert len(audit) == 1 and audit[0].Pass_attribute is None
    assert audit[0].Warning_attributes == "[a:null, b:null]"
    assert rep.accepted_records(plan, records).count() == 1
    assert rep.audit_report(plan, records, RUN, compat=True).count() == 0


def test_priorities_sort_as_numbers_then_text(spark):
    records = spark.createDataFrame([(1, None, None, None)], "rec_id long, a string, b string, c string")
    bindings = spark.createDataFrame(
        [("S", "A", "T", "a", "DQ6", "Warning", "x"), ("S", "A", "T", "b", "DQ6", "Warning", "10"),
         ("S", "A", "T", "c", "DQ6", "Warning", "2")], BIND_SCHEMA
    )
    plan = CheckPlan.build(bindings, records.columns)
    v = plan.violations(records, "rec_id", RUN)
    assert [r.Attribute_Name for r in rep.violation_report(v).collect()] == ["c", "b", "a"]
    assert [r.Attribute_Name for r in rep.violation_report(v, compat=True).collect()] == ["b", "c", "a"]


def test_binding_quirks(spark, caplog):
    records = spark.createDataFrame([(1, None, None, None, None)], "rec_id long, a string, b string, c string, d string")
    bindings = spark.createDataFrame(
        [
            ("S", "A", "T", "a", "DQ6", "Reject", "1"),
            ("S", "A", "T", "a", "DQ6", "Reject", "1"),  # exact repeat counts once
            ("S", "A", "T", "a", "DQ6", "Warning", "1"),  # second severity on the same column
            ("S", "A", "T", "b", "|DQ6| DQ6 |DQ6", "Warning", "1"),  # leading pipe, spaces, repeats
            ("S", "A", "T", "c", None, "Reject", "1"),
            ("S", "A", "T", "c", "DQ1", "Reject", "1"),
            ("S", "A", "T", "c", "dq6", "Reject", "1"),
            ("S", "A", "T", "c", "DQ9", "Reject", "1"),
            ("S", "A", "T", "d", "DQ6", None, "1"),
            ("S", "A", "T", "d", "DQ6", "reject", "1"),
            ("S", "A", "T", "d", "DQ6", "Ignore", "1"),
            ("S", "A", "T", "D", "DQ6", "Reject", "1"),  # differs only in case: ignored
        ],
        BIND_SCHEMA,
    )
    with caplog.at_level(logging.WARNING):
        plan = CheckPlan.build(bindings, records.columns)
    got = sorted((r.Attribute_Name, r.Action) for r in plan.violations(records, "rec_id", RUN).collect())
    assert got == [("a", "Reject"), ("a", "Warning"), ("b", "Warning")]
    assert rep.accepted_records(plan, records).count() == 0
    assert "unknown action" in caplog.text and "unknown rule code 'DQ9'" in caplog.text


def test_awkward_column_names_are_checked_and_kept(spark):
    records = spark.createDataFrame(
        [(1, None, "x", "y", None, "z")], "rec_id long, id string, Action string, RunId string, `a b` string, `a.b` string"
    )
    bindings = spark.createDataFrame(
        [("S", "A", "T", c, "DQ6", "Warning", "1") for c in ("id", "Action", "RunId", "a b", "a.b")], BIND_SCHEMA
    )
    plan = CheckPlan.build(bindings, records.columns)
    got = sorted(r.Attribute_Name for r in plan.violations(records, "rec_id", RUN).collect())
    assert got == ["a b", "id"]
    acc = rep.accepted_records(plan, records)
    assert acc.columns == records.columns and acc.collect() == records.collect()
    assert rep.audit_report(plan, records, RUN).collect()[0].Pass_attribute == "[Action:x, RunId:y, a.b:z]"


def test_label_filter_and_one_run_time(spark):
    records, bindings = golden(spark)
    other = spark.createDataFrame([("MS2", "AIT2", "OTHER", "AppID", "DQ6", "Warning", "3")], BIND_SCHEMA)
    all_b = bindings.unionByName(other)
    v = CheckPlan.build(all_b, records.columns).violations(records, "ID", RUN)
    assert v.where(F.col("Table_Name") == "OTHER").count() == 3
    assert {r.Run_Timestamp for r in v.collect()} == {RUN.run_time}
    only = CheckPlan.build(all_b, records.columns, table_label="AIT_Table_1").violations(records, "ID", RUN)
    assert only.where(F.col("Table_Name") == "OTHER").count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    records, bindings = golden(spark)
    plan = CheckPlan.build(bindings, records.columns)
    outs = []
    for n in (1, 8):
        r = records.repartition(n)
        outs.append(
            (
                [tuple(x) for x in rep.violation_report(plan.violations(r, "ID", RUN)).collect()],
                sorted(tuple(x) for x in rep.audit_report(plan, r, RUN, "ID").collect()),
                sorted(tuple(x) for x in rep.passed_attributes(plan, r, "ID").collect()),
            )
        )
    assert outs[0] == outs[1]


def test_accepted_and_rejected_split_the_records(spark):
    records, bindings = golden(spark)
    plan = CheckPlan.build(bindings, records.columns)
    acc = {r.ID for r in rep.accepted_records(plan, records).collect()}
    rej = {r.ID for r in rep.rejected_records(plan, records).collect()}
    assert not acc & rej and acc | rej == set(range(1, 103))


def test_validation_is_one_scan_without_shuffle(spark):
    records, bindings = golden(spark)
    plan = CheckPlan.build(bindings, records.columns)
    for df in (plan.violations(records, "ID", RUN), rep.accepted_records(plan, records), rep.rejected_records(plan, records), rep.audit_report(plan, records, RUN, "ID")):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in text and "Exchange rangepartitioning" not in text, text


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_breakdowns_aggregate_map_side_before_one_shuffle(spark):
    from qualigate.plans import jobs
    from tests.conftest import data_dir

    d = data_dir("sf0.001")
    for job in (jobs.quality_by_app_id, jobs.completeness_by_owner, jobs.count_violations):
        text = _executed(job(spark, d))
        assert text.count("Exchange hashpartitioning") == 1, text
        assert "partial_" in text, text


def test_dense_keys_range_partition_the_rows(spark):
    from qualigate.plans import jobs
    from tests.conftest import data_dir

    text = _executed(jobs.assign_record_keys(spark, data_dir("sf0.001")))
    # The rows were range-partitioned and checkpointed; only the per-partition
    # counts meet in one partition.
    assert "Window" in text and "BroadcastHashJoin" in text, text


def test_wide_table_is_checked_in_one_scan(spark, tmp_path):
    from qualigate import DEFAULT_RULES, Rule

    width, rows = 203, 40
    value = lambda key, k: None if (key + k) % 7 == 0 else " x" if (key * k) % 11 == 0 else "x"
    records = spark.createDataFrame([(key, *(value(key, k) for k in range(width))) for key in range(rows)], "rec_id long, " + ", ".join(f"c{k} string" for k in range(width)))
    records.write.parquet(f"{tmp_path}/wide")
    records = spark.read.parquet(f"{tmp_path}/wide")
    bindings = spark.createDataFrame([("S", "A", "T", f"c{k}", "DQ6|DQ1", "Warning", "1") for k in range(width)], BIND_SCHEMA)
    spaced = lambda constant: Rule("DQ1", "ER1", lambda c: c != F.trim(c), lambda c: c, lambda a: a, constant)
    missing = {(key, f"c{k}", "DQ6", "null") for key in range(rows) for k in range(width) if value(key, k) is None}
    for rules, text in ((DEFAULT_RULES, ""), (DEFAULT_RULES.with_rule(spaced("spaces")), "spaces"), (DEFAULT_RULES.with_rule(spaced(None)), " x")):
        found = CheckPlan.build(bindings, records.columns, rules).violations(records, "rec_id", RUN)
        want = missing | {(key, f"c{k}", "DQ1", text) for key in range(rows) for k in range(width) if text and value(key, k) == " x"}
        got = [(r.Primary_key_val, r.Attribute_Name, r.inComingRule, r.ErrVal) for r in found.collect()]
        assert len(got) == len(want) and set(got) == want
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan parquet") == 1
