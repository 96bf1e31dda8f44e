"""Scalar helpers on small made-up values."""

from __future__ import annotations

import json
from bisect import bisect_right

from pyspark.sql import functions as F

from qualigate import CheckPlan
from qualigate.functions.expressions import (
    priority_number,
    render_list,
    sorted_tokens,
    trim_spaces,
    utc_time_of_text,
    violation_json,
)
from qualigate.operators.binding_versions import newest_by


def test_priority_numbers(spark):
    texts = ["1", " 1", "+5", "-2", "007", "1.5", "x", "", "\t3", "99999999999999999999", None]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(priority_number("p")).collect()]
    assert got == [1, 1, 5, -2, 7, None, None, None, None, None, None]


def test_trim_keeps_tabs(spark):
    df = spark.createDataFrame([(" Reject ",), ("\tReject",), (None,)], "a string")
    assert [r[0] for r in df.select(trim_spaces("a")).collect()] == ["Reject", "\tReject", None]


def test_tokens_sorted_by_code_point_and_rendered(spark):
    df = spark.createDataFrame([("é", "a", "Z", None, "a")], "c1 string, c2 string, c3 string, c4 string, c5 string")
    arr = sorted_tokens([F.col(c) for c in df.columns])
    row = df.select(arr.alias("arr"), render_list(arr).alias("text"), render_list(F.array().cast("array<string>")).alias("empty")).first()
    assert row.arr == ["Z", "a", "é"]
    assert row.text == "[Z, a, é]" and row.empty is None


def test_violation_json_escapes(spark):
    df = spark.createDataFrame([('we"ird', "null")], "a string, v string")
    text = df.select(violation_json(F.col("a"), F.col("v"))).first()[0]
    assert text == '{"Attribute_Name":"we\\"ird","ErrVal":"null"}'
    assert json.loads(text) == {"Attribute_Name": 'we"ird', "ErrVal": "null"}


def test_utc_text_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-02-08 04:02:57",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        secs = df.select(F.unix_seconds(utc_time_of_text("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert secs == 1738987377


def test_bindings_of_other_tables_do_not_stop_a_check(spark):
    schema = "Data_Source_Name string, Application_Name string, Table_Name string, Attribute_Name string, Rules_Applicable string, Action string, Priority string"
    own = spark.createDataFrame([("S", "A", "T", "a", "DQ6", "Reject", str(i % 5)) for i in range(10)], schema)
    others = spark.range(1_100_000).selectExpr("'S'", "'A'", "'U'", "concat('col', id)", "'DQ6'", "'Reject'", "'1'")
    assert len(CheckPlan.build(own.unionAll(others), ["a"]).bound) == 5


def test_column_names_with_backticks(spark):
    schema = "Data_Source_Name string, Application_Name string, Table_Name string, Attribute_Name string, Rules_Applicable string, Action string, Priority string"
    records = spark.createDataFrame([(1, None)], "rec_id long, `we``ird` string")
    bindings = spark.createDataFrame([("S", "A", "T", "we`ird", "DQ6", "Reject", "1")], schema)
    plan = CheckPlan.build(bindings, records.columns)
    from qualigate.operators.checks import RunStamp

    assert [r.Attribute_Name for r in plan.violations(records, "rec_id", RunStamp("r", "t")).collect()] == ["we`ird"]


def test_malformed_stored_time_reads_as_null(spark):
    # Made-up malformed time texts.
    df = spark.createDataFrame([("2025-02-08 04:02:57",), ("08/02/2025",), ("",), (None,)], "s string")
    got = [r[0] is None for r in df.select(utc_time_of_text("s")).collect()]
    assert got == [False, True, True, True]


def test_newest_time_that_is_not_after(spark):
    asked = [None, *range(0, 60)]
    df = spark.createDataFrame([(a,) for a in asked], "t long").select("t", F.timestamp_micros("t").alias("at"))
    for times in ([], [7], [7, 9], [0, 3, 4, 20, 21], list(range(5, 55, 2))):
        got = {r.t: r.found for r in df.select("t", F.unix_micros(newest_by(F.col("at"), times)).alias("found")).collect()}
        assert got == {a: times[bisect_right(times, a) - 1] if a is not None and bisect_right(times, a) else None for a in asked}
