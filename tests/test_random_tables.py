"""Seeded random tables and bindings against a brute-force Python check.

Every record and binding here is generated by the test."""

from __future__ import annotations

import random

import pytest

from qualigate import CheckPlan, RunStamp
from qualigate.operators import reports as rep

COLUMNS = ["a", "b", "c", "d", "e"]
VALUES = [None, None, "", " ", "null", "x", " y ", "z,1", 'q"']
ACTIONS = ["Reject", "Warning", " Reject ", "Warning ", "\tReject", "reject", None, "Ignore"]
RULES = ["DQ6", "DQ1|DQ6", "|DQ6", "DQ6| DQ6 ", "dq6", "DQ9", None, "DQ1"]
LABELS = ["T1", "T2", None]
RUN = RunStamp("r", "2025-07-01 00:00:00")


def codes(rules):
    return {p.strip(" ") for p in (rules or "").split("|") if p.strip(" ")}


def brute_force(rows, bindings):
    distinct = sorted(set(bindings), key=repr)
    usable = [b for b in distinct if b[3] in COLUMNS and (b[5] or "").strip(" ") in ("Reject", "Warning") and b[5] is not None and "DQ6" in codes(b[4])]
    violations = []
    for row in rows:
        rec = dict(zip(["rec_id", *COLUMNS], row))
        for b in usable:
            if rec[b[3]] is None:
                violations.append((rec["rec_id"], b[0], b[1], b[2], b[3], b[5], b[6]))
    return violations


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_tables_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, *[rnd.choice(VALUES) for _ in COLUMNS]) for i in range(1, 301)]
    names = COLUMNS + ["A", "zz"]
    bindings = [
        (rnd.choice(["S1", None]), "APP", rnd.choice(LABELS), rnd.choice(names), rnd.choice(RULES), rnd.choice(ACTIONS), rnd.choice(["1", "2", "x", None]))
        for _ in range(14)
    ]
    bindings += bindings[:3]  # exact repeats
    records = spark.createDataFrame(rows, "rec_id long, " + ", ".join(f"{c} string" for c in COLUMNS)).repartition(4)
    bdf = spark.createDataFrame(
        bindings,
        "Data_Source_Name string, Application_Name string, Table_Name string, Attribute_Name string, Rules_Applicable string, Action string, Priority string",
    )
    plan = CheckPlan.build(bdf, records.columns)
    got = sorted(
        ((r.Primary_key_val, r.Data_Source_Name, r.Application_Name, r.Table_Name, r.Attribute_Name, r.Action, r.Priority)
         for r in plan.violations(records, "rec_id", RUN).collect()),
        key=repr,
    )
    want = sorted(brute_force(rows, bindings), key=repr)
    assert got == want
    rejected = {v[0] for v in want if v[5].strip(" ") == "Reject"}
    assert sorted(r.rec_id for r in rep.accepted_records(plan, records).collect()) == sorted(
        r[0] for r in rows if r[0] not in rejected
    )
    audit = rep.audit_report(plan, records, RUN).collect()
    expected_groups = {(v[0], v[3]) for v in want}
    assert {(r.primary_key_val, r.table_name) for r in audit} == expected_groups
