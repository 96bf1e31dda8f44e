"""Estimates against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest

from qualigate.plans import jobs
from qualigate.plans import expected_sql as ref
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    d = data_dir(folder)
    got = {r["attribute"]: r for r in jobs.approx_distinct_values_per_attribute(spark, d).collect()}
    assert sorted(got) == sorted(ref.APP_ATTRIBUTES)
    for a in ref.APP_ATTRIBUTES:
        exact, non_null = duck(d).execute(
            f'SELECT count(DISTINCT "{a}"), count("{a}") FROM app_records'
        ).fetchone()
        assert got[a]["non_null"] == non_null
        assert abs(got[a]["distinct_estimate"] - exact) <= 0.05 * exact, (a, got[a], exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_within_one_percent_of_rank(spark, folder):
    d = data_dir(folder)
    got = {r["attribute"]: r for r in jobs.approx_value_length_quantiles(spark, d).collect()}
    for a in ref.APP_ATTRIBUTES:
        lengths = sorted(
            x[0] for x in duck(d).execute(f'SELECT length("{a}") FROM app_records WHERE "{a}" IS NOT NULL').fetchall()
        )
        n = len(lengths)
        assert got[a]["max_length"] == lengths[-1]
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            value = got[a][col]
            assert value in lengths
            target = max(1, math.ceil(q * n))
            lo = lengths.index(value) + 1
            hi = n - lengths[::-1].index(value)
            tol = 0.01 * n
            assert lo - tol <= target <= hi + tol, (a, col, value, target, lo, hi)


def test_profiles_keep_every_attribute(spark):
    from qualigate.operators import profiles as prof

    # Made-up table: one attribute always NULL, and an empty copy.
    df = spark.createDataFrame([(1, None, "a"), (2, None, " ")], "rec_id long, x string, y string")
    for data in (df, df.limit(0)):
        comp = {r.attribute: r for r in prof.attribute_completeness(data, ["x", "y"]).collect()}
        dist = {r.attribute: r for r in prof.approx_distinct_values(data, ["x", "y"]).collect()}
        lens = {r.attribute: r for r in prof.approx_length_quantiles(data, ["x", "y"]).collect()}
        assert set(comp) == set(dist) == set(lens) == {"x", "y"}
        assert dist["x"].non_null == 0 and lens["x"].max_length is None
    comp = {r.attribute: r for r in prof.attribute_completeness(df, ["x", "y"]).collect()}
    assert (comp["x"].rows, comp["x"].nulls, comp["y"].blanks, comp["x"].completeness) == (2, 2, 1, 0.0)
