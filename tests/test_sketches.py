"""Approximate aggregates against exact counts and ranks computed in DuckDB."""


import pytest

import frames
from tidemart.plans import sketches


def close_enough(approx, exact):
    return abs(approx - exact) <= (0.05 * exact if exact >= 100 else 5)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_merchant_customers(spark, request, which):
    d = request.getfixturevalue(which)
    exact = dict(frames.duck(d, "SELECT merchant_id, count(DISTINCT customer_id) FROM raw_transactions "
                                "WHERE amount > 0 AND merchant_id IS NOT NULL GROUP BY 1").records)
    got = {r.merchant_id: r.approx_customers for r in sketches.merchant_customers_approx(spark, d).collect()}
    assert set(got) == set(exact)
    assert sum(close_enough(got[k], exact[k]) for k in exact) >= 0.95 * len(exact)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_daily_learners(spark, request, which):
    d = request.getfixturevalue(which)
    sql = ("SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE), lesson_id, count(DISTINCT user_id), count(DISTINCT "
           "CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> '' THEN trim(split_part(forwarded_for, ',', 1)) "
           "ELSE coalesce(remote_addr, 'unknown') END) FROM app_requests WHERE lesson_id IS NOT NULL GROUP BY 1, 2")
    exact = {(a, b): (c, e) for a, b, c, e in frames.duck(d, sql).records}
    got = {(r.day, r.lesson_id): (r.approx_learners, r.approx_clients)
           for r in sketches.daily_active_learners_approx(spark, d).collect()}
    assert set(got) == set(exact)
    ok = sum(close_enough(got[k][0], exact[k][0]) and close_enough(got[k][1], exact[k][1]) for k in exact)
    assert ok >= 0.95 * len(exact)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_kwh_quantiles(spark, request, which):
    d = request.getfixturevalue(which)
    rows = frames.duck(d, "SELECT household_id, list(CAST(kwh_consumed AS DOUBLE) ORDER BY kwh_consumed) "
                          "FROM raw_meter_readings WHERE reading_id IS NOT NULL AND kwh_consumed >= 0 "
                          "AND household_id IS NOT NULL GROUP BY 1").records
    values = dict(rows)
    got = {r.household_id: r for r in sketches.household_kwh_quantiles_approx(spark, d).collect()}
    assert set(got) == set(values)
    for hh, vals in values.items():
        r = got[hh]
        assert r.readings == len(vals)
        for q, v in ((0.5, r.p50_kwh), (0.95, r.p95_kwh)):
            target = q * len(vals)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (hh, v)
            assert min(abs(k - target) for k in ranks) <= max(1.0, 0.01 * len(vals)) + 1, (hh, q)
