from __future__ import annotations

import math

import pytest
from table_helpers import data_dir, duck

from paddock.plans import sketches as S


def _within_rank(values, q, v, n):
    smaller = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    target = math.ceil(q * n)
    return smaller <= target - 1 + 0.01 * n and at_most >= target - 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lap_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    got = {r.race_id: r for r in S.approx_lap_quantiles_job(spark, folder).collect()}
    rows = duck(folder).execute(
        "SELECT race_id, list(miliseconds) FROM (SELECT DISTINCT * FROM lap_times) "
        "WHERE miliseconds IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(rows)
    for race_id, values in rows:
        r = got[race_id]
        assert r.n_laps == len(values)
        assert r.p50_ms <= r.p90_ms and r.p50_ms in values and r.p90_ms in values
        assert _within_rank(values, 0.5, r.p50_ms, len(values))
        assert _within_rank(values, 0.9, r.p90_ms, len(values))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pit_median_rank_error(spark, scale):
    folder = data_dir(scale)
    got = {r.name: r for r in S.approx_pit_median_job(spark, folder).collect()}
    rows = duck(folder).execute(
        "SELECT c.name, list(p.miliseconds) FROM pit_stops p JOIN results r ON p.race_id = r.race_id "
        "AND p.driver_id = r.driver_id JOIN constructors c ON r.constructor_id = c.id "
        "WHERE p.miliseconds IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(rows)
    for name, values in rows:
        assert got[name].n_stops == len(values)
        assert _within_rank(values, 0.5, got[name].median_ms, len(values))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_drivers_relative_error(spark, scale):
    folder = data_dir(scale)
    got = {r.circuit_id: r for r in S.approx_distinct_drivers_job(spark, folder).collect()}
    rows = duck(folder).execute(
        "SELECT ra.circuit_id, count(DISTINCT l.driver_id), count(*) FROM lap_times l "
        "JOIN races ra ON l.race_id = ra.id GROUP BY 1").fetchall()
    assert len(got) == len(rows)
    for cid, exact, laps in rows:
        assert abs(got[cid].approx_drivers - exact) <= 0.05 * exact
        assert got[cid].exact_laps == laps


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r.driver_id: r.approx_laps for r in S.heavy_hitter_drivers_job(spark, folder).collect()}
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM lap_times").fetchone()[0]
    exact = dict(con.execute("SELECT driver_id, count(*) FROM lap_times GROUP BY 1").fetchall())
    for d, c in exact.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.009 * n:
            assert d not in got
    for d, c in got.items():
        assert abs(c - exact[d]) <= 0.001 * n


def test_heavy_hitters_small_summary(spark):
    # A summary far smaller than the number of values still meets the bound.
    rows = [(i % 7 if i % 3 else i,) for i in range(5000)]
    df = spark.createDataFrame(rows, "v long").repartition(4)
    got = {r.v: r.approx for r in S.heavy_hitters(df, "v", support=0.05, counters=49).collect()}
    exact = {}
    for (v,) in rows:
        exact[v] = exact.get(v, 0) + 1
    for v, c in exact.items():
        if c >= 0.05 * 5000:
            assert v in got and abs(got[v] - c) <= 5000 / 50
