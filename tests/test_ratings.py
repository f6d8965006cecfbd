from __future__ import annotations

import math

import numpy as np

from paddock.plans.ratings import driver_pagerank, driver_strength, teammate_components

SCHEMA = "id long, race_id long, driver_id long, constructor_id long, position double, position_order int, points double"

# Invented results: driver 3 twice in race 1 (two teams), driver 4 only in
# race 3 (a separate community), a tie-free order in each race.
ROWS = [
    (1, 1, 1, 10, 1.0, 1, 25.0), (2, 1, 2, 10, 2.0, 2, 18.0), (3, 1, 3, 11, 3.0, 3, 15.0),
    (4, 1, 3, 12, None, 4, 0.0), (5, 2, 2, 10, 1.0, 1, 25.0), (6, 2, 1, 11, 2.0, 2, 18.0),
    (7, 2, 5, 11, 3.0, 3, 15.0), (8, 3, 4, 20, 1.0, 1, 25.0), (9, 3, 6, 20, 2.0, 2, 18.0),
    (10, 3, 7, 21, None, 3, 0.0), (10, 3, 7, 21, None, 3, 0.0),
]


def _brute_pagerank(rows, d=0.85):
    rows = sorted(set(rows))
    drivers = sorted({r[2] for r in rows})
    ix = {v: i for i, v in enumerate(drivers)}
    n = len(drivers)
    w = np.zeros((n, n))
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[2] != b[2] and a[5] > b[5]:
                w[ix[a[2]], ix[b[2]]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += s[i] * w[i] / out[i]
        dangling = s[out == 0].sum()
        s = (1 - d) / n + d * (flow + dangling / n)
    return {v: s[ix[v]] for v in drivers}


def test_pagerank_matches_explicit_pairs(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.driver_id: r.score for r in driver_pagerank(df).collect()}
    want = _brute_pagerank(ROWS)
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_components_smallest_reachable_id(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.driver_id: (r.component, r.component_size) for r in teammate_components(df).collect()}
    # 1-2 share team 10 in race 1 and 1-5 share team 11 in race 2; driver 3
    # is the only car of its teams in race 1.
    assert got[1] == got[2] == got[5] == (1, 3)
    assert got[3] == (3, 1)
    assert got[4] == (4, 2) and got[6] == (4, 2) and got[7] == (7, 1)


def test_long_chain_of_teammates_needs_few_jobs(spark):
    # invented: 79 drivers on one chain of races, numbered so that the smallest label passes one driver a step
    chain = [1] + [x for k in range(40, 1, -1) for x in (k + 100, k)]
    rows = [(race, 1, driver) for race, pair in enumerate(zip(chain, chain[1:])) for driver in pair]
    links = spark.createDataFrame(rows, "race_id long, constructor_id long, driver_id long")
    spark.sparkContext.setJobGroup("chain", "one chain of team-mates")
    got = teammate_components(links).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("chain")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {(r.component, r.component_size) for r in got} == {(1, 79)} and len(got) == 79
    assert len(jobs) < 200


def test_strength_orders_consistent_winners(spark):
    rows = [(i * 3 + k, i, k + 1, 1, float(k + 1), k + 1, 0.0) for i in range(30) for k in range(3)]
    got = {r.driver_id: r.strength for r in driver_strength(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] > got[2] > got[3]
    assert math.isclose(math.prod(got.values()), 1.0, rel_tol=1e-6)
