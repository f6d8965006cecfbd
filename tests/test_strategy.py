from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from table_helpers import assert_matches_sql, assert_same_rows, data_dir

from paddock.plans import coverage as C
from paddock.plans import records as R
from paddock.plans import strategy as S
from paddock.plans.reports import recent_reports
from paddock.plans.team_ratings import constructor_pagerank
from paddock.sources.tables import Tables

CASES = [
    (S.neutralised_periods_job, S.NEUTRALISED_PERIODS_SQL),
    (S.undercuts_job, S.UNDERCUTS_SQL),
    (C.race_coverage_job, C.RACE_COVERAGE_SQL),
    (C.team_spells_job, C.TEAM_SPELLS_SQL),
    (R.win_record_history_job, R.WIN_RECORD_HISTORY_SQL),
    (R.overtakes_job, R.OVERTAKES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_periods_of_a_race_stay_apart(spark):
    laps = [(1, d, n, 200 if n in (3, 4, 7) else 100) for d in (1, 2, 3) for n in range(1, 10)]
    rows = S.neutralised_periods(spark.createDataFrame(laps, "race_id long, driver_id long, lap int, miliseconds int")).collect()
    assert sorted(map(tuple, rows)) == [(1, 3, 4, 3, 600.0), (1, 7, 7, 3, 300.0)]


def test_team_scores_match_repeated_passing(spark):
    # Made-up finishing orders: (race, team, place); team 4 always wins and so links to nobody.
    finishes = [(1, 4, 1), (1, 1, 2), (1, 2, 3), (1, 2, 4), (2, 4, 1), (2, 2, 2), (2, 1, 3), (2, 3, 3), (2, 3, 3)]
    results = spark.createDataFrame(finishes, "race_id long, constructor_id long, position_order int")
    races = spark.createDataFrame([(1, 2000), (2, 2000)], "id long, year int")
    points = spark.createDataFrame([(1, 4, 10.0), (2, 4, None), (1, 1, 6.0), (1, 2, 6.0)], "race_id long, constructor_id long, points double")
    rows = {r.constructor_id: r for r in constructor_pagerank(results, races, points).collect()}

    rows_once, teams = set(finishes), (1, 2, 3, 4)
    links = {(a, b): sum(1 for r, t, p in rows_once for s, u, q in rows_once if (r, t, u) == (s, a, b) and p > q and a != b)
             for a in teams for b in teams}
    out = {a: sum(links[a, b] for b in teams) for a in teams}
    score = dict.fromkeys(teams, 0.25)
    for _ in range(300):
        idle = sum(score[a] for a in teams if not out[a])
        score = {b: 0.15 / 4 + 0.85 * (idle / 4 + sum(score[a] * links[a, b] / out[a] for a in teams if out[a])) for b in teams}
    assert {t: r.score for t, r in rows.items()} == pytest.approx(score)
    assert {t: (r.points, r.place) for t, r in rows.items()} == {4: (10, 1), 1: (6, 2), 2: (6, 2), 3: (None, None)}


def test_recent_reports_read_the_clock(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    passed = datetime.now(timezone.utc) - datetime(2025, 1, 1, tzinfo=timezone.utc)
    moved = t.races.withColumn("date", t.races.date + F.lit(passed))
    now = recent_reports(t.results, moved, t.drivers, t.lap_times).collect()
    assert_same_rows(now, recent_reports(t.results, t.races, t.drivers, t.lap_times, "2025-01-01 00:00:00").collect())


def test_undercut(spark):
    # car 2 follows car 1, stops a lap earlier and is ahead once both have stopped
    places = [(1, d, n, float(d if n < 6 else 3 - d)) for d in (1, 2) for n in range(1, 9)]
    laps = spark.createDataFrame(places, "race_id long, driver_id long, lap int, position double")
    stops = spark.createDataFrame([(1, 2, 1, 4.0), (1, 1, 1, 5.0)], "race_id long, driver_id long, stop int, lap double")
    assert [tuple(r) for r in S.undercuts(laps, stops).collect()] == [(1, 2, 1, 1, 4, 5, True)]


def test_shared_wins_raise_the_record_together(spark):
    # Made-up winners: races 1 to 4 by date 1, 3, 2, 4; two drivers share race 2, and race 5 has no date.
    results = spark.createDataFrame([(1, 7, 1.0), (3, 8, 1.0), (2, 7, 1.0), (2, 8, 1.0), (2, 8, 1.0), (4, 9, 1.0), (4, 8, 2.0), (5, 9, 1.0)],
                                    "race_id long, driver_id long, position double")
    races = spark.createDataFrame([(1, "2000-01-01"), (3, "2000-01-02"), (2, "2000-01-03"), (4, "2000-01-04"), (5, None)], "id long, day string")
    rows = R.win_record_history(results, races.selectExpr("id", "CAST(day AS TIMESTAMP_NTZ) AS date")).collect()
    assert sorted(map(tuple, rows)) == [(1, 7, 1, 0, True), (2, 7, 2, 1, True), (2, 8, 2, 1, True), (3, 8, 1, 1, False)]


def test_undercuts_deal_laps_out_for_every_join(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(S, "deal_out", lambda df, *keys, rows=None: dealt.append(keys) or df.repartition(7, *keys))
    # Made-up race: car 2 stops on lap 4 behind car 1, which stops on lap 5.
    laps = spark.createDataFrame([(1, d, n, float(d if n < 5 else 3 - d)) for d in (1, 2) for n in range(1, 9)], "race_id long, driver_id long, lap int, position double")
    stops = spark.createDataFrame([(1, 2, 1, 4.0), (1, 1, 1, 5.0)], "race_id long, driver_id long, stop long, lap double")
    found = S.undercuts(laps, stops)
    assert [r.gained for r in found.collect()] == [True]
    assert len(dealt) == 5


def test_undercuts_shuffle_laps_twice(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(S, "deal_out", lambda df, *keys, rows=None: sizes.append(df.count()) or df.repartition(*keys))
    # Made-up race of 16 laps: car 2 stops on lap 4 behind car 1, which stops on lap 5.
    laps = spark.createDataFrame([(1, d, n, float(d if n < 5 else 3 - d)) for d in (1, 2) for n in range(1, 9)], "race_id long, driver_id long, lap int, position double")
    stops = spark.createDataFrame([(1, 2, 1, 4.0), (1, 1, 1, 5.0)], "race_id long, driver_id long, stop int, lap double")
    assert S.undercuts(laps, stops).count() == 1
    assert sizes.count(16) == 2


def test_undercuts_of_odd_rows(spark):
    # Made-up laps with repeated and empty rows: on lap 3, car 1 has places 1 and 4, car 3 has 2, car 4 has 3 and 5, car 5 has 4, car 6 has 5.
    laps = [(1, 1, 3, 4.0), (1, 1, 3, 1.0), (1, 3, 3, 2.0), (1, 3, 3, 2.0), (1, 4, 3, 5.0), (1, 4, 3, 3.0), (1, 5, 3, 4.0), (1, 6, 3, 5.0),
            (1, None, 3, 3.0), (None, 3, 3, 2.0), (1, 4, 7, 1.0), (1, 4, 7, None), (1, 3, 7, 2.0), (1, 4, None, 1.0)]
    stops = [(1, 4, 1, 4.0), (1, 4, 1, 4.0), (1, 3, 1, 6.0), (1, 1, 1, 5.5), (1, 6, None, 4.0), (1, 5, 1, 8.0), (1, 5, 2, None), (None, 3, 1, 4.0), (1, None, 1, 4.0)]
    found = S.undercuts(spark.createDataFrame(laps, "race_id long, driver_id long, lap int, position double"),
                        spark.createDataFrame(stops, "race_id long, driver_id long, stop int, lap double"))
    assert {tuple(r) for r in found.collect()} == {(1, 4, 1, 3, 4, 6, True), (1, 6, None, 5, 4, 8, None)}
    assert found.count() == 2
