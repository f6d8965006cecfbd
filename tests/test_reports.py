from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from table_helpers import assert_matches_sql, assert_same_rows, data_dir, write_tables
from edge_data import AS_OF
from edge_data import TABLES as EDGE

from paddock.functions.columns import recent_race
from paddock.plans import reports as R
from paddock.sources.tables import Tables


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    write_tables(spark, folder, EDGE)
    return Tables(spark, folder)


def test_points_leaderboard_edge(edge):
    df = R.points_leaderboard(edge.results, edge.races, edge.drivers, edge.lap_times, AS_OF)
    assert_same_rows(df.collect(), [("Ana", "Sol", 1, 70.5, 2), ("Bo", "Räi", 3, 38.0, 0), ("Bo", "Räi", 2, 33.0, 1)])
    assert [r.earned_points for r in df.collect()] == [70.5, 38.0, 33.0]


def test_points_per_race_edge(edge):
    df = R.points_per_race(edge.results, edge.races, edge.drivers, AS_OF)
    assert_same_rows(df.collect(), [("Ana", "Sol", 14.3, 5), ("Bo", "Räi", 14.2, 5)])


def test_grid_conversion_edge(edge):
    df = R.grid_conversion(edge.results)
    rows = [tuple(r) for r in df.collect()]
    assert rows == [(1, 0.5, 0.75), (2, 0.33, 1.0), (3, 0.0, 0.0), (15, 1.0, 1.0), (16, 0.0, 1.0), (20, 0.0, 1.0)]


def test_grid_conversion_rounds_half_up(spark):
    rows = [(i, i, 1, 1, 7, None, "x", 1 if i < 29 else 5, 0.0, 1, 1) for i in range(200)]
    df = spark.createDataFrame(
        rows, "id long, race_id long, driver_id long, constructor_id long, grid int, position double,"
              " position_text string, position_order int, points double, laps int, status_id long")
    assert [tuple(r) for r in R.grid_conversion(df).collect()] == [(7, 0.15, 0.15)]


def test_comeback_podiums_edge(edge):
    df = R.comeback_podiums(edge.results, edge.drivers, edge.races)
    rows = [(r.forename, r.surname, r.position_order, r.grid, r.date.date().isoformat()) for r in df.collect()]
    assert rows == [("Bo", "Räi", 3, 20, "2019-06-01"), ("Ana", "Sol", 3, 16, "2018-06-01")]


def test_team_mobility_edge_and_empty(edge):
    assert [tuple(r) for r in R.team_mobility(edge.results, edge.races, AS_OF).collect()] == [(0.5, 0.25, 0.0)]
    empty = R.team_mobility(edge.results, edge.races, "2030-01-01 00:00:00").collect()
    assert [tuple(r) for r in empty] == [(None, None, None)]
    assert R.points_per_race(edge.results, edge.races, edge.drivers, "2030-01-01 00:00:00").count() == 0


def test_pit_stop_performance_edge(edge):
    df = R.pit_stop_performance(edge.pit_stops, edge.results, edge.constructors)
    assert_same_rows(df.collect(), [
        ("Blue", 20000, 20000.0, 20000, 1),
        ("Green", 20000, 20000.0, 20000, 1),
        ("Red", 21000, 21667.333333333332, 22002, 1),
    ])


def test_head_to_head_edge(edge):
    df = R.head_to_head(edge.results, edge.drivers, ["ana_sol", "bo_rai"])
    assert_same_rows(df.collect(), [
        ("Ana", "Sol", 3, 0.5, 5, 0.8333333333333334, 6),
        ("Bo", "Räi", 0, 0.0, 2, 0.6666666666666666, 3),
    ])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (R.points_leaderboard_job, R.POINTS_LEADERBOARD_SQL),
        (R.points_per_race_job, R.POINTS_PER_RACE_SQL),
        (R.grid_conversion_job, R.GRID_CONVERSION_SQL),
        (R.comeback_podiums_job, R.COMEBACK_PODIUMS_SQL),
        (R.team_mobility_job, R.TEAM_MOBILITY_SQL),
        (R.pit_stop_performance_job, R.PIT_STOP_PERFORMANCE_SQL),
        (R.head_to_head_job, R.HEAD_TO_HEAD_SQL),
    ],
)
def test_reports_match_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_leaderboard_sorted(spark):
    rows = R.points_leaderboard_job(spark, data_dir("sf0.01")).collect()
    pts = [r.earned_points for r in rows]
    assert pts == sorted(pts, reverse=True)


def test_recent_races_count_back_from_now(spark):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    races = spark.createDataFrame([(days, now - timedelta(days=days)) for days in (-5, 3, 1825, 1826, 1830)], "id long, date timestamp_ntz")
    assert {r.id for r in races.where(recent_race("date")).collect()} == {-5, 3, 1825}
