from __future__ import annotations

import contextlib
import io

import pytest
from table_helpers import data_dir

from paddock.plans import history, laps, reports

PLAIN_JOBS = [
    reports.points_leaderboard_job, reports.points_per_race_job, reports.grid_conversion_job,
    reports.comeback_podiums_job, reports.team_mobility_job, reports.pit_stop_performance_job,
    reports.head_to_head_job, laps.fastest_laps_job, laps.race_lap_summary_job, laps.gap_to_leader_job,
    laps.circuit_lap_records_job, laps.pole_margins_job, history.driver_careers_job,
    history.season_standings_job, history.standings_reconciliation_job, history.teammate_battles_job,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[1]


@pytest.mark.parametrize("job", PLAIN_JOBS, ids=[j.__name__ for j in PLAIN_JOBS])
def test_no_cartesian_or_python(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_recent_filter_reaches_scan(spark):
    plan = plan_of(reports.points_per_race_job(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "races" in line and "PushedFilters" in line]
    assert scans and any("GreaterThan(date" in line for line in scans)


def test_fastest_lap_is_an_aggregate_not_a_window(spark):
    plan = plan_of(laps.fastest_laps_job(spark, data_dir("sf0.001")))
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan


def test_lap_scan_reads_only_needed_columns(spark):
    plan = plan_of(reports.points_leaderboard_job(spark, data_dir("sf0.001")))
    lap_scans = [line for line in plan.splitlines() if "lap_times" in line and "ReadSchema" in line]
    assert lap_scans
    for line in lap_scans:
        schema = line.split("ReadSchema:")[1]
        assert "time:" not in schema and "position:" not in schema
