from __future__ import annotations

import pytest
from table_helpers import assert_matches_sql, data_dir

from paddock.plans import history as H
from paddock.plans import laps as L

CASES = [
    (H.driver_careers_job, H.DRIVER_CAREERS_SQL),
    (H.constructor_seasons_job, H.CONSTRUCTOR_SEASONS_SQL),
    (H.season_standings_job, H.SEASON_STANDINGS_SQL),
    (H.standings_reconciliation_job, H.STANDINGS_RECONCILIATION_SQL),
    (H.constructor_standings_reconciliation_job, H.CONSTRUCTOR_STANDINGS_RECONCILIATION_SQL),
    (H.constructor_season_standings_job, H.CONSTRUCTOR_SEASON_STANDINGS_SQL),
    (H.positions_gained_job, H.POSITIONS_GAINED_SQL),
    (H.teammate_battles_job, H.TEAMMATE_BATTLES_SQL),
    (H.retirement_rates_job, H.RETIREMENT_RATES_SQL),
    (H.youngest_winners_job, H.YOUNGEST_WINNERS_SQL),
    (H.nationality_points_job, H.NATIONALITY_POINTS_SQL),
    (H.win_streaks_job, H.WIN_STREAKS_SQL),
    (H.rolling_form_job, H.ROLLING_FORM_SQL),
    (H.winning_margins_job, H.WINNING_MARGINS_SQL),
    (H.grid_finish_correlation_job, H.GRID_FINISH_CORRELATION_SQL),
    (H.modern_points_rescore_job, H.MODERN_POINTS_RESCORE_SQL),
    (L.fastest_laps_job, L.FASTEST_LAPS_SQL),
    (L.race_lap_summary_job, L.RACE_LAP_SUMMARY_SQL),
    (L.stint_lengths_job, L.STINT_LENGTHS_SQL),
    (L.stop_counts_job, L.STOP_COUNTS_SQL),
    (L.gap_to_leader_job, L.GAP_TO_LEADER_SQL),
    (L.lap_position_changes_job, L.LAP_POSITION_CHANGES_SQL),
    (L.slow_laps_job, L.SLOW_LAPS_SQL),
    (L.circuit_lap_records_job, L.CIRCUIT_LAP_RECORDS_SQL),
    (L.pole_margins_job, L.POLE_MARGINS_SQL),
    (L.timing_text_check_job, L.TIMING_TEXT_CHECK_SQL),
    (L.qualifying_race_pace_job, L.QUALIFYING_RACE_PACE_SQL),
    (L.pit_stop_time_lost_job, L.PIT_STOP_TIME_LOST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_season_standings_laws(spark):
    rows = H.season_standings_job(spark, data_dir("sf0.01")).collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r.year, []).append(r)
    for year_rows in by_year.values():
        assert min(r.place for r in year_rows) == 1


def test_driver_careers_laws(spark):
    for r in H.driver_careers_job(spark, data_dir("sf0.01")).collect():
        assert r.wins <= r.podiums <= r.starts


def test_teammate_battles_law(spark):
    for r in H.teammate_battles_job(spark, data_dir("sf0.01")).collect():
        assert r.a_ahead + r.b_ahead <= r.races
