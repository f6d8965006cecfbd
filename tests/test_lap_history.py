from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from table_helpers import assert_matches_sql, assert_same_rows, data_dir, write_tables

from paddock.plans.lap_history import LAP_HISTORY_SQL, lap_history, lap_history_job, read_seasons, season_laps, write_seasons
from paddock.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, scale):
    assert_matches_sql(lap_history_job(spark, data_dir(scale)), data_dir(scale), LAP_HISTORY_SQL)


def files(path: str) -> dict[str, list[str]]:
    return {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if "=" in d}


def test_one_season_is_replaced_and_the_others_stay(spark, scratch):
    write_tables(spark, scratch, {
        "races": [{"id": 1, "year": 2001, "circuit_id": 1, "date": "2001-05-01"}, {"id": 2, "year": 2002, "circuit_id": 9, "date": "2002-05-01"}],
        "circuits": [{"id": 1, "name": "Ring"}], "drivers": [{"id": 5, "driver_ref": "five"}], "constructors": [{"id": 7, "name": "Team"}],
        "results": [{"id": 1, "race_id": 1, "driver_id": 5, "constructor_id": 8, "position_order": 3},
                    {"id": 2, "race_id": 1, "driver_id": 5, "constructor_id": 7, "position_order": 1}],
        "pit_stops": [{"race_id": 1, "driver_id": 5, "stop": 1, "lap": 1}, {"race_id": 1, "driver_id": 5, "stop": 1, "lap": 1},
                      {"race_id": 1, "driver_id": 5, "stop": 2, "lap": None}],
        "lap_times": [{"race_id": 1, "driver_id": 5, "lap": 1, "miliseconds": 90}, {"race_id": 1, "driver_id": 5, "lap": 1, "miliseconds": 80, "position": 2},
                      {"race_id": 1, "driver_id": 5, "lap": 2, "miliseconds": None}, {"race_id": 1, "driver_id": 5, "lap": None, "miliseconds": 1},
                      {"race_id": 2, "driver_id": 6, "lap": 1, "miliseconds": 70}, {"race_id": 3, "driver_id": 5, "lap": 1, "miliseconds": 60}]})
    tables, path = Tables(spark, scratch), os.path.join(scratch, "history")
    write_seasons(season_laps(tables), path)
    expected = [(1, 5, 1, 2001, "Ring", "five", 7, "Team", 2.0, 80, True, 1), (1, 5, 2, 2001, "Ring", "five", 7, "Team", None, None, False, 2),
                (2, 6, 1, 2002, None, None, None, None, None, 70, False, 1), (3, 5, 1, None, None, "five", None, None, None, 60, False, 1)]
    assert_same_rows(read_seasons(spark, path).collect(), expected)

    before = files(path)
    assert set(before) == {"year=2001", "year=2002", "year=__HIVE_DEFAULT_PARTITION__"}
    write_seasons(season_laps(tables, 2001), path)
    assert_same_rows(read_seasons(spark, path).collect(), expected)
    after = files(path)
    assert after.pop("year=2001") != before.pop("year=2001") and after == before

    write_seasons(season_laps(tables, 2002).withColumn("miliseconds", F.lit(71)), path)
    assert_same_rows(read_seasons(spark, path).collect(), expected[:2] + [(*expected[2][:9], 71, *expected[2][10:]), expected[3]])


def test_one_season_is_read_alone_and_laps_are_shuffled_once(spark, scratch):
    tables, path = Tables(spark, data_dir()), os.path.join(scratch, "history")
    write_seasons(season_laps(tables), path)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan(read_seasons(spark, path).where("year = 2010"))
    laps = lap_history(tables.lap_times, *(tables[t].limit(0) for t in ("races", "circuits", "drivers", "constructors", "results", "pit_stops")))
    assert plan(laps).count("REPARTITION_BY_COL") == 1
