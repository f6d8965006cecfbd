from datetime import datetime

import pytest
from table_helpers import data_dir
from paddock.plans import ratings, reports
from paddock.sources.tables import Tables, register_catalog_tables

JOBS = {
    "query_1.sql": reports.points_leaderboard_job, "query_2.sql": reports.points_per_race_job, "query_3.sql": reports.grid_conversion_job,
    "query_4.sql": reports.comeback_podiums_job, "query_5.sql": reports.team_mobility_job, "query_6.sql": reports.pit_stop_performance_job,
    "query_7.sql": reports.head_to_head_job,
}


def test_tables_of_others_stay_registered(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS lent LOCATION '{scratch}/lent'")
    spark.range(3).write.parquet(f"{scratch}/foreign")
    spark.catalog.createTable("lent.results", path=f"{scratch}/foreign", source="parquet")
    with pytest.raises(ValueError, match="someone else"):
        register_catalog_tables(spark, data_dir(), ["results"], "lent")
    assert spark.table("lent.results").count() == 3


def test_unsettled_fits_raise(spark):
    with pytest.raises(RuntimeError, match="settle"):
        ratings.driver_strength(Tables(spark, data_dir()).results, max_rounds=2)


def test_laps_are_shuffled_once(spark):
    from paddock.plans import laps, models, sketches
    from paddock.quality import checks

    tables = Tables(spark, data_dir())
    exchanges = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    for query in (laps.race_lap_summary, laps.gap_to_leader, laps.lap_position_changes, laps.slow_laps, sketches.approx_lap_quantiles,
                  checks.dedupe_lap_times, lambda rows: checks.check_composite_key({"lap_times": rows})):
        assert exchanges(query(tables.lap_times)) == 1
    # one more for the qualifying times, two for the small table of circuits' medians
    assert exchanges(laps.qualifying_race_pace(tables.qualifying, tables.lap_times)) == 2
    assert exchanges(models.lap_time_model(tables.lap_times, tables.races)) <= 3
