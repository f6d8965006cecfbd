"""The seven racing reports.

Each report is a function from table DataFrames (plus its parameters) to a
DataFrame, so Catalyst sees the whole plan: filters reach the Parquet scans,
only used columns are read, and small dimension sides are broadcast by
adaptive execution once their measured size allows it.

``*_job(spark, folder)`` runs a report over the tables stored in ``folder``.
The ``*_SQL`` constants state each report's result in DuckDB SQL over the
same tables; the tests compare the DataFrame result against them.

Reports that look at "recent" races count back from ``as_of``, by default the
current time (UTC).  Pass one ``as_of`` to all reports of a batch to make them agree;
the stored-table runs do so with a fixed date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import recent_race, round_ratio, utc_now
from paddock.operators.rows import first_by
from paddock.sources.tables import Tables

# Reporting date of the runs over stored tables when a caller does not pass one.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def fastest_lap_rows(lap_times: DataFrame) -> DataFrame:
    """The quickest lap row of every race: (race_id, driver_id, lap, miliseconds).

    Laps rank by time ascending with untimed laps last, then driver, then
    lap number (NULL last); a race whose laps are all untimed still has one.
    """
    return first_by(
        lap_times,
        ["race_id"],
        [F.col("miliseconds"), F.col("driver_id"), F.col("lap")],
        ["driver_id", "lap", "miliseconds"],
    )


def _recent_race_ids(races: DataFrame, as_of: str | None, years: int) -> DataFrame:
    return races.filter(recent_race("date", as_of, years)).select(F.col("id").alias("race_id"))


def _driver_names(drivers: DataFrame) -> DataFrame:
    return drivers.select(F.col("id").alias("driver_id"), "forename", "surname")


def points_leaderboard(results, races, drivers, lap_times, as_of=None, years=5, max_position=10):
    """Recent points from top-ten finishes per driver, with all-time fastest-lap counts.

    The position filter applies before summing, so points scored outside the
    top ten are not counted.  The fastest-lap count is over all history.
    Points are summed per driver id before the names are joined (ids are
    unique in ``drivers``), so a driver in most races is one row per task by
    the time it meets the drivers table.
    """
    earned = (
        results.filter(F.col("position") <= max_position)
        .select("race_id", "driver_id", "points")
        .join(_recent_race_ids(races, as_of, years), "race_id")
        .groupBy("driver_id")
        .agg(F.sum("points").alias("earned_points"))
        .join(_driver_names(drivers), "driver_id")
    )
    fastest = (
        fastest_lap_rows(lap_times)
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("times_fastest_lap"))
    )
    return (
        earned.join(fastest, "driver_id", "left")
        .select(
            "forename",
            "surname",
            F.col("driver_id").alias("id"),
            "earned_points",
            F.coalesce("times_fastest_lap", F.lit(0)).cast("long").alias("times_fastest_lap"),
        )
        .orderBy(F.desc("earned_points"), "id", "forename", "surname")
    )


def points_per_race(results, races, drivers, as_of=None, years=5, min_races=5):
    """Recent points per distinct race, grouped by printed name (namesakes merge)."""
    return (
        results.select("race_id", "driver_id", "points")
        .join(_recent_race_ids(races, as_of, years), "race_id")
        .join(_driver_names(drivers), "driver_id")
        .groupBy("forename", "surname")
        .agg(F.sum("points").alias("total"), F.count_distinct("race_id").alias("n_races"))
        .filter(F.col("n_races") >= min_races)
        .select(
            "forename",
            "surname",
            (F.col("total") / F.col("n_races")).cast("double").alias("mean_points"),
            F.col("n_races").cast("long").alias("n_races"),
        )
        .orderBy(F.desc("mean_points"), "forename", "surname")
    )


def grid_conversion(results, podium=3):
    """Wins and podiums per distinct race started from each grid slot, to 2 places."""
    return (
        results.filter(F.col("grid") > 0)
        .groupBy("grid")
        .agg(
            F.count_distinct("race_id").alias("d"),
            F.count_if(F.col("position_order") == 1).alias("w"),
            F.count_if(F.col("position_order") <= podium).alias("p"),
        )
        .select("grid", round_ratio("w", "d").alias("win_ratio"), round_ratio("p", "d").alias("podium_ratio"))
        .orderBy("grid")
    )


def comeback_podiums(results, drivers, races, behind=15, podium=3):
    """Every podium by classification order from a start slot behind ``behind``."""
    return (
        results.filter((F.col("grid") > behind) & (F.col("position_order") <= podium))
        .select("race_id", "driver_id", "position_order", "grid")
        .join(_driver_names(drivers), "driver_id")
        .join(races.select(F.col("id").alias("race_id"), "date"), "race_id")
        .select("forename", "surname", "position_order", "grid", "date")
        .orderBy(F.desc("grid"), "date", "forename", "surname", "position_order")
    )


def team_mobility(results, races, as_of=None, years=5):
    """Share of recent drivers with more than one, two and three teams.

    One row; three NULLs when no driver raced recently.
    """
    per_driver = (
        results.select("race_id", "driver_id", "constructor_id")
        .join(_recent_race_ids(races, as_of, years), "race_id")
        .groupBy("driver_id")
        .agg(F.count_distinct("constructor_id").alias("n"))
    )
    total = F.count(F.lit(1)).cast("double")
    return per_driver.agg(
        F.try_divide(F.count_if(F.col("n") > 1).cast("double"), total).alias("mas_un_equipo"),
        F.try_divide(F.count_if(F.col("n") > 2).cast("double"), total).alias("mas_dos_equipos"),
        F.try_divide(F.count_if(F.col("n") > 3).cast("double"), total).alias("mas_tres_equipos"),
    )


def recent_reports(results, races, drivers, lap_times, as_of=None) -> DataFrame:
    """The three reports on recent races in one table, all for the same moment.

    ``value`` is the report's points, mean points or share of drivers with more
    than one team, ``n`` its count of fastest laps or races.  Without ``as_of``
    the clock is read once, for all three.
    """
    as_of = as_of or utc_now()
    none = F.lit(None)

    def rows(report: str, df: DataFrame, driver_id, forename, surname, value: str, n) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"), driver_id.cast("long").alias("driver_id"), forename.cast("string").alias("forename"),
            surname.cast("string").alias("surname"), F.col(value).cast("double").alias("value"), n.cast("long").alias("n"))

    name = F.col("forename"), F.col("surname")
    return (
        rows("points_leaderboard", points_leaderboard(results, races, drivers, lap_times, as_of), F.col("id"), *name,
             "earned_points", F.col("times_fastest_lap"))
        .unionByName(rows("points_per_race", points_per_race(results, races, drivers, as_of), none, *name, "mean_points", F.col("n_races")))
        .unionByName(rows("team_mobility", team_mobility(results, races, as_of), none, none, none, "mas_un_equipo", none))
    )


def pit_stop_performance(pit_stops, results, constructors):
    """Quickest, mean and slowest stop per team name, and races' quickest stops.

    A stop counts once per result row of its car in that race.  Stops are
    first reduced to one row per car and race (count, sum, min, max), so the
    join to results moves a few numbers per car instead of every stop.
    """
    per_car = pit_stops.groupBy("race_id", "driver_id").agg(
        F.min("miliseconds").alias("lo"),
        F.max("miliseconds").alias("hi"),
        F.sum(F.col("miliseconds").cast("long")).alias("total"),
        F.count("miliseconds").alias("timed"),
    )
    quickest = fastest_stop_rows(pit_stops).select("race_id", "driver_id")
    entries = results.select("race_id", "driver_id", "constructor_id")
    teams = constructors.select(F.col("id").alias("constructor_id"), "name")
    times = (
        per_car.join(entries, ["race_id", "driver_id"])
        .join(teams, "constructor_id")
        .groupBy("name")
        .agg(
            F.min("lo").alias("min_ms"),
            (F.sum("total") / F.sum("timed")).cast("double").alias("mean_ms"),
            F.max("hi").alias("max_ms"),
        )
    )
    credited = (
        quickest.join(entries, ["race_id", "driver_id"])
        .join(teams, "constructor_id")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n_fastest_ps"))
    )
    return times.join(credited, "name", "left").select(
        "name",
        F.col("min_ms").cast("int"),
        "mean_ms",
        F.col("max_ms").cast("int"),
        F.coalesce("n_fastest_ps", F.lit(0)).cast("long").alias("n_fastest_ps"),
    )


def fastest_stop_rows(pit_stops: DataFrame) -> DataFrame:
    """The quickest stop of each race (time ascending, NULL last, then driver, stop)."""
    return first_by(
        pit_stops,
        ["race_id"],
        [F.col("miliseconds"), F.col("driver_id"), F.col("stop")],
        ["driver_id", "stop", "miliseconds"],
    )


def head_to_head(results, drivers, refs: Sequence[str] | DataFrame):
    """Career wins, podiums and result rows of the drivers with the given handles.

    ``refs`` is a list of ``driver_ref`` values or a DataFrame with a
    ``driver_ref`` column; the match is exact and case-sensitive.
    """
    if isinstance(refs, DataFrame):
        chosen = drivers.join(refs.select("driver_ref").distinct(), "driver_ref", "left_semi")
    else:
        chosen = drivers.filter(F.col("driver_ref").isin(list(refs)))
    rows = F.count(F.lit(1))
    return (
        results.select("driver_id", "position")
        .join(_driver_names(chosen), "driver_id")
        .groupBy("forename", "surname")
        .agg(
            F.count_if(F.col("position") == 1).alias("wins"),
            F.count_if(F.col("position") <= 3).alias("podiums"),
            rows.alias("races"),
        )
        .select(
            "forename",
            "surname",
            F.col("wins").cast("long"),
            (F.col("wins") / F.col("races")).cast("double").alias("win_ratio"),
            F.col("podiums").cast("long"),
            (F.col("podiums") / F.col("races")).cast("double").alias("podium_ratio"),
            F.col("races").cast("long"),
        )
    )


def refs_of_driver_ids(drivers: DataFrame, ids: Sequence[int]) -> DataFrame:
    """The handles of the drivers with the given ids, as a one-column DataFrame."""
    return drivers.filter(F.col("id").isin(list(ids))).select("driver_ref")


# ---------------------------------------------------------------- jobs


def points_leaderboard_job(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return points_leaderboard(t.results, t.races, t.drivers, t.lap_times, as_of)


def points_per_race_job(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return points_per_race(t.results, t.races, t.drivers, as_of)


def grid_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    return grid_conversion(Tables(spark, folder).results)


def comeback_podiums_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return comeback_podiums(t.results, t.drivers, t.races)


def team_mobility_job(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return team_mobility(t.results, t.races, as_of)


def pit_stop_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pit_stop_performance(t.pit_stops, t.results, t.constructors)


def head_to_head_job(spark: SparkSession, folder: str, refs: Sequence[str] | None = None,
                     driver_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Head to head of the given handles, or of the handles of ``driver_ids``."""
    t = Tables(spark, folder)
    chosen = list(refs) if refs is not None else refs_of_driver_ids(t.drivers, driver_ids)
    return head_to_head(t.results, t.drivers, chosen)


# ----------------------------------------------- results stated in SQL
# DuckDB SQL over views named like the tables, with as_of 2025-01-01 and
# head_to_head choosing the handles of drivers 1 and 2.

_RECENT_DUCKDB = "date > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1826 DAY"

POINTS_LEADERBOARD_SQL = f"""
WITH earned AS (
  SELECT d.forename, d.surname, d.id, sum(r.points) AS earned_points
  FROM results r JOIN races ra ON r.race_id = ra.id JOIN drivers d ON r.driver_id = d.id
  WHERE ra.{_RECENT_DUCKDB} AND r.position <= 10
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT driver_id, row_number() OVER (PARTITION BY race_id
      ORDER BY miliseconds ASC NULLS LAST, driver_id, lap ASC NULLS LAST) AS rn
  FROM lap_times),
fl AS (SELECT driver_id, count(*) AS n FROM ranked WHERE rn = 1 GROUP BY 1)
SELECT e.forename, e.surname, e.id, e.earned_points,
       CAST(coalesce(fl.n, 0) AS BIGINT) AS times_fastest_lap
FROM earned e LEFT JOIN fl ON e.id = fl.driver_id
ORDER BY earned_points DESC
"""

POINTS_PER_RACE_SQL = f"""
SELECT d.forename, d.surname,
       CAST(sum(r.points) AS DOUBLE) / count(DISTINCT ra.id) AS mean_points,
       CAST(count(DISTINCT ra.id) AS BIGINT) AS n_races
FROM results r JOIN races ra ON r.race_id = ra.id JOIN drivers d ON r.driver_id = d.id
WHERE ra.{_RECENT_DUCKDB}
GROUP BY 1, 2
HAVING count(DISTINCT ra.id) >= 5
ORDER BY 3 DESC
"""

GRID_CONVERSION_SQL = """
SELECT grid,
       ((200 * count(*) FILTER (WHERE position_order = 1) + count(DISTINCT race_id))
          // (2 * count(DISTINCT race_id))) / 100.0 AS win_ratio,
       ((200 * count(*) FILTER (WHERE position_order <= 3) + count(DISTINCT race_id))
          // (2 * count(DISTINCT race_id))) / 100.0 AS podium_ratio
FROM results WHERE grid > 0 GROUP BY grid ORDER BY grid
"""

COMEBACK_PODIUMS_SQL = """
SELECT d.forename, d.surname, r.position_order, r.grid, ra.date
FROM results r JOIN drivers d ON r.driver_id = d.id JOIN races ra ON r.race_id = ra.id
WHERE r.grid > 15 AND r.position_order <= 3
ORDER BY r.grid DESC
"""

TEAM_MOBILITY_SQL = f"""
WITH dc AS (
  SELECT r.driver_id, count(DISTINCT r.constructor_id) AS n
  FROM results r JOIN races ra ON r.race_id = ra.id
  WHERE ra.{_RECENT_DUCKDB} GROUP BY 1)
SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n > 1) / count(*) END AS mas_un_equipo,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n > 2) / count(*) END AS mas_dos_equipos,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n > 3) / count(*) END AS mas_tres_equipos
FROM dc
"""

PIT_STOP_PERFORMANCE_SQL = """
WITH entry AS (
  SELECT r.race_id, r.driver_id, c.name FROM results r JOIN constructors c ON c.id = r.constructor_id),
quickest AS (
  SELECT DISTINCT ON (race_id) race_id, driver_id FROM pit_stops
  ORDER BY race_id, miliseconds NULLS LAST, driver_id, stop),
credit AS (SELECT name, count(*) AS n FROM quickest JOIN entry USING (race_id, driver_id) GROUP BY name)
SELECT name, min(miliseconds) AS min_ms, avg(miliseconds) AS mean_ms, max(miliseconds) AS max_ms,
       coalesce(any_value(credit.n), 0) AS n_fastest_ps
FROM pit_stops JOIN entry USING (race_id, driver_id) LEFT JOIN credit USING (name)
GROUP BY name
"""

HEAD_TO_HEAD_SQL = """
SELECT d.forename, d.surname,
       CAST(count(*) FILTER (WHERE r.position = 1) AS BIGINT) AS wins,
       count(*) FILTER (WHERE r.position = 1) / count(*) AS win_ratio,
       CAST(count(*) FILTER (WHERE r.position <= 3) AS BIGINT) AS podiums,
       count(*) FILTER (WHERE r.position <= 3) / count(*) AS podium_ratio,
       CAST(count(*) AS BIGINT) AS races
FROM results r JOIN drivers d ON r.driver_id = d.id
WHERE d.driver_ref IN (SELECT driver_ref FROM drivers WHERE id IN (1, 2))
GROUP BY 1, 2
"""
