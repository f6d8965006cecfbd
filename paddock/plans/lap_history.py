"""The wide lap table: every lap with its season, circuit, driver, team, stint and pit stop, stored by season.

Each season is a folder of its own, ``year=<season>``, so a query on one
season reads that folder alone, and a season can be replaced while the files
of all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.rows import first_by
from paddock.session import work_path
from paddock.sources.tables import Tables

CAR = ["race_id", "driver_id"]
COLUMNS = ("race_id long, driver_id long, lap int, year int, circuit string, driver_ref string, constructor_id long, team string, "
           "position double, miliseconds int, pit_stop boolean, stint int")


def lap_history(lap_times, races, circuits, drivers, constructors, results, pit_stops) -> DataFrame:
    """One row per lap of a car, with what its race, driver, team and pit stops add.

    Laps without a number are left out.  Of repeated laps the quickest counts,
    then the one with the lowest position.  A car's team is that of its best
    placed result row in the race.  ``stint`` starts at 1 and grows with every
    stop on an earlier lap; ``pit_stop`` marks laps that a stop is recorded on.
    What an unknown race, driver or team would give is NULL.

    Laps are dealt out by car once: picking the lap to keep and joining the
    car's team and stops use that same partitioning.
    """
    laps = first_by(lap_times.where("lap IS NOT NULL").repartition(*CAR), [*CAR, "lap"], [F.col("miliseconds"), F.col("position")], ["position", "miliseconds"])
    teams = first_by(results, CAR, [F.col("position_order"), F.col("constructor_id")], ["constructor_id"])
    # a car makes a handful of stops in a race, so they fit into one row
    stops = pit_stops.where("lap IS NOT NULL").groupBy(*CAR).agg(F.collect_set(F.struct("stop", "lap")).alias("stops"))
    earlier = F.array_distinct(F.transform(F.filter("stops", lambda s: s.lap < F.col("lap")), lambda s: s.stop))
    return (
        laps.join(teams, CAR, "left").join(stops, CAR, "left")
        .join(races.select(F.col("id").alias("race_id"), "year", "circuit_id"), "race_id", "left")
        .join(circuits.select(F.col("id").alias("circuit_id"), F.col("name").alias("circuit")), "circuit_id", "left")
        .join(drivers.select(F.col("id").alias("driver_id"), "driver_ref"), "driver_id", "left")
        .join(constructors.select(F.col("id").alias("constructor_id"), F.col("name").alias("team")), "constructor_id", "left")
        .select("race_id", "driver_id", "lap", "year", "circuit", "driver_ref", "constructor_id", "team", "position", "miliseconds",
                F.coalesce(F.exists("stops", lambda s: s.lap == F.col("lap")), F.lit(False)).alias("pit_stop"),
                (F.coalesce(F.size(earlier), F.lit(0)) + 1).alias("stint"))
    )


def season_laps(tables: Tables, year: int | None = None) -> DataFrame:
    """:func:`lap_history` of stored tables, of one season if ``year`` is given."""
    races, laps = tables.races, tables.lap_times
    if year is not None:
        races = races.where(F.col("year") == year)
        laps = laps.join(races.select(F.col("id").alias("race_id")), "race_id", "left_semi")
    return lap_history(laps, races, tables.circuits, tables.drivers, tables.constructors, tables.results, tables.pit_stops)


def write_seasons(laps: DataFrame, path: str) -> None:
    """Store the laps of whole seasons at ``path``, replacing just the seasons that ``laps`` holds.

    The first call creates the table.  Laps without a season are stored
    together, as if that were one.  A season is spread over as many files as
    its size asks for.
    """
    laps.hint("rebalance", "year").write.partitionBy("year").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def read_seasons(spark: SparkSession, path: str) -> DataFrame:
    """The stored laps; a filter on ``year`` reads only those seasons' files."""
    return spark.read.schema(COLUMNS).parquet(path).select(*(c.split()[0] for c in COLUMNS.split(", ")))


def lap_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the lap table in the shared work folder, then brings its latest season up to date as after a race weekend."""
    tables, path = Tables(spark, folder), work_path(spark, "lap-history")
    write_seasons(season_laps(tables), path)
    latest = read_seasons(spark, path).agg(F.max("year")).first()[0]
    if latest is not None:
        write_seasons(season_laps(tables, latest), path)
    return read_seasons(spark, path)


# The published table, stated in DuckDB SQL.
LAP_HISTORY_SQL = """
WITH laps AS (SELECT * FROM lap_times WHERE lap IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY miliseconds NULLS LAST, position NULLS LAST) = 1),
car AS (SELECT race_id, driver_id, constructor_id FROM results
        QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY position_order, constructor_id) = 1)
SELECT l.race_id, l.driver_id, l.lap, r.year, c.name AS circuit, d.driver_ref, car.constructor_id, t.name AS team, l.position, l.miliseconds,
  EXISTS (SELECT 1 FROM pit_stops p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap) AS pit_stop,
  CAST(1 + (SELECT count(DISTINCT p.stop) FROM pit_stops p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap < l.lap) AS INT) AS stint
FROM laps l LEFT JOIN races r ON r.id = l.race_id LEFT JOIN circuits c ON c.id = r.circuit_id LEFT JOIN drivers d ON d.id = l.driver_id
LEFT JOIN car ON car.race_id = l.race_id AND car.driver_id = l.driver_id LEFT JOIN constructors t ON t.id = car.constructor_id
"""
