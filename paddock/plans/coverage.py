"""What each race's data holds, and which team every driver drove for through their career."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.ordering import rank_within
from paddock.operators.rows import first_by
from paddock.sources.tables import Tables


def race_coverage(races, results, qualifying, lap_times, pit_stops, driver_standings) -> DataFrame:
    """Cars of every race found in each table, laps missing, and cars without a result.

    Every table is cut to one row per car before they meet, so the join moves
    cars and not laps.  A lap is missing if its number lies within the car's
    ``laps`` in ``results`` and no lap row has it.
    """
    car = ["race_id", "driver_id"]
    others = {"qualifying": qualifying, "stop": pit_stops, "standing": driver_standings}
    found = [df.select(*car).distinct().withColumn(name, F.lit(1)) for name, df in others.items()]
    found.append(results.groupBy(*car).agg(F.lit(1).alias("result"), F.max("laps").alias("driven")))
    # a car's lap numbers are one race's laps at most
    found.append(lap_times.groupBy(*car).agg(F.lit(1).alias("lap"), F.collect_set("lap").alias("numbers")))
    cars = reduce(lambda a, b: a.join(b, car, "full_outer"), found)
    driven = F.greatest("driven", F.lit(0))
    present = F.coalesce(F.size(F.filter("numbers", lambda n: (n >= 1) & (n <= F.col("driven")))), F.lit(0))
    names = ["result", "qualifying", "lap", "stop", "standing"]
    per_race = cars.groupBy("race_id").agg(
        *[F.count(n).alias(f"{n}_cars") for n in names],
        F.sum(F.when(F.col("numbers").isNull(), driven).otherwise(driven - present)).alias("missing_laps"),
        F.count_if(F.col("result").isNull()).alias("unmatched_cars"),
    )
    counts = [c for c in per_race.columns if c != "race_id"]
    return races.select(F.col("id").alias("race_id"), "year").join(per_race, "race_id", "left").select(
        "race_id", "year", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def team_spells(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's career as unbroken spells with one team after another.

    A race's place among all the driver's races less its place among those
    for the same team stays the same through a spell, so spells become plain
    groups, and no driver's history has to fit in one task.
    """
    dated = races.filter(F.col("date").isNotNull()).select(F.col("id").alias("race_id"), "date")
    driven = first_by(results, ["driver_id", "race_id"], [F.col("position_order"), F.col("constructor_id")], ["constructor_id"]).join(
        dated, "race_id")
    order = [F.col("date"), F.col("race_id")]
    placed = rank_within(driven, ["driver_id"], order, "place")
    in_team = rank_within(placed, ["driver_id", "constructor_id"], order, "team_place")
    spells = in_team.groupBy("driver_id", "constructor_id", (F.col("place") - F.col("team_place")).alias("run")).agg(
        F.min(F.struct("place", "race_id")).alias("first"), F.max(F.struct("place", "race_id")).alias("last"),
        F.count(F.lit(1)).alias("races"))
    return rank_within(spells, ["driver_id"], [F.col("first.place")], "spell").select(
        "driver_id", F.col("spell").cast("int"), "constructor_id", F.col("first.race_id").alias("first_race_id"),
        F.col("last.race_id").alias("last_race_id"), "races")


# ---------------------------------------------------------------- jobs


def race_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return race_coverage(t.races, t.results, t.qualifying, t.lap_times, t.pit_stops, t.driver_standings)


def team_spells_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return team_spells(t.results, t.races)


# ----------------------------------------------- results stated in SQL
# DuckDB SQL over views named like the tables.

RACE_COVERAGE_SQL = """
WITH r AS (SELECT race_id, driver_id, max(laps) AS driven FROM results GROUP BY 1, 2),
q AS (SELECT DISTINCT race_id, driver_id FROM qualifying),
l AS (SELECT DISTINCT race_id, driver_id FROM lap_times),
p AS (SELECT DISTINCT race_id, driver_id FROM pit_stops),
s AS (SELECT DISTINCT race_id, driver_id FROM driver_standings),
u AS (SELECT * FROM q UNION SELECT * FROM l UNION SELECT * FROM p UNION SELECT * FROM s),
n AS (SELECT r.race_id, r.driver_id, count(DISTINCT t.lap) AS present
      FROM r JOIN lap_times t ON t.race_id = r.race_id AND t.driver_id = r.driver_id AND t.lap BETWEEN 1 AND r.driven GROUP BY 1, 2)
SELECT id AS race_id, year,
  (SELECT count(*) FROM r WHERE r.race_id = races.id) AS result_cars,
  (SELECT count(*) FROM q WHERE q.race_id = races.id) AS qualifying_cars,
  (SELECT count(*) FROM l WHERE l.race_id = races.id) AS lap_cars,
  (SELECT count(*) FROM p WHERE p.race_id = races.id) AS stop_cars,
  (SELECT count(*) FROM s WHERE s.race_id = races.id) AS standing_cars,
  CAST(coalesce((SELECT sum(greatest(driven, 0)) FROM r WHERE r.race_id = races.id), 0)
     - coalesce((SELECT sum(present) FROM n WHERE n.race_id = races.id), 0) AS BIGINT) AS missing_laps,
  (SELECT count(*) FROM u WHERE u.race_id = races.id
     AND NOT EXISTS (SELECT 1 FROM r WHERE r.race_id = u.race_id AND r.driver_id = u.driver_id)) AS unmatched_cars
FROM races
"""

TEAM_SPELLS_SQL = """
WITH d AS (
  SELECT r.driver_id, r.race_id, ra.date, r.constructor_id FROM results r JOIN races ra ON ra.id = r.race_id
  WHERE ra.date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.driver_id, r.race_id ORDER BY r.position_order, r.constructor_id) = 1),
c AS (SELECT *, constructor_id IS DISTINCT FROM lag(constructor_id) OVER (PARTITION BY driver_id ORDER BY date, race_id) AS change FROM d),
g AS (SELECT *, sum(CASE WHEN change THEN 1 ELSE 0 END) OVER (
        PARTITION BY driver_id ORDER BY date, race_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM c)
SELECT driver_id, CAST(spell AS INTEGER) AS spell, constructor_id, arg_min(race_id, (date, race_id)) AS first_race_id,
  arg_max(race_id, (date, race_id)) AS last_race_id, count(*) AS races
FROM g GROUP BY driver_id, spell, constructor_id
"""
