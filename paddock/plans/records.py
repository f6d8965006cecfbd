"""How the record for career wins developed, and every overtaking on track."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.ordering import rank_within
from paddock.operators.rows import deal_out
from paddock.sources.tables import Tables


def win_record_history(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every win that equalled or raised the most career wins of any driver before that race.

    Races count in order of date, then id; those without a date are left out.

    A driver's k-th win is compared with the first race in which anyone reached
    k wins, and k + 1, since the record stood at k or above just if somebody had
    got there earlier.  So no running maximum over all of history is needed.
    """
    wins = results.where("position = 1").select("race_id", "driver_id").distinct().join(
        races.where("date IS NOT NULL").select(F.col("id").alias("race_id"), "date"), "race_id")
    wins = rank_within(wins, ["driver_id"], [F.col("date"), F.col("race_id")], "wins").withColumn("at", F.struct("date", "race_id"))
    reached = wins.groupBy("wins").agg(F.min("at").alias("first"))
    more = reached.select((F.col("wins") - 1).alias("wins"), F.col("first").alias("more"))
    raised = F.col("at") == F.col("first")
    return wins.join(reached, "wins").join(more, "wins", "left").where("more IS NULL OR more >= at").select(
        "race_id", "driver_id", F.col("wins").cast("long").alias("wins"),
        F.when(raised, F.col("wins") - 1).otherwise(F.col("wins")).cast("long").alias("record_before"), raised.alias("raised"))


def overtakes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """(race_id, lap, driver_id, passed_id, by_stop) for each car that got ahead of another from one lap to the next.

    A car's place on a lap is its lowest recorded position; both cars need one
    on both laps.  ``by_stop`` tells that the passed car had a pit stop on
    either lap.  Laps are shuffled by race, and a lap's cars, which are as many
    as start a race, meet within one row.
    """
    car = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    places = (
        deal_out(lap_times.where("lap IS NOT NULL AND position IS NOT NULL").select("race_id", "driver_id", "lap", "position"), "race_id")
        .groupBy("race_id", "driver_id", "lap").agg(F.min("position").alias("place"))
        .withColumn("before", F.when(F.lag("lap").over(car) == F.col("lap") - 1, F.lag("place").over(car)))
        .where("before IS NOT NULL")
        .groupBy("race_id", "lap").agg(F.collect_list(F.struct("driver_id", "before", "place")).alias("cars")))
    passed = F.filter("cars", lambda other: (other.before < F.col("car.before")) & (other.place > F.col("car.place")))
    found = places.select("race_id", "lap", "cars", F.explode("cars").alias("car")).select(
        "race_id", "lap", "car.driver_id", F.explode(F.transform(passed, lambda other: other.driver_id)).alias("passed_id"))
    stops = pit_stops.where("lap IS NOT NULL").groupBy("race_id", F.col("driver_id").alias("passed_id")).agg(F.collect_set("lap").alias("stops"))
    stopped = F.exists("stops", lambda lap: (lap == F.col("lap")) | (lap == F.col("lap") - 1))
    return found.join(stops, ["race_id", "passed_id"], "left").select(
        "race_id", "lap", "driver_id", "passed_id", F.coalesce(stopped, F.lit(False)).alias("by_stop"))


def win_record_history_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return win_record_history(tables.results, tables.races)


def overtakes_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return overtakes(tables.lap_times, tables.pit_stops)


# Both results, stated in DuckDB SQL.
WIN_RECORD_HISTORY_SQL = """
WITH w AS (SELECT DISTINCT r.race_id, r.driver_id, ra.date FROM results r JOIN races ra ON ra.id = r.race_id WHERE r.position = 1 AND ra.date IS NOT NULL),
n AS (SELECT *, count(*) OVER (PARTITION BY driver_id ORDER BY date, race_id) AS wins FROM w)
SELECT race_id, driver_id, wins, before AS record_before, wins > before AS raised
FROM (SELECT n.race_id, n.driver_id, n.wins,
        coalesce((SELECT max(o.wins) FROM n o WHERE o.date < n.date OR (o.date = n.date AND o.race_id < n.race_id)), 0) AS before FROM n)
WHERE wins >= before
"""

OVERTAKES_SQL = """
WITH p AS (SELECT race_id, driver_id, lap, min(position) AS place FROM lap_times WHERE lap IS NOT NULL AND position IS NOT NULL GROUP BY ALL),
m AS (SELECT n.race_id, n.driver_id, n.lap, b.place AS before, n.place FROM p n JOIN p b ON b.race_id = n.race_id AND b.driver_id = n.driver_id AND b.lap = n.lap - 1)
SELECT a.race_id, a.lap, a.driver_id, b.driver_id AS passed_id,
  EXISTS (SELECT 1 FROM pit_stops s WHERE s.race_id = b.race_id AND s.driver_id = b.driver_id AND s.lap IN (b.lap, b.lap - 1)) AS by_stop
FROM m a JOIN m b ON a.race_id = b.race_id AND a.lap = b.lap AND a.before > b.before AND a.place < b.place
"""
