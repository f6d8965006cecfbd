"""How races unfolded: stretches driven slowly by the whole field, and stops made to pass the car ahead.

Slow stretches need the laps of one race together, so laps are dealt out by
race once; a race holds a bounded number of laps.  Passes only look up single
places of cars, so laps are dealt out by car and lap and by place and lap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.rows import deal_out
from paddock.sources.tables import Tables


def neutralised_periods(lap_times: DataFrame, slower: float = 1.2) -> DataFrame:
    """Stretches of each race in which most of the field slowed together, as behind a safety car.

    A lap is slow if it took more than ``slower`` times the car's median lap
    of that race; a lap number counts if over half of the cars timed on it
    were slow.  ``lost_ms`` is the time that all cars' laps of the period took
    beyond their medians.
    """
    timed = lap_times.filter(F.col("lap").isNotNull() & F.col("miliseconds").isNotNull())
    laps = (
        deal_out(timed.select("race_id", "driver_id", "lap", "miliseconds"), "race_id")
        .groupBy("race_id", "driver_id", "lap").agg(F.min("miliseconds").alias("ms"))
        .withColumn("median", F.median("ms").over(Window.partitionBy("race_id", "driver_id")))
    )
    slow_numbers = (
        laps.groupBy("race_id", "lap")
        .agg(F.count_if(F.col("ms") > slower * F.col("median")).alias("slow"), F.count(F.lit(1)).alias("timed"),
             F.collect_set("driver_id").alias("drivers"), F.sum(F.col("ms") - F.col("median")).alias("lost"))
        .filter(2 * F.col("slow") > F.col("timed"))
    )
    # lap numbers in a row keep their distance to their place in the race's list
    run = F.col("lap") - F.row_number().over(Window.partitionBy("race_id").orderBy("lap"))
    return (
        slow_numbers.withColumn("run", run).groupBy("race_id", "run")
        .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
             F.size(F.array_distinct(F.flatten(F.collect_list("drivers")))).cast("long").alias("cars"),
             F.sum("lost").cast("double").alias("lost_ms"))
        .select("race_id", "first_lap", "last_lap", "cars", "lost_ms")
    )


def undercuts(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Every attempt to pass the car directly ahead by stopping before it.

    The car stops on ``lap``, when the rival held the next place ahead on the
    lap before and stays out; the rival answers on ``rival_lap``, before the
    car stops again.  ``gained`` tells whether the car was ahead on the lap
    after that, NULL where either has no place then.
    """
    placed = lap_times.filter(F.col("lap").isNotNull() & F.col("position").isNotNull()).select("race_id", "driver_id", "lap", "position")
    rows = lap_times.count()
    # Spark shuffles rows once more for a join on doubles
    exact = lambda number: number.try_cast("decimal(18, 6)")
    lap_number = lambda lap: F.when(exact(lap) % 1 == 0, exact(lap).try_cast("int"))

    by_car = deal_out(placed, "race_id", "driver_id", "lap", rows=rows)
    by_place = deal_out(placed.select("race_id", F.col("driver_id").alias("rival_id"), F.col("lap").alias("before"), exact(F.col("position")).alias("ahead")),
                        "race_id", "before", "ahead", rows=rows)

    def with_positions(asked: DataFrame, driver: str, lap: str) -> DataFrame:
        """The ``asked`` rows, each with every position that ``driver`` had on ``lap``."""
        found = by_car.select("race_id", F.col("driver_id").alias(driver), F.col("lap").alias(lap), "position")
        # stops are few beside laps: hashing them spares sorting the laps
        return deal_out(asked, "race_id", driver, lap, rows=rows).hint("shuffle_hash").join(found, ["race_id", driver, lap])

    stops = deal_out(pit_stops.filter(F.col("lap").isNotNull()).select("race_id", "driver_id", "stop", "lap"), "race_id", "driver_id", rows=rows).distinct()
    # a car's stopping laps fit in one row, so "the next stop after" needs no join of stops with stops
    stopped = stops.groupBy("race_id", "driver_id").agg(F.array_sort(F.collect_set("lap")).alias("laps"))
    next_stop = F.get(F.filter("laps", lambda x: x > F.col("lap")), F.lit(0))

    stopping = (
        stops.join(stopped, ["race_id", "driver_id"])
        .select("race_id", "driver_id", "stop", "lap", next_stop.alias("own_next"), lap_number(F.col("lap") - 1).alias("before"))
    )
    behind = (
        with_positions(stopping, "driver_id", "before")
        .groupBy(*stopping.columns).agg(exact(F.min("position") - 1).alias("ahead"))
    )
    attempts = (
        behind.hint("shuffle_hash").join(by_place, ["race_id", "before", "ahead"]).distinct()
        .join(stopped.withColumnRenamed("driver_id", "rival_id"), ["race_id", "rival_id"])
        .filter(~F.array_contains("laps", F.col("lap")))
        .withColumn("rival_lap", next_stop)
        .filter(F.col("rival_lap").isNotNull() & (F.col("own_next").isNull() | (F.col("own_next") > F.col("rival_lap"))))
        .select("race_id", "driver_id", "stop", "rival_id", "lap", "rival_lap", "before", "ahead")
    )

    # a rival with several positions on the lap before held the smallest, which may not be the one found
    after = lap_number(F.col("rival_lap") + 1)
    places = {"rival_before": ("rival_id", F.col("before")), "own_after": ("driver_id", after), "rival_after": ("rival_id", after)}
    asked = F.inline(F.array(*[F.struct(F.lit(name).alias("place"), F.col(driver).alias("car"), lap.alias("on")) for name, (driver, lap) in places.items()]))
    return (
        with_positions(attempts.select("*", asked).drop("before"), "car", "on")
        .groupBy("race_id", "driver_id", "stop", "rival_id", "lap", "rival_lap", "ahead")
        .agg(*[F.min(F.when(F.col("place") == name, F.col("position"))).alias(name) for name in places])
        .filter(exact(F.col("rival_before")) == F.col("ahead"))
        .select("race_id", "driver_id", "stop", "rival_id", F.col("lap").cast("int"), F.col("rival_lap").cast("int"),
                (F.col("own_after") < F.col("rival_after")).alias("gained"))
    )


# ---------------------------------------------------------------- jobs


def neutralised_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    return neutralised_periods(Tables(spark, folder).lap_times)


def undercuts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return undercuts(t.lap_times, t.pit_stops)


# ----------------------------------------------- results stated in SQL
# DuckDB SQL over views named like the tables.

NEUTRALISED_PERIODS_SQL = """
WITH l AS (
  SELECT race_id, driver_id, lap, min(miliseconds) AS ms FROM lap_times
  WHERE lap IS NOT NULL AND miliseconds IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT *, median(ms) OVER (PARTITION BY race_id, driver_id) AS med FROM l),
n AS (
  SELECT race_id, lap FROM m GROUP BY 1, 2
  HAVING 2 * count(*) FILTER (WHERE ms > 1.2::DOUBLE * med) > count(*)),
r AS (SELECT race_id, lap, lap - row_number() OVER (PARTITION BY race_id ORDER BY lap) AS run FROM n)
SELECT r.race_id, min(r.lap) AS first_lap, max(r.lap) AS last_lap, count(DISTINCT m.driver_id) AS cars,
  sum(m.ms - m.med) AS lost_ms
FROM r JOIN m ON m.race_id = r.race_id AND m.lap = r.lap GROUP BY r.race_id, r.run
"""

UNDERCUTS_SQL = """
WITH p AS (SELECT race_id, driver_id, lap, min(position) AS place FROM lap_times WHERE lap IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT DISTINCT race_id, driver_id, stop, lap FROM pit_stops WHERE lap IS NOT NULL),
a AS (
  SELECT s.race_id, s.driver_id, s.stop, s.lap, r.driver_id AS rival_id,
    (SELECT min(x.lap) FROM s x WHERE x.race_id = s.race_id AND x.driver_id = r.driver_id AND x.lap > s.lap) AS rival_lap
  FROM s JOIN p c ON c.race_id = s.race_id AND c.driver_id = s.driver_id AND c.lap = s.lap - 1
  JOIN p r ON r.race_id = s.race_id AND r.lap = s.lap - 1 AND r.place = c.place - 1
  WHERE NOT EXISTS (SELECT 1 FROM s x WHERE x.race_id = s.race_id AND x.driver_id = r.driver_id AND x.lap = s.lap))
SELECT a.race_id, a.driver_id, a.stop, a.rival_id, CAST(a.lap AS INTEGER) AS lap, CAST(a.rival_lap AS INTEGER) AS rival_lap,
  c.place < r.place AS gained
FROM a LEFT JOIN p c ON c.race_id = a.race_id AND c.driver_id = a.driver_id AND c.lap = a.rival_lap + 1
LEFT JOIN p r ON r.race_id = a.race_id AND r.driver_id = a.rival_id AND r.lap = a.rival_lap + 1
WHERE a.rival_lap IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM s x WHERE x.race_id = a.race_id AND x.driver_id = a.driver_id AND x.lap > a.lap AND x.lap <= a.rival_lap)
"""
