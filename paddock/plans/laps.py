"""Lap, pit-stop and qualifying analytics.

Lap rows are the largest table.  Per-race and per-circuit winners are found
with map-side-combined aggregates (``first_by``) rather than windows, and
lap rows are reduced to one row per race before meeting ``races``.  Windows
are only used where the answer depends on a car's own lap sequence; those
partitions are (race, car) and hold one car's laps of one race.  Such jobs
deal the laps out by race first, which serves every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import timing_text_ms
from paddock.operators.rows import deal_out, distinct_rows, first_by
from paddock.plans.reports import fastest_lap_rows
from paddock.sources.tables import Tables


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """The quickest lap of every race with lap data."""
    return fastest_lap_rows(lap_times).select("race_id", "driver_id", "lap", "miliseconds")


def race_lap_summary(lap_times: DataFrame) -> DataFrame:
    """Per car and race: laps timed, best, mean, exact median and total time.

    Distinct lap numbers are counted as the size of the car's lap set (at
    most one race's laps), which keeps the aggregate a single hash pass
    instead of Spark's expand-based plan for distinct aggregates.
    """
    ms = F.col("miliseconds")
    return (
        distinct_rows(deal_out(lap_times, "race_id"))
        .groupBy("race_id", "driver_id")
        .agg(
            F.size(F.collect_set("lap")).alias("n_laps"),
            F.min(ms).alias("best_ms"),
            (F.sum(ms.cast("long")) / F.count(ms)).cast("double").alias("mean_ms"),
            F.median(ms).cast("double").alias("median_ms"),
            F.sum(ms.cast("long")).alias("total_ms"),
        )
        .select("race_id", "driver_id", F.col("n_laps").cast("long"), "best_ms", "mean_ms", "median_ms", "total_ms")
    )


def stint_lengths(pit_stops: DataFrame) -> DataFrame:
    """Laps driven between consecutive stops of each car."""
    stops = distinct_rows(pit_stops.select("race_id", "driver_id", "stop", "lap")).groupBy(
        "race_id", "driver_id", "stop").agg(F.min("lap").alias("lap"))
    w = Window.partitionBy("race_id", "driver_id").orderBy("stop")
    prev = F.lag("lap").over(w)
    first = F.row_number().over(w) == 1
    return stops.select(
        "race_id", "driver_id", "stop", "lap",
        F.when(first, F.col("lap")).otherwise(F.col("lap") - prev).alias("stint_laps"),
    )


def stop_counts(pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Cars by number of stops made in a race, per season."""
    per_car = pit_stops.groupBy("race_id", "driver_id").agg(F.count_distinct("stop").alias("n_stops"))
    return (
        per_car.join(races.select(F.col("id").alias("race_id"), "year"), "race_id")
        .groupBy("year", "n_stops")
        .agg(F.count(F.lit(1)).alias("cars"))
        .select("year", F.col("n_stops").cast("long"), F.col("cars").cast("long"))
    )


def _car_laps(lap_times: DataFrame, value: str) -> DataFrame:
    """One row per (race, car, lap) with the smallest ``value`` of its distinct rows."""
    return (
        distinct_rows(deal_out(lap_times.filter(F.col("lap").isNotNull()), "race_id"))
        .groupBy("race_id", "driver_id", "lap")
        .agg(F.min(value).alias(value))
    )


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Elapsed race time of every car at every lap and its gap to the leader."""
    laps = _car_laps(lap_times, "miliseconds")
    car = (Window.partitionBy("race_id", "driver_id").orderBy("lap")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = (F.col("lap") >= 1) & F.col("miliseconds").isNotNull()
    timed = F.sum(F.when(counted, 1).otherwise(0)).over(car)
    total = F.sum(F.when(counted, F.col("miliseconds").cast("long")).otherwise(0)).over(car)
    elapsed = laps.select(
        "race_id", "driver_id", "lap",
        F.when(F.col("lap") < 1, F.lit(0).cast("long"))
        .when(timed == F.col("lap"), total).alias("elapsed_ms"),
    )
    leader = Window.partitionBy("race_id", "lap")
    return elapsed.select(
        "race_id", "driver_id", "lap", "elapsed_ms",
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(leader)).alias("gap_ms"),
    )


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost on track between consecutive laps of each car."""
    laps = _car_laps(lap_times.filter(F.col("position").isNotNull()), "position")
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    change = (
        laps.select(
            "race_id", "driver_id",
            F.when(F.lag("lap").over(w) == F.col("lap") - 1, F.lag("position").over(w) - F.col("position"))
            .alias("change"),
        )
        .filter(F.col("change").isNotNull())
    )
    return change.groupBy("race_id", "driver_id").agg(
        F.sum(F.when(F.col("change") > 0, F.col("change")).otherwise(0.0)).cast("double").alias("places_gained"),
        F.sum(F.when(F.col("change") < 0, -F.col("change")).otherwise(0.0)).cast("double").alias("places_lost"),
    )


def slow_laps(lap_times: DataFrame, factor: float = 1.5) -> DataFrame:
    """Laps more than ``factor`` times the car's median lap of that race.

    The median is a window aggregate over the car's laps of one race, so the
    rows are shuffled once by car instead of aggregated and joined back.
    """
    car = Window.partitionBy("race_id", "driver_id")
    return (
        distinct_rows(deal_out(lap_times, "race_id"))
        .withColumn("median_ms", F.median("miliseconds").over(car).cast("double"))
        .filter(F.col("miliseconds") > factor * F.col("median_ms"))
        .select("race_id", "driver_id", "lap", "miliseconds", "median_ms",
                (F.col("miliseconds") / F.col("median_ms")).alias("ratio"))
    )


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """The all-time quickest timed race lap at every circuit.

    Each race's quickest lap is found first, so only one row per race meets
    the races table; within a race, date and race id are constant, so the
    circuit's record is the best of its races' bests.
    """
    per_race = first_by(
        lap_times.filter(F.col("miliseconds").isNotNull()),
        ["race_id"],
        [F.col("miliseconds"), F.col("driver_id"), F.col("lap")],
        ["driver_id", "lap", "miliseconds"],
    ).join(races.select(F.col("id").alias("race_id"), "circuit_id", "date"), "race_id")
    best = first_by(
        per_race,
        ["circuit_id"],
        [F.col("miliseconds"), F.col("date"), F.col("race_id"), F.col("driver_id"), F.col("lap")],
        ["miliseconds", "driver_id", "race_id", "lap", "date"],
    )
    return best.select("circuit_id", F.col("miliseconds").alias("record_ms"), "driver_id", "race_id", "lap", "date")


def pole_margins(qualifying: DataFrame) -> DataFrame:
    """Pole sitter of every session and the margin to the next quickest driver.

    ``row_number() <= 2`` lets Spark cut each race to two rows per task
    before the shuffle (a partial window group limit).
    """
    best = F.least(timing_text_ms("q1"), timing_text_ms("q2"), timing_text_ms("q3"))
    per_driver = (
        qualifying.select("race_id", "driver_id", best.alias("best"))
        .filter(F.col("best").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min("best").alias("best"))
    )
    w = Window.partitionBy("race_id").orderBy("best", "driver_id")
    top = per_driver.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2)
    out = top.groupBy("race_id").agg(
        F.max(F.when(F.col("rn") == 1, F.col("driver_id"))).alias("pole_driver"),
        F.max(F.when(F.col("rn") == 1, F.col("best"))).alias("pole_ms"),
        F.max(F.when(F.col("rn") == 2, F.col("best"))).alias("second_ms"),
    )
    return out.select("race_id", "pole_driver", "pole_ms", "second_ms",
                      (F.col("second_ms") - F.col("pole_ms")).alias("margin_ms"))


def timing_text_check(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Rows whose time text disagrees with their millisecond value, per table."""

    def check(df: DataFrame, name: str, text: str) -> DataFrame:
        parsed = timing_text_ms(text)
        ms = F.col("miliseconds").cast("long")
        bad = (parsed.isNull() != ms.isNull()) | (parsed != ms)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("checked"),
            F.count_if(F.coalesce(bad, F.lit(False))).alias("disagreeing"),
        )

    return check(lap_times, "lap_times", "time").unionByName(check(pit_stops, "pit_stops", "duration")).select(
        "table_name", F.col("checked").cast("long"), F.col("disagreeing").cast("long")
    )


def qualifying_race_pace(qualifying: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Per car and race: best qualifying time against the car's median race lap.

    A ratio near 1 means the car kept its one-lap pace over the race.  Only
    cars with a readable qualifying time and at least one timed lap appear.
    """
    best = F.least(timing_text_ms("q1"), timing_text_ms("q2"), timing_text_ms("q3"))
    quali = (
        qualifying.select("race_id", "driver_id", best.alias("b"))
        .groupBy("race_id", "driver_id").agg(F.min("b").alias("quali_ms"))
        .filter(F.col("quali_ms").isNotNull())
    )
    race = (
        distinct_rows(deal_out(lap_times.filter(F.col("miliseconds").isNotNull()), "race_id"))
        .groupBy("race_id", "driver_id").agg(F.median("miliseconds").cast("double").alias("race_median_ms"))
    )
    return quali.join(race, ["race_id", "driver_id"]).select(
        "race_id", "driver_id", "quali_ms", "race_median_ms",
        (F.col("race_median_ms") / F.col("quali_ms")).alias("pace_ratio"))


def pit_stop_time_lost(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Time each stop cost on its in-lap, against the car's median lap of the race.

    The in-lap is the lap the stop was made on; its time is the smallest of
    the car's rows for that lap.  Stops without a timed in-lap are left out.
    """
    stops = (
        distinct_rows(pit_stops.select("race_id", "driver_id", "stop", "lap"))
        .filter(F.col("lap").isNotNull() & (F.col("lap") == F.floor("lap")))
        .withColumn("lap_no", F.col("lap").cast("int"))
    )
    laps = distinct_rows(lap_times).filter(F.col("miliseconds").isNotNull())
    lap_ms = laps.groupBy("race_id", "driver_id", F.col("lap").alias("lap_no")).agg(F.min("miliseconds").alias("lap_ms"))
    medians = laps.groupBy("race_id", "driver_id").agg(F.median("miliseconds").cast("double").alias("median_ms"))
    return (
        stops.join(lap_ms, ["race_id", "driver_id", "lap_no"])
        .join(medians, ["race_id", "driver_id"])
        .select("race_id", "driver_id", "stop", "lap", "lap_ms", "median_ms",
                (F.col("lap_ms") - F.col("median_ms")).alias("time_lost_ms"))
    )


# ---------------------------------------------------------------- jobs


def fastest_laps_job(spark: SparkSession, folder: str) -> DataFrame:
    return fastest_laps(Tables(spark, folder).lap_times)


def race_lap_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return race_lap_summary(Tables(spark, folder).lap_times)


def stint_lengths_job(spark: SparkSession, folder: str) -> DataFrame:
    return stint_lengths(Tables(spark, folder).pit_stops)


def stop_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stop_counts(t.pit_stops, t.races)


def gap_to_leader_job(spark: SparkSession, folder: str) -> DataFrame:
    return gap_to_leader(Tables(spark, folder).lap_times)


def lap_position_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return lap_position_changes(Tables(spark, folder).lap_times)


def slow_laps_job(spark: SparkSession, folder: str) -> DataFrame:
    return slow_laps(Tables(spark, folder).lap_times)


def circuit_lap_records_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return circuit_lap_records(t.lap_times, t.races)


def pole_margins_job(spark: SparkSession, folder: str) -> DataFrame:
    return pole_margins(Tables(spark, folder).qualifying)


def qualifying_race_pace_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return qualifying_race_pace(t.qualifying, t.lap_times)


def pit_stop_time_lost_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pit_stop_time_lost(t.pit_stops, t.lap_times)


def timing_text_check_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return timing_text_check(t.lap_times, t.pit_stops)


# ----------------------------------------------- results stated in SQL
# DuckDB SQL over views named like the tables.

FASTEST_LAPS_SQL = """
SELECT race_id, driver_id, lap, miliseconds FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id
      ORDER BY miliseconds ASC NULLS LAST, driver_id, lap ASC NULLS LAST) AS rn
  FROM lap_times) WHERE rn = 1
"""

RACE_LAP_SUMMARY_SQL = """
SELECT race_id, driver_id, CAST(count(DISTINCT lap) AS BIGINT) AS n_laps, min(miliseconds) AS best_ms,
  avg(miliseconds) AS mean_ms, median(miliseconds) AS median_ms, CAST(sum(miliseconds) AS BIGINT) AS total_ms
FROM (SELECT DISTINCT * FROM lap_times) GROUP BY 1, 2
"""

STINT_LENGTHS_SQL = """
WITH s AS (SELECT race_id, driver_id, stop, min(lap) AS lap FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY 1, 2, 3)
SELECT race_id, driver_id, stop, lap,
  CASE WHEN row_number() OVER w = 1 THEN lap ELSE lap - lag(lap) OVER w END AS stint_laps
FROM s WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY stop)
"""

STOP_COUNTS_SQL = """
WITH c AS (SELECT race_id, driver_id, count(DISTINCT stop) AS n FROM pit_stops GROUP BY 1, 2)
SELECT ra.year, CAST(c.n AS BIGINT) AS n_stops, CAST(count(*) AS BIGINT) AS cars
FROM c JOIN races ra ON c.race_id = ra.id GROUP BY 1, 2
"""

GAP_TO_LEADER_SQL = """
WITH l AS (
  SELECT race_id, driver_id, lap, min(miliseconds) AS ms
  FROM (SELECT DISTINCT * FROM lap_times) WHERE lap IS NOT NULL GROUP BY 1, 2, 3),
e AS (
  SELECT race_id, driver_id, lap,
    CASE WHEN lap < 1 THEN 0
         WHEN sum(CASE WHEN lap >= 1 AND ms IS NOT NULL THEN 1 ELSE 0 END) OVER w = lap
         THEN sum(CASE WHEN lap >= 1 THEN ms ELSE 0 END) OVER w END AS elapsed_ms
  FROM l WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT race_id, driver_id, lap, CAST(elapsed_ms AS BIGINT) AS elapsed_ms,
  CAST(elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS BIGINT) AS gap_ms
FROM e
"""

LAP_POSITION_CHANGES_SQL = """
WITH l AS (
  SELECT race_id, driver_id, lap, min(position) AS position
  FROM (SELECT DISTINCT * FROM lap_times) WHERE lap IS NOT NULL AND position IS NOT NULL GROUP BY 1, 2, 3),
c AS (
  SELECT race_id, driver_id,
    CASE WHEN lag(lap) OVER w = lap - 1 THEN lag(position) OVER w - position END AS change
  FROM l WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap))
SELECT race_id, driver_id, sum(CASE WHEN change > 0 THEN change ELSE 0 END) AS places_gained,
  sum(CASE WHEN change < 0 THEN -change ELSE 0 END) AS places_lost
FROM c WHERE change IS NOT NULL GROUP BY 1, 2
"""

SLOW_LAPS_SQL = """
WITH l AS (SELECT DISTINCT * FROM lap_times),
m AS (SELECT race_id, driver_id, median(miliseconds) AS median_ms FROM l GROUP BY 1, 2)
SELECT l.race_id, l.driver_id, l.lap, l.miliseconds, m.median_ms, l.miliseconds / m.median_ms AS ratio
FROM l JOIN m ON l.race_id = m.race_id AND l.driver_id = m.driver_id
WHERE l.miliseconds > 1.5 * m.median_ms
"""

CIRCUIT_LAP_RECORDS_SQL = """
SELECT circuit_id, record_ms, driver_id, race_id, lap, date FROM (
  SELECT ra.circuit_id, l.miliseconds AS record_ms, l.driver_id, l.race_id, l.lap, ra.date,
    row_number() OVER (PARTITION BY ra.circuit_id ORDER BY l.miliseconds, ra.date ASC NULLS LAST,
                       l.race_id, l.driver_id, l.lap ASC NULLS LAST) AS rn
  FROM lap_times l JOIN races ra ON l.race_id = ra.id WHERE l.miliseconds IS NOT NULL)
WHERE rn = 1
"""

_PARSE_DUCKDB = """CASE
  WHEN regexp_matches({c}, '^(\\d+):(\\d{{2}})\\.(\\d{{3}})$')
    THEN CAST(regexp_extract({c}, '^(\\d+):', 1) AS BIGINT) * 60000
       + CAST(regexp_extract({c}, ':(\\d{{2}})\\.', 1) AS BIGINT) * 1000
       + CAST(regexp_extract({c}, '\\.(\\d{{3}})$', 1) AS BIGINT)
  WHEN regexp_matches({c}, '^(\\d+)\\.(\\d{{3}})$')
    THEN CAST(regexp_extract({c}, '^(\\d+)\\.', 1) AS BIGINT) * 1000
       + CAST(regexp_extract({c}, '\\.(\\d{{3}})$', 1) AS BIGINT)
END"""

POLE_MARGINS_SQL = f"""
WITH q AS (
  SELECT race_id, driver_id, least({_PARSE_DUCKDB.format(c='q1')}, {_PARSE_DUCKDB.format(c='q2')},
                                   {_PARSE_DUCKDB.format(c='q3')}) AS best
  FROM qualifying),
d AS (SELECT race_id, driver_id, min(best) AS best FROM q WHERE best IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY best, driver_id) AS rn FROM d)
SELECT race_id, max(CASE WHEN rn = 1 THEN driver_id END) AS pole_driver,
  max(CASE WHEN rn = 1 THEN best END) AS pole_ms, max(CASE WHEN rn = 2 THEN best END) AS second_ms,
  max(CASE WHEN rn = 2 THEN best END) - max(CASE WHEN rn = 1 THEN best END) AS margin_ms
FROM r GROUP BY race_id
"""

TIMING_TEXT_CHECK_SQL = f"""
SELECT 'lap_times' AS table_name, CAST(count(*) AS BIGINT) AS checked,
  CAST(count(*) FILTER (WHERE coalesce(({_PARSE_DUCKDB.format(c='time')}) IS NULL <> (miliseconds IS NULL)
       OR ({_PARSE_DUCKDB.format(c='time')}) <> miliseconds, false)) AS BIGINT) AS disagreeing
FROM lap_times
UNION ALL
SELECT 'pit_stops', CAST(count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE coalesce(({_PARSE_DUCKDB.format(c='duration')}) IS NULL <> (miliseconds IS NULL)
       OR ({_PARSE_DUCKDB.format(c='duration')}) <> miliseconds, false)) AS BIGINT)
FROM pit_stops
"""

QUALIFYING_RACE_PACE_SQL = f"""
WITH q AS (
  SELECT race_id, driver_id, min(least({_PARSE_DUCKDB.format(c='q1')}, {_PARSE_DUCKDB.format(c='q2')},
                                       {_PARSE_DUCKDB.format(c='q3')})) AS quali_ms
  FROM qualifying GROUP BY 1, 2),
r AS (SELECT race_id, driver_id, median(miliseconds) AS race_median_ms
      FROM (SELECT DISTINCT * FROM lap_times) WHERE miliseconds IS NOT NULL GROUP BY 1, 2)
SELECT q.race_id, q.driver_id, q.quali_ms, r.race_median_ms, r.race_median_ms / q.quali_ms AS pace_ratio
FROM q JOIN r ON q.race_id = r.race_id AND q.driver_id = r.driver_id
WHERE q.quali_ms IS NOT NULL
"""

PIT_STOP_TIME_LOST_SQL = """
WITH s AS (SELECT DISTINCT race_id, driver_id, stop, lap FROM pit_stops WHERE lap IS NOT NULL AND lap = floor(lap)),
l AS (SELECT * FROM (SELECT DISTINCT * FROM lap_times) WHERE miliseconds IS NOT NULL),
lm AS (SELECT race_id, driver_id, lap, min(miliseconds) AS lap_ms FROM l GROUP BY 1, 2, 3),
m AS (SELECT race_id, driver_id, median(miliseconds) AS median_ms FROM l GROUP BY 1, 2)
SELECT s.race_id, s.driver_id, s.stop, s.lap, lm.lap_ms, m.median_ms, lm.lap_ms - m.median_ms AS time_lost_ms
FROM s JOIN lm ON s.race_id = lm.race_id AND s.driver_id = lm.driver_id AND CAST(s.lap AS INTEGER) = lm.lap
JOIN m ON s.race_id = m.race_id AND s.driver_id = m.driver_id
"""
