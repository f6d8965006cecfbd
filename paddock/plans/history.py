"""Career, season and race-outcome analytics over the results table.

Where a job says exact repeated rows count once, the input is reduced with
``distinct_rows`` first; otherwise rows count as given.  Facts are
aggregated down to one row per (driver, race) or (team, race) before they
meet dimension tables, so joins move pre-aggregated rows, not raw ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.ordering import rank_by, rank_within
from paddock.operators.rows import distinct_rows, first_by
from paddock.sources.tables import Tables


def _race_dates(races: DataFrame) -> DataFrame:
    return races.select(F.col("id").alias("race_id"), "year", "date")


def driver_careers(results, races, drivers) -> DataFrame:
    """Starts, wins, podiums, pole starts, points, first and last race per driver.

    Counts are of distinct races; points sum over distinct result rows.
    """
    per_race = (
        distinct_rows(results)
        .groupBy("driver_id", "race_id")
        .agg(
            F.max(F.col("position") == 1).alias("won"),
            F.max(F.col("position") <= 3).alias("podium"),
            F.max(F.col("grid") == 1).alias("pole"),
            F.sum("points").alias("points"),
        )
        .join(_race_dates(races), "race_id")
    )
    careers = per_race.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("won")).alias("wins"),
        F.count_if(F.col("podium")).alias("podiums"),
        F.count_if(F.col("pole")).alias("poles"),
        F.sum("points").alias("points"),
        F.min("date").alias("first_race"),
        F.max("date").alias("last_race"),
    )
    names = drivers.select(F.col("id").alias("driver_id"), "forename", "surname")
    return careers.join(names, "driver_id").select(
        "driver_id", "forename", "surname",
        *[F.col(c).cast("long") for c in ("starts", "wins", "podiums", "poles")],
        F.col("points").cast("double"), "first_race", "last_race",
    )


def constructor_seasons(results, races, constructors) -> DataFrame:
    """Cars entered, points, wins and podiums per team and season."""
    per = (
        distinct_rows(results)
        .join(_race_dates(races).select("race_id", "year"), "race_id")
        .groupBy("constructor_id", "year")
        .agg(
            F.count_distinct("id").alias("entries"),
            F.sum("points").alias("points"),
            F.count_if(F.col("position") == 1).alias("wins"),
            F.count_if(F.col("position") <= 3).alias("podiums"),
        )
    )
    names = constructors.select(F.col("id").alias("constructor_id"), "name")
    return per.join(names, "constructor_id").select(
        "constructor_id", "year", "name", F.col("entries").cast("long"), F.col("points").cast("double"),
        F.col("wins").cast("long"), F.col("podiums").cast("long"),
    )


def season_points(results, races) -> DataFrame:
    """Points and wins per (year, driver) over distinct result rows."""
    return (
        distinct_rows(results)
        .join(_race_dates(races).select("race_id", "year"), "race_id")
        .groupBy("year", "driver_id")
        .agg(F.sum("points").alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    )


def season_standings(results, races) -> DataFrame:
    """Final championship table of every season; equal points and wins share a place.

    The place is a competition rank within the season computed by
    ``rank_by``, so a season with any number of drivers is spread over tasks.
    """
    table = season_points(results, races)
    ranked = rank_by(table, [F.desc("points"), F.desc("wins")], ["points", "wins"], "place", group=["year"])
    return ranked.select(
        "year", "driver_id", F.col("points").cast("double"), F.col("wins").cast("long"), "place",
    )


def _reconcile(standings: DataFrame, facts: DataFrame, races: DataFrame, key: str) -> DataFrame:
    """Standing rows whose season-to-date points differ from the summed facts.

    Facts and standing rows become one event stream per (key, season),
    ordered by race date, race id and facts-before-standing; a running sum
    over that order gives the derived points at each standing.  A window
    holds one driver's or team's races of one season.
    """
    dated = races.filter(F.col("date").isNotNull()).select(F.col("id").alias("race_id"), "year", "date")
    scored = (
        distinct_rows(facts)
        .groupBy(key, "race_id")
        .agg(F.sum("points").alias("pts"))
        .join(dated, "race_id")
        .select(key, "year", "date", "race_id", F.lit(0).alias("kind"), F.coalesce("pts", F.lit(0.0)).alias("pts"),
                F.lit(None).cast("long").alias("standing_id"), F.lit(None).cast("double").alias("stored"))
    )
    standing = (
        distinct_rows(standings)
        .join(dated, "race_id")
        .select(key, "year", "date", "race_id", F.lit(1).alias("kind"), F.lit(0.0).alias("pts"),
                F.col("id").alias("standing_id"), F.col("points").alias("stored"))
    )
    w = (Window.partitionBy(key, "year").orderBy("date", "race_id", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = scored.unionByName(standing).withColumn("derived", F.sum("pts").over(w))
    return events.filter((F.col("kind") == 1) & (F.abs(F.col("stored") - F.col("derived")) > 1e-9)).select(
        "standing_id", "race_id", key,
        F.col("stored").alias("stored_points"), F.col("derived").cast("double").alias("derived_points"),
    )


def constructor_season_standings(constructor_results, races) -> DataFrame:
    """Constructors' championship table of every season from team results.

    Points are the season's sum over distinct team result rows (a missing
    points value counts as 0); equal points share a place.
    """
    table = (
        distinct_rows(constructor_results)
        .join(_race_dates(races).select("race_id", "year"), "race_id")
        .groupBy("year", "constructor_id")
        .agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))
    )
    ranked = rank_by(table, [F.desc("points")], ["points"], "place", group=["year"])
    return ranked.select("year", "constructor_id", F.col("points").cast("double"), "place")


def standings_reconciliation(driver_standings, results, races) -> DataFrame:
    """Published drivers' standings whose season-to-date points differ from race results."""
    return _reconcile(driver_standings, results, races, "driver_id")


def constructor_standings_reconciliation(constructor_standings, constructor_results, races) -> DataFrame:
    """Published constructors' standings whose season-to-date points differ from team results."""
    return _reconcile(constructor_standings, constructor_results, races, "constructor_id")


def positions_gained(results) -> DataFrame:
    """Classified starts from a grid slot and places gained from start to finish."""
    gain = F.col("grid") - F.col("position")
    return (
        distinct_rows(results)
        .filter((F.col("grid") > 0) & F.col("position").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("classified_starts"),
            F.sum(gain).alias("total_gain"),
            F.max(gain).alias("best_gain"),
        )
        .select(
            "driver_id", F.col("classified_starts").cast("long"), F.col("total_gain").cast("double"),
            (F.col("total_gain") / F.col("classified_starts")).cast("double").alias("mean_gain"),
            F.col("best_gain").cast("double"),
        )
    )


def teammate_battles(results) -> DataFrame:
    """Finishing record of every pair of team-mates (same race and team).

    The self-join is on (race, team), whose groups hold the cars one team
    ran in one race; each car is first reduced to one row per distinct
    classification with its multiplicity.
    """
    cars = (
        distinct_rows(results)
        .groupBy("race_id", "constructor_id", "driver_id", "position_order")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    a = cars.alias("a")
    b = cars.alias("b")
    pairs = a.join(
        b,
        (F.col("a.race_id") == F.col("b.race_id"))
        & (F.col("a.constructor_id") == F.col("b.constructor_id"))
        & (F.col("a.driver_id") < F.col("b.driver_id")),
    )
    weight = F.col("a.n") * F.col("b.n")
    return (
        pairs.groupBy(F.col("a.constructor_id").alias("constructor_id"),
                      F.col("a.driver_id").alias("driver_a"), F.col("b.driver_id").alias("driver_b"))
        .agg(
            F.sum(weight).alias("races"),
            F.sum(F.when(F.col("a.position_order") < F.col("b.position_order"), weight).otherwise(0)).alias("a_ahead"),
            F.sum(F.when(F.col("b.position_order") < F.col("a.position_order"), weight).otherwise(0)).alias("b_ahead"),
        )
        .select("constructor_id", "driver_a", "driver_b",
                *[F.col(c).cast("long") for c in ("races", "a_ahead", "b_ahead")])
    )


# Statuses that count as a finish: "Finished" or "+n Lap(s)".
FINISHED_PATTERN = r"^\+\d+ Laps?$"


def retirement_rates(results, races, finish_status) -> DataFrame:
    """Share of each team's entries per decade that ended in retirement."""
    per = (
        distinct_rows(results)
        .groupBy("constructor_id", "race_id", "status_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(_race_dates(races).select("race_id", "year"), "race_id")
        .join(finish_status, "status_id")
    )
    finished = (F.col("status") == "Finished") | F.col("status").rlike(FINISHED_PATTERN)
    return (
        per.groupBy("constructor_id", (F.col("year") - F.col("year") % 10).cast("int").alias("decade"))
        .agg(F.sum("n").alias("entries"), F.sum(F.when(~finished, F.col("n")).otherwise(0)).alias("retirements"))
        .select("constructor_id", "decade", F.col("entries").cast("long"), F.col("retirements").cast("long"),
                (F.col("retirements") / F.col("entries")).cast("double").alias("retirement_rate"))
    )


def youngest_winners(results, races, drivers, top: int = 10) -> DataFrame:
    """The ``top`` youngest race winners, by age in whole days on race day."""
    wins = (
        results.filter(F.col("position") == 1)
        .select("race_id", "driver_id")
        .join(races.filter(F.col("date").isNotNull()).select(F.col("id").alias("race_id"), "date"), "race_id")
        .join(drivers.filter(F.col("dob").isNotNull()).select(F.col("id").alias("driver_id"), "dob"), "driver_id")
        .withColumn("age_days", F.expr("timestampdiff(DAY, dob, date)").cast("int"))
    )
    youngest = first_by(wins, ["driver_id"], [F.col("age_days"), F.col("race_id")], ["race_id", "date", "age_days"])
    best = youngest.orderBy("age_days", "date", "driver_id").limit(top)
    names = drivers.select(F.col("id").alias("driver_id"), "forename", "surname")
    w = Window.orderBy("age_days", "date", "driver_id")
    return (
        best.join(names, "driver_id")
        .select(F.row_number().over(w).cast("int").alias("rank"), "driver_id", "forename", "surname",
                "race_id", "date", "age_days")
    )


def nationality_points(results, drivers) -> DataFrame:
    """Drivers, wins and points per nationality exactly as stored."""
    per_driver = (
        distinct_rows(results)
        .groupBy("driver_id")
        .agg(F.count_if(F.col("position") == 1).alias("wins"), F.sum("points").alias("points"))
    )
    nat = drivers.select(F.col("id").alias("driver_id"), "nationality")
    return (
        per_driver.join(nat, "driver_id")
        .groupBy("nationality")
        .agg(F.count_distinct("driver_id").alias("drivers"), F.sum("wins").alias("wins"), F.sum("points").alias("points"))
        .select("nationality", F.col("drivers").cast("long"), F.col("wins").cast("long"), F.col("points").cast("double"))
    )


def _driver_races(results, races) -> DataFrame:
    dated = races.filter(F.col("date").isNotNull()).select(F.col("id").alias("race_id"), "date")
    return results.join(dated, "race_id")


def win_streaks(results, races) -> DataFrame:
    """Each winner's longest run of consecutive won races (gaps and islands).

    ``place among the driver's races - place among the driver's wins`` is
    constant within a run of wins, so runs become plain groups.  Places come
    from ``rank_within``, which does not put one driver's history in one task.
    """
    per_race = (
        _driver_races(results.select("race_id", "driver_id", "position"), races)
        .groupBy("driver_id", "race_id", "date")
        .agg(F.max(F.col("position") == 1).alias("won"))
    )
    order = [F.col("date"), F.col("race_id")]
    numbered = rank_within(per_race, ["driver_id"], order, "rn")
    won = rank_within(numbered.filter(F.col("won")), ["driver_id"], order, "wn")
    runs = won.groupBy("driver_id", (F.col("rn") - F.col("wn")).alias("grp")).agg(
        F.count(F.lit(1)).alias("length"),
        F.min(F.struct("date", "race_id")).alias("start"),
    )
    best = first_by(
        runs.select("driver_id", "length", F.col("start.date").alias("d"), F.col("start.race_id").alias("r")),
        ["driver_id"],
        [(F.col("length"), "desc"), F.col("d"), F.col("r")],
        ["length", "r"],
    )
    totals = runs.groupBy("driver_id").agg(F.sum("length").alias("wins"))
    return totals.join(best, "driver_id").select(
        "driver_id", F.col("wins").cast("long"), F.col("length").cast("long").alias("longest_streak"),
        F.col("r").alias("streak_start"),
    )


def rolling_form(results, races, window: int = 5) -> DataFrame:
    """Points in each race and over the driver's last ``window`` races.

    Each race's points are sent to the driver's next ``window - 1`` places
    (generated keys), then summed per place: an equi-join on (driver, place)
    with no window over a driver's whole history.
    """
    per_race = (
        _driver_races(distinct_rows(results).select("race_id", "driver_id", "points"), races)
        .groupBy("driver_id", "race_id", "date")
        .agg(F.sum("points").alias("race_points"))
    )
    ranked = rank_within(per_race, ["driver_id"], [F.col("date"), F.col("race_id")], "place")
    ahead = F.explode(F.array(*[F.lit(k) for k in range(window)])).alias("k")
    sent = (
        ranked.select("driver_id", "place", "race_points", ahead)
        .groupBy("driver_id", (F.col("place") + F.col("k")).alias("place"))
        .agg(F.sum("race_points").alias("form_points"), F.count(F.lit(1)).alias("races_in_window"))
    )
    return ranked.join(sent, ["driver_id", "place"]).select(
        "driver_id", "race_id", F.col("race_points").cast("double"),
        F.col("form_points").cast("double"), F.col("races_in_window").cast("int"),
    )


def winning_margins(results) -> DataFrame:
    """Time between winner and runner-up where both were timed."""
    po = F.col("position_order")
    per = distinct_rows(results).groupBy("race_id").agg(
        F.min(F.when(po == 1, F.col("miliseconds"))).alias("winner_ms"),
        F.min(F.when(po == 2, F.col("miliseconds"))).alias("second_ms"),
    )
    return per.filter(F.col("winner_ms").isNotNull() & F.col("second_ms").isNotNull()).select(
        "race_id", "winner_ms", "second_ms", (F.col("second_ms") - F.col("winner_ms")).alias("margin_ms")
    )


def grid_finish_correlation(results, races, min_rows: int = 3) -> DataFrame:
    """Mean per-race Pearson correlation of grid slot and finishing position, by season."""
    per_race = (
        distinct_rows(results)
        .filter((F.col("grid") > 0) & F.col("position").isNotNull())
        .groupBy("race_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.corr("grid", "position").alias("r"),
            F.var_pop("grid").alias("vg"),
            F.var_pop("position").alias("vp"),
        )
        .filter((F.col("n") >= min_rows) & (F.col("vg") > 0) & (F.col("vp") > 0))
    )
    return (
        per_race.join(_race_dates(races).select("race_id", "year"), "race_id")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("races"), F.avg("r").alias("mean_r"))
        .select("year", F.col("races").cast("long"), F.col("mean_r").cast("double"))
    )


# Modern scale: points for places 1 to 10.
MODERN_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def modern_points_rescore(results) -> DataFrame:
    """All history rescored on the modern scale, with every driver's place."""
    scale = F.array(*[F.lit(p) for p in MODERN_POINTS])
    pos = F.col("position")
    score = F.when((pos >= 1) & (pos <= len(MODERN_POINTS)) & (pos == F.floor(pos)),
                   F.element_at(scale, pos.cast("int"))).otherwise(0)
    totals = (
        distinct_rows(results)
        .groupBy("driver_id")
        .agg(F.sum(score).cast("long").alias("rescored_points"))
    )
    return rank_by(totals, [F.desc("rescored_points")], ["rescored_points"]).select(
        "driver_id", "rescored_points", "place"
    )


# ---------------------------------------------------------------- jobs


def driver_careers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return driver_careers(t.results, t.races, t.drivers)


def constructor_seasons_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return constructor_seasons(t.results, t.races, t.constructors)


def season_standings_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return season_standings(t.results, t.races)


def standings_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return standings_reconciliation(t.driver_standings, t.results, t.races)


def constructor_season_standings_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return constructor_season_standings(t.constructor_results, t.races)


def constructor_standings_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return constructor_standings_reconciliation(t.constructor_standings, t.constructor_results, t.races)


def positions_gained_job(spark: SparkSession, folder: str) -> DataFrame:
    return positions_gained(Tables(spark, folder).results)


def teammate_battles_job(spark: SparkSession, folder: str) -> DataFrame:
    return teammate_battles(Tables(spark, folder).results)


def retirement_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return retirement_rates(t.results, t.races, t.finish_status)


def youngest_winners_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return youngest_winners(t.results, t.races, t.drivers)


def nationality_points_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return nationality_points(t.results, t.drivers)


def win_streaks_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return win_streaks(t.results, t.races)


def rolling_form_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rolling_form(t.results, t.races)


def winning_margins_job(spark: SparkSession, folder: str) -> DataFrame:
    return winning_margins(Tables(spark, folder).results)


def grid_finish_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return grid_finish_correlation(t.results, t.races)


def modern_points_rescore_job(spark: SparkSession, folder: str) -> DataFrame:
    return modern_points_rescore(Tables(spark, folder).results)


# ----------------------------------------------- results stated in SQL
# DuckDB SQL over views named like the tables.

DRIVER_CAREERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM results),
j AS (SELECT r.*, ra.date FROM r JOIN drivers d ON r.driver_id = d.id JOIN races ra ON r.race_id = ra.id)
SELECT j.driver_id, d.forename, d.surname,
  CAST(count(DISTINCT j.race_id) AS BIGINT) AS starts,
  CAST(count(DISTINCT CASE WHEN j.position = 1 THEN j.race_id END) AS BIGINT) AS wins,
  CAST(count(DISTINCT CASE WHEN j.position <= 3 THEN j.race_id END) AS BIGINT) AS podiums,
  CAST(count(DISTINCT CASE WHEN j.grid = 1 THEN j.race_id END) AS BIGINT) AS poles,
  sum(j.points) AS points, min(j.date) AS first_race, max(j.date) AS last_race
FROM j JOIN drivers d ON j.driver_id = d.id
GROUP BY 1, 2, 3
"""

CONSTRUCTOR_SEASONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM results)
SELECT r.constructor_id, ra.year, c.name, CAST(count(DISTINCT r.id) AS BIGINT) AS entries,
  sum(r.points) AS points, CAST(count(*) FILTER (WHERE r.position = 1) AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE r.position <= 3) AS BIGINT) AS podiums
FROM r JOIN races ra ON r.race_id = ra.id JOIN constructors c ON r.constructor_id = c.id
GROUP BY 1, 2, 3
"""

SEASON_STANDINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM results),
t AS (SELECT ra.year, r.driver_id, sum(r.points) AS points, count(*) FILTER (WHERE r.position = 1) AS wins
      FROM r JOIN races ra ON r.race_id = ra.id GROUP BY 1, 2)
SELECT year, driver_id, points, CAST(wins AS BIGINT) AS wins,
  CAST(rank() OVER (PARTITION BY year ORDER BY points DESC, wins DESC) AS INTEGER) AS place
FROM t
"""

STANDINGS_RECONCILIATION_SQL = """
WITH rd AS (SELECT id, year, date FROM races WHERE date IS NOT NULL),
r AS (SELECT DISTINCT * FROM results),
s AS (SELECT DISTINCT * FROM driver_standings),
x AS (
  SELECT s.id AS standing_id, s.race_id, s.driver_id, s.points AS stored_points,
    coalesce((SELECT sum(r.points) FROM r JOIN rd r2 ON r.race_id = r2.id
              WHERE r.driver_id = s.driver_id AND r2.year = sr.year
                AND (r2.date < sr.date OR (r2.date = sr.date AND r2.id <= sr.id))), 0) AS derived_points
  FROM s JOIN rd sr ON s.race_id = sr.id)
SELECT * FROM x WHERE abs(stored_points - derived_points) > 1e-9
"""

CONSTRUCTOR_SEASON_STANDINGS_SQL = """
WITH t AS (
  SELECT ra.year, r.constructor_id, coalesce(sum(r.points), 0.0) AS points
  FROM (SELECT DISTINCT * FROM constructor_results) r JOIN races ra ON r.race_id = ra.id GROUP BY 1, 2)
SELECT year, constructor_id, points,
  CAST(rank() OVER (PARTITION BY year ORDER BY points DESC) AS INTEGER) AS place
FROM t
"""

CONSTRUCTOR_STANDINGS_RECONCILIATION_SQL = """
WITH rd AS (SELECT id, year, date FROM races WHERE date IS NOT NULL),
r AS (SELECT DISTINCT * FROM constructor_results),
s AS (SELECT DISTINCT * FROM constructor_standings),
x AS (
  SELECT s.id AS standing_id, s.race_id, s.constructor_id, s.points AS stored_points,
    coalesce((SELECT sum(r.points) FROM r JOIN rd r2 ON r.race_id = r2.id
              WHERE r.constructor_id = s.constructor_id AND r2.year = sr.year
                AND (r2.date < sr.date OR (r2.date = sr.date AND r2.id <= sr.id))), 0) AS derived_points
  FROM s JOIN rd sr ON s.race_id = sr.id)
SELECT * FROM x WHERE abs(stored_points - derived_points) > 1e-9
"""

POSITIONS_GAINED_SQL = """
SELECT driver_id, CAST(count(*) AS BIGINT) AS classified_starts, sum(grid - position) AS total_gain,
  sum(grid - position) / count(*) AS mean_gain, max(grid - position) AS best_gain
FROM (SELECT DISTINCT * FROM results) WHERE grid > 0 AND position IS NOT NULL
GROUP BY 1
"""

TEAMMATE_BATTLES_SQL = """
WITH r AS (SELECT DISTINCT * FROM results)
SELECT a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
  CAST(count(*) AS BIGINT) AS races,
  CAST(count(*) FILTER (WHERE a.position_order < b.position_order) AS BIGINT) AS a_ahead,
  CAST(count(*) FILTER (WHERE b.position_order < a.position_order) AS BIGINT) AS b_ahead
FROM r a JOIN r b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
  AND a.driver_id < b.driver_id
GROUP BY 1, 2, 3
"""

RETIREMENT_RATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM results)
SELECT r.constructor_id, CAST(ra.year - ra.year % 10 AS INTEGER) AS decade,
  CAST(count(*) AS BIGINT) AS entries,
  CAST(count(*) FILTER (WHERE NOT (fs.status = 'Finished' OR regexp_matches(fs.status, '^\\+\\d+ Laps?$'))) AS BIGINT) AS retirements,
  count(*) FILTER (WHERE NOT (fs.status = 'Finished' OR regexp_matches(fs.status, '^\\+\\d+ Laps?$'))) / count(*) AS retirement_rate
FROM r JOIN races ra ON r.race_id = ra.id JOIN finish_status fs ON r.status_id = fs.status_id
GROUP BY 1, 2
"""

YOUNGEST_WINNERS_SQL = """
WITH w AS (
  SELECT r.driver_id, r.race_id, ra.date, CAST(date_diff('day', d.dob, ra.date) AS INTEGER) AS age_days
  FROM results r JOIN races ra ON r.race_id = ra.id JOIN drivers d ON r.driver_id = d.id
  WHERE r.position = 1 AND ra.date IS NOT NULL AND d.dob IS NOT NULL),
y AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY age_days, race_id) AS k FROM w),
t AS (SELECT * FROM y WHERE k = 1 ORDER BY age_days, date, driver_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY age_days, date, driver_id) AS INTEGER) AS rank,
  t.driver_id, d.forename, d.surname, t.race_id, t.date, t.age_days
FROM t JOIN drivers d ON t.driver_id = d.id
"""

NATIONALITY_POINTS_SQL = """
SELECT d.nationality, CAST(count(DISTINCT r.driver_id) AS BIGINT) AS drivers,
  CAST(count(*) FILTER (WHERE r.position = 1) AS BIGINT) AS wins, sum(r.points) AS points
FROM (SELECT DISTINCT * FROM results) r JOIN drivers d ON r.driver_id = d.id
GROUP BY 1
"""

WIN_STREAKS_SQL = """
WITH dr AS (
  SELECT r.driver_id, r.race_id, ra.date, bool_or(coalesce(r.position = 1, false)) AS won
  FROM results r JOIN races ra ON r.race_id = ra.id WHERE ra.date IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY date, race_id) AS rn FROM dr),
w AS (SELECT *, rn - row_number() OVER (PARTITION BY driver_id ORDER BY date, race_id) AS grp FROM n WHERE won),
runs AS (SELECT driver_id, grp, count(*) AS len, arg_min(race_id, rn) AS start_race, min(rn) AS start_rn
         FROM w GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY len DESC, start_rn) AS k FROM runs)
SELECT b.driver_id, CAST((SELECT sum(len) FROM runs x WHERE x.driver_id = b.driver_id) AS BIGINT) AS wins,
  CAST(b.len AS BIGINT) AS longest_streak, b.start_race AS streak_start
FROM best b WHERE k = 1
"""

ROLLING_FORM_SQL = """
WITH pr AS (
  SELECT r.driver_id, r.race_id, ra.date, sum(r.points) AS race_points
  FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON r.race_id = ra.id
  WHERE ra.date IS NOT NULL GROUP BY 1, 2, 3)
SELECT driver_id, race_id, race_points,
  sum(race_points) OVER w AS form_points, CAST(count(*) OVER w AS INTEGER) AS races_in_window
FROM pr
WINDOW w AS (PARTITION BY driver_id ORDER BY date, race_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

WINNING_MARGINS_SQL = """
WITH p AS (
  SELECT race_id, min(CASE WHEN position_order = 1 THEN miliseconds END) AS winner_ms,
    min(CASE WHEN position_order = 2 THEN miliseconds END) AS second_ms
  FROM (SELECT DISTINCT * FROM results) GROUP BY 1)
SELECT race_id, winner_ms, second_ms, second_ms - winner_ms AS margin_ms
FROM p WHERE winner_ms IS NOT NULL AND second_ms IS NOT NULL
"""

GRID_FINISH_CORRELATION_SQL = """
WITH pr AS (
  SELECT race_id, count(*) AS n, corr(grid, position) AS r, var_pop(grid) AS vg, var_pop(position) AS vp
  FROM (SELECT DISTINCT * FROM results) WHERE grid > 0 AND position IS NOT NULL GROUP BY 1)
SELECT ra.year, CAST(count(*) AS BIGINT) AS races, avg(pr.r) AS mean_r
FROM pr JOIN races ra ON pr.race_id = ra.id
WHERE pr.n >= 3 AND pr.vg > 0 AND pr.vp > 0
GROUP BY 1
"""

MODERN_POINTS_RESCORE_SQL = """
WITH t AS (
  SELECT driver_id, CAST(sum(CASE position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12
      WHEN 5 THEN 10 WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END)
      AS BIGINT) AS rescored_points
  FROM (SELECT DISTINCT * FROM results) GROUP BY 1)
SELECT driver_id, rescored_points,
  CAST(rank() OVER (ORDER BY rescored_points DESC) AS INTEGER) AS place
FROM t
"""
