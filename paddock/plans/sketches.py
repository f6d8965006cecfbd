"""Approximate answers with stated error bounds.

Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
summary per group, combined map-side), whose result is always a value of the
group.  Distinct counts use ``approx_count_distinct`` (HyperLogLog++).
Heavy hitters use ``approx_top_k`` (a frequent-items sketch per task, merged).
"""

from __future__ import annotations

import math
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.rows import distinct_rows
from paddock.sources.tables import Tables

# Accuracy parameter of percentile_approx: rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_lap_quantiles(lap_times: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile lap time of every race."""
    q = F.percentile_approx("miliseconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        distinct_rows(lap_times.repartition("race_id"))
        .groupBy("race_id")
        .agg(F.count("miliseconds").alias("n_laps"), q.alias("q"))
        .filter(F.col("n_laps") > 0)
        .select("race_id", F.col("n_laps").cast("long"), F.col("q")[0].cast("int").alias("p50_ms"),
                F.col("q")[1].cast("int").alias("p90_ms"))
    )


def approx_distinct_drivers(lap_times: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of different drivers who lapped each circuit.

    Lap rows are first reduced to one row per (race, driver) with its count,
    so the join to races and the sketch see cars, not laps.
    """
    cars = lap_times.groupBy("race_id", "driver_id").agg(F.count(F.lit(1)).alias("laps"))
    return (
        cars.join(races.select(F.col("id").alias("race_id"), "circuit_id"), "race_id")
        .groupBy("circuit_id")
        .agg(F.approx_count_distinct("driver_id", rsd).cast("double").alias("approx_drivers"),
             F.sum("laps").cast("long").alias("exact_laps"))
    )


def approx_pit_median(pit_stops: DataFrame, results: DataFrame, constructors: DataFrame) -> DataFrame:
    """Approximate median stop time per team name (a stop counts per result row)."""
    joined = (
        pit_stops.select("race_id", "driver_id", "miliseconds")
        .join(results.select("race_id", "driver_id", "constructor_id"), ["race_id", "driver_id"])
        .join(constructors.select(F.col("id").alias("constructor_id"), "name"), "constructor_id")
    )
    return (
        joined.groupBy("name")
        .agg(F.count("miliseconds").alias("n_stops"),
             F.percentile_approx("miliseconds", 0.5, QUANTILE_ACCURACY).alias("median_ms"))
        .filter(F.col("n_stops") > 0)
        .select("name", F.col("n_stops").cast("long"), F.col("median_ms").cast("int"))
    )


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, counters: int = 1999) -> DataFrame:
    """Values holding at least ``support`` of all N rows, in one pass with bounded error.

    Counts are off by at most N / (counters + 1), which ``approx_top_k`` keeps
    when it tracks four times as many items.  Every value at or above
    ``support`` is reported, and none below ``support - 1/(counters + 1)``.
    """
    error = 1.0 / (counters + 1)
    most = math.ceil(1 / (support - 2 * error))  # so many values at most can reach the threshold
    top = F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(4 * counters))
    return (
        df.agg(F.count(F.lit(1)).alias("rows"), top.alias("top"))
        .select("rows", F.explode("top").alias("t"))
        .filter(F.col("t.item").isNotNull() & (F.col("t.count") >= (support - error / 2) * F.col("rows")))
        .select(F.col("t.item").alias(column), F.col("t.count").alias("approx"))
    )


def heavy_hitter_drivers(lap_times: DataFrame, support: float = 0.01) -> DataFrame:
    """Drivers holding at least ``support`` of all lap rows."""
    return heavy_hitters(lap_times, "driver_id", support).select(
        "driver_id", F.col("approx").cast("long").alias("approx_laps"))


# ---------------------------------------------------------------- jobs


def approx_lap_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_lap_quantiles(Tables(spark, folder).lap_times)


def approx_distinct_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_distinct_drivers(t.lap_times, t.races)


def approx_pit_median_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_pit_median(t.pit_stops, t.results, t.constructors)


def heavy_hitter_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_drivers(Tables(spark, folder).lap_times)
