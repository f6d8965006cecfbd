"""Learned models over race history: podium chances, lap times, driver archetypes.

Features are built with DataFrame operations and fitted with Spark ML, so
training data never leaves the executors.  Features only use what is known
before the scored event: the podium model's history features come from
races before the training cut-off, and the lap-time model only reads laps
of the training set.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import ts_ntz
from paddock.operators.rows import deal_out, distinct_rows
from paddock.session import shared_dir
from paddock.sources.tables import Tables

log = logging.getLogger(__name__)

PODIUM_CUTOFF = "2015-01-01 00:00:00"


# --------------------------------------------------------------- podium


def podium_features(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                    cutoff: str = PODIUM_CUTOFF) -> DataFrame:
    """One row per distinct result row with pre-race features, label and split.

    History features (a driver's and a team's earlier podium rate) count
    only races dated before both the scored race and ``cutoff``, so no
    outcome of a test race reaches any feature.
    """
    cut = ts_ntz(cutoff)
    rows = (
        distinct_rows(results)
        .join(races.select(F.col("id").alias("race_id"), "date"), "race_id")
        .filter(F.col("date").isNotNull())
        .select(F.col("id").alias("result_id"), "race_id", "driver_id", "constructor_id", "grid",
                "position_order", "date", (F.col("position_order") <= 3).cast("double").alias("label"),
                (F.col("date") < cut).alias("train"))
    )
    quali = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("quali"))
    rows = rows.join(quali, ["race_id", "driver_id"], "left")

    def attach(df: DataFrame, key: str, prefix: str) -> DataFrame:
        """Earlier training-era starts and podiums of ``key`` before each race.

        Running totals are split by season: within (key, season) a window
        adds up earlier races of that season, and over one row per
        (key, season) a second window adds up earlier seasons.  Neither
        window holds more than one season's races or one row per season,
        however many rows the key holds.  Test rows get the key's totals
        over the whole training era.
        """
        per_race = (
            rows.filter(F.col("train"))
            .groupBy(key, "race_id", "date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p"))
            .withColumn("season", F.year("date"))
        )
        earlier = Window.partitionBy(key, "season").orderBy("date", "race_id").rowsBetween(
            Window.unboundedPreceding, -1)
        per_race = per_race.select(
            key, "race_id", "season",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_in"),
            F.coalesce(F.sum("p").over(earlier), F.lit(0.0)).alias("p_in"),
            "n", "p",
        )
        seasons = per_race.groupBy(key, "season").agg(F.sum("n").alias("sn"), F.sum("p").alias("sp"))
        before = Window.partitionBy(key).orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
        seasons = seasons.select(
            key, "season",
            F.coalesce(F.sum("sn").over(before), F.lit(0)).alias("n_prior"),
            F.coalesce(F.sum("sp").over(before), F.lit(0.0)).alias("p_prior"),
        )
        hist = per_race.join(seasons, [key, "season"]).select(
            key, "race_id",
            (F.col("n_in") + F.col("n_prior")).alias(f"{prefix}_n"),
            (F.col("p_in") + F.col("p_prior")).alias(f"{prefix}_p"),
        )
        totals = per_race.groupBy(key).agg(F.sum("n").alias(f"{prefix}_n"), F.sum("p").alias(f"{prefix}_p"))
        train_part = df.filter("train").join(hist, [key, "race_id"], "left")
        test_part = df.filter("not train").join(totals, key, "left")
        return train_part.unionByName(test_part)

    rows = attach(rows, "driver_id", "drv")
    rows = attach(rows, "constructor_id", "team")
    grid = F.col("grid").cast("double")
    return rows.select(
        "result_id", "race_id", "label", "train",
        F.coalesce(grid, F.lit(0.0)).alias("grid"),
        (F.coalesce(grid, F.lit(0.0)) <= 0).cast("double").alias("pit_lane"),
        F.when(grid > 0, 1.0 / grid).otherwise(0.0).alias("inv_grid"),
        F.log1p(F.greatest(F.coalesce(grid, F.lit(0.0)), F.lit(0.0))).alias("log_grid"),
        F.coalesce(F.col("quali"), F.lit(30.0)).alias("quali"),
        F.col("quali").isNull().cast("double").alias("no_quali"),
        ((F.coalesce("drv_p", F.lit(0.0)) + 0.15) / (F.coalesce("drv_n", F.lit(0)) + 1.0)).alias("drv_rate"),
        ((F.coalesce("team_p", F.lit(0.0)) + 0.15) / (F.coalesce("team_n", F.lit(0)) + 1.0)).alias("team_rate"),
        F.log1p(F.coalesce("drv_n", F.lit(0)).cast("double")).alias("drv_exp"),
    )


PODIUM_INPUTS = ["grid", "pit_lane", "inv_grid", "log_grid", "quali", "no_quali", "drv_rate", "team_rate", "drv_exp"]


def podium_model(results, races, qualifying, cutoff: str = PODIUM_CUTOFF) -> tuple[DataFrame, float]:
    """Podium probability of every test-period starter, and the test ROC area.

    A logistic regression is fitted on races before ``cutoff``; its
    coefficients score the races from ``cutoff`` on as a column expression.
    """
    feats = podium_features(results, races, qualifying, cutoff)
    assembler = VectorAssembler(inputCols=PODIUM_INPUTS, outputCol="features")
    train = assembler.transform(feats.filter("train"))
    model = LogisticRegression(maxIter=100, regParam=1e-4, labelCol="label").fit(train)
    odds = F.lit(float(model.intercept))
    for name, weight in zip(PODIUM_INPUTS, model.coefficients):
        odds += float(weight) * F.col(name)
    scored = feats.filter("not train").withColumn("p_podium", 1 / (1 + F.exp(-odds)))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_podium", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    return scored.select("result_id", "race_id", "p_podium"), auc


# -------------------------------------------------------------- lap time


def lap_time_model(lap_times: DataFrame, races: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Predict held-out lap times (lap divisible by ``holdout_every``) from the other laps.

    The prediction is the median of the same car's training laps within two
    laps either side; without such laps it falls back to the car's median
    in that race, then the race's median, then the circuit's approximate
    median (a mergeable sketch, since one circuit can hold any share of all
    laps).  Laps are dealt out by race once, and all but the circuit's median
    come from windows within a race.
    """
    laps = lap_times.filter(F.col("lap").isNotNull() & F.col("miliseconds").isNotNull()).select(
        "race_id", "driver_id", "lap", "miliseconds").withColumn("train", F.when(F.col("lap") % holdout_every != 0, F.col("miliseconds")))
    car, race = Window.partitionBy("race_id", "driver_id"), Window.partitionBy("race_id")
    circuit_of = races.select(F.col("id").alias("race_id"), "circuit_id")
    circuit = laps.join(circuit_of, "race_id").groupBy("circuit_id").agg(F.percentile_approx("train", 0.5, 10_000).alias("circuit"))
    near, n = F.array_sort("near"), F.size("near")
    near = (F.get(near, F.floor((n - 1) / 2).cast("int")) + F.get(near, F.floor(n / 2).cast("int"))) / 2
    held = (
        deal_out(laps, "race_id")
        .withColumn("race", F.median("train").over(race)).withColumn("car", F.median("train").over(car))
        .withColumn("near", F.collect_list("train").over(car.orderBy("lap").rangeBetween(-2, 2)))
        .where("train IS NULL").withColumn("near", F.when(n > 0, near))
    )
    return held.join(circuit_of, "race_id", "left").join(circuit, "circuit_id", "left").select(
        "race_id", "driver_id", "lap", F.coalesce("near", "car", "race", "circuit").cast("double").alias("predicted_ms"))


def held_out_error(lap_times: DataFrame, predictions: DataFrame) -> float:
    """Median relative error of predictions against the held-out lap times."""
    truth = lap_times.filter(F.col("miliseconds").isNotNull()).select("race_id", "driver_id", "lap", "miliseconds")
    err = predictions.join(truth, ["race_id", "driver_id", "lap"]).select(
        (F.abs(F.col("predicted_ms") - F.col("miliseconds")) / F.col("miliseconds")).alias("e"))
    return err.agg(F.median("e")).first()[0]


# ------------------------------------------------------------- clusters


def driver_clusters(results: DataFrame, lap_times: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Career archetypes: k-means over standardised career and pace statistics.

    Per driver: starts (log), win, podium, finish and points-per-start
    rates, mean places gained, and median lap pace relative to each race's
    median lap (a sketch per driver, so a driver in most races is not held
    whole in one task).
    """
    res = distinct_rows(results)
    career = res.groupBy("driver_id").agg(
        F.countDistinct("race_id").alias("starts"),
        F.avg((F.col("position") == 1).cast("double")).alias("win_rate"),
        F.avg((F.col("position") <= 3).cast("double")).alias("podium_rate"),
        F.avg(F.col("position").isNotNull().cast("double")).alias("finish_rate"),
        F.avg("points").alias("points_per_start"),
        F.avg(F.when(F.col("grid") > 0, F.col("grid") - F.col("position"))).alias("gain"),
    )
    # Medians can't be combined before a shuffle, so laps are dealt out by race once, for every group and join below.
    laps = lap_times.filter(F.col("miliseconds").isNotNull()).select("race_id", "driver_id", "miliseconds")
    timed = deal_out(laps, "race_id", rows=lap_times.count())
    race_median = timed.groupBy("race_id").agg(F.median("miliseconds").alias("rm"))
    pace = (
        timed.groupBy("race_id", "driver_id").agg(F.median("miliseconds").alias("cm"))
        .join(race_median, "race_id")
        .groupBy("driver_id").agg(F.percentile_approx(F.col("cm") / F.col("rm"), 0.5, 10_000).alias("pace"))
    )
    feats = career.join(pace, "driver_id", "left").select(
        "driver_id", F.log1p("starts").alias("log_starts"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("win_rate", "podium_rate", "finish_rate",
                                                               "points_per_start", "gain")],
        F.coalesce("pace", F.lit(1.0)).alias("pace"),
    )
    # Scaling, clustering and the result each read the features, one row a driver, so laps are worked through once.
    shared_dir(results.sparkSession)
    feats = feats.checkpoint()
    cols = [c for c in feats.columns if c != "driver_id"]
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("driver_id", F.col("cluster").cast("int"), *cols)


# ---------------------------------------------------------------- jobs


def podium_model_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    scored, area = podium_model(t.results, t.races, t.qualifying)
    log.info("ROC area over the test period: %.3f", area)
    return scored


def lap_time_model_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return lap_time_model(t.lap_times, t.races)


def driver_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return driver_clusters(t.results, t.lap_times)
