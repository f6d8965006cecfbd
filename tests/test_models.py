from __future__ import annotations

from table_helpers import data_dir
from pyspark.sql import functions as F

from paddock.plans import models as M
from paddock.sources.tables import Tables


def test_podium_model_auc_and_split(spark):
    t = Tables(spark, data_dir("sf0.01"))
    scored, auc = M.podium_model(t.results, t.races, t.qualifying)
    assert auc >= 0.75
    rows = scored.collect()
    assert all(0.0 <= r.p_podium <= 1.0 for r in rows)
    test_races = t.races.filter(F.col("date") >= F.lit("2015-01-01").cast("timestamp_ntz")).select("id")
    assert {r.race_id for r in rows} <= {r.id for r in test_races.collect()}


def test_podium_history_features_ignore_test_outcomes(spark):
    t = Tables(spark, data_dir("sf0.01"))
    feats = M.podium_features(t.results, t.races, t.qualifying)
    flipped = t.results.withColumn(
        "position_order", F.when(F.col("race_id").isin(
            [r.id for r in t.races.filter(F.col("date") >= F.lit("2015-01-01").cast("timestamp_ntz")).collect()]),
            F.lit(99)).otherwise(F.col("position_order")))
    again = M.podium_features(flipped, t.races, t.qualifying)
    cols = ["result_id", "race_id"] + [c for c in M.PODIUM_INPUTS]
    a = sorted(tuple(r) for r in feats.filter("not train").select(*cols).collect())
    b = sorted(tuple(r) for r in again.filter("not train").select(*cols).collect())
    assert a == b


def test_lap_time_model_held_out_error(spark):
    t = Tables(spark, data_dir("sf0.01"))
    pred = M.lap_time_model(t.lap_times, t.races)
    assert M.held_out_error(t.lap_times, pred) <= 0.03
    test_rows = t.lap_times.filter(F.col("lap").isNotNull() & F.col("miliseconds").isNotNull()
                                   & (F.col("lap") % 5 == 0)).count()
    assert pred.count() == test_rows


def test_driver_clusters_cover_drivers(spark):
    t = Tables(spark, data_dir("sf0.001"))
    out = M.driver_clusters(t.results, t.lap_times)
    n = t.results.select("driver_id").distinct().count()
    assert out.count() == n
    assert out.select("cluster").distinct().count() <= 4


def test_driver_clusters_work_through_laps_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    t = Tables(spark, data_dir("sf0.001"))
    laps = t.lap_times.select("race_id", "driver_id", "miliseconds")
    M.driver_clusters(t.results, laps.mapInPandas(count, laps.schema)).collect()
    assert read.value <= 3 * laps.count()
