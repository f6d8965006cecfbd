from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from paddock.plans.laps import fastest_laps
from paddock.schema import TABLES
from paddock.streaming.live import live_fastest_lap, live_race_order, pit_stop_alerts


def _drop(spark, rows, table, staging, watched, tag):
    """Write rows as one Parquet file and move a copy into the watched folder."""
    schema = TABLES[table].schema
    nullable = schema.__class__([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    out = os.path.join(staging, tag)
    spark.createDataFrame(rows, nullable).coalesce(1).write.parquet(out)
    for part in glob.glob(os.path.join(out, "part-*.parquet")):
        shutil.copy(part, os.path.join(watched, f"{tag}.parquet"))


# Invented laps: an untimed lap, a tie on time broken by driver id, and a
# quicker lap arriving late in the second batch.
FIRST = [(1, 2, 1, 1.0, None, 90000), (1, 1, 1, 2.0, None, 90000), (1, 3, 1, 3.0, None, None),
         (2, 1, 1, 1.0, None, None)]
SECOND = [(1, 3, 2, 1.0, None, 88000), (2, 1, 2, 1.0, None, None), (1, 2, 1, 1.0, None, 90000)]


def test_live_fastest_lap_survives_restart(spark, scratch):
    staging, watched, sink, ckpt = (os.path.join(scratch, n) for n in ("staging", "watched", "sink", "ckpt"))
    os.makedirs(watched)
    _drop(spark, FIRST, "lap_times", staging, watched, "a")
    first = {r.race_id: r.driver_id for r in live_fastest_lap(spark, watched, sink, ckpt).collect()}
    assert first == {1: 1, 2: 1}
    _drop(spark, SECOND, "lap_times", staging, watched, "b")
    got = sorted(tuple(r) for r in live_fastest_lap(spark, watched, sink, ckpt).collect())
    batch = spark.createDataFrame(FIRST + SECOND, TABLES["lap_times"].schema)
    assert got == sorted(tuple(r) for r in fastest_laps(batch).collect())
    assert got[0][:3] == (1, 3, 2)


def test_old_batches_are_read_as_one_snapshot(spark, scratch, monkeypatch):
    monkeypatch.setattr("paddock.streaming.live.SNAPSHOT_EVERY", 3)
    staging, watched, sink, ckpt = (os.path.join(scratch, n) for n in ("staging", "watched", "sink", "ckpt"))
    os.makedirs(watched)
    rows = []
    for i in range(8):  # made-up laps, each quicker than the last in one of three races
        rows.append((i % 3, i, 1, 1.0, None, 1000 - i))
        _drop(spark, rows[-1:], "lap_times", staging, watched, str(i))
        view = live_fastest_lap(spark, watched, sink, ckpt)
        batch = spark.createDataFrame(rows, TABLES["lap_times"].schema)
        assert sorted(map(tuple, view.collect())) == sorted(map(tuple, fastest_laps(batch).collect()))
    assert any("/_snapshot-5/" in f for f in view.inputFiles())
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert " > 5)" in plan.split("PartitionFilters")[1].split("]")[0]  # later batches only


def test_live_race_order_counts_laps_once(spark, scratch):
    staging, watched, sink, ckpt = (os.path.join(scratch, n) for n in ("staging", "watched", "sink", "ckpt"))
    os.makedirs(watched)
    _drop(spark, FIRST, "lap_times", staging, watched, "a")
    live_race_order(spark, watched, sink, ckpt)
    _drop(spark, SECOND, "lap_times", staging, watched, "b")
    got = {(r.race_id, r.driver_id): (r.last_lap, r.position, r.laps_seen)
           for r in live_race_order(spark, watched, sink, ckpt).collect()}
    assert got[(1, 2)] == (1, 1.0, 1)
    assert got[(1, 3)] == (2, 1.0, 2)
    assert got[(2, 1)] == (2, 1.0, 2)


def test_pit_stop_alerts_emit_each_stop_once(spark, scratch):
    staging, watched, sink, ckpt = (os.path.join(scratch, n) for n in ("staging", "watched", "sink", "ckpt"))
    os.makedirs(watched)
    # Invented stops: one long stop, repeated exactly in the second batch.
    long_stop = (5, 7, 1, 12.0, "14:02:11", "1:05.120", 65120)
    _drop(spark, [long_stop, (5, 8, 1, 12.0, "14:02:15", "22.100", 22100)], "pit_stops", staging, watched, "a")
    pit_stop_alerts(spark, watched, sink, ckpt)
    _drop(spark, [long_stop, (6, 7, 2, 30.0, None, "20:00.000", 1200000)], "pit_stops", staging, watched, "b")
    got = sorted(tuple(r) for r in pit_stop_alerts(spark, watched, sink, ckpt).collect())
    assert got == [(5, 7, 1, 12.0, "1:05.120", 65120), (6, 7, 2, 30.0, "20:00.000", 1200000)]
    assert spark.read.parquet(sink).filter(F.col("race_id") == 5).count() == 1


def test_a_batch_may_hold_several_files(spark, scratch):
    staging, watched, sink, ckpt = (os.path.join(scratch, n) for n in ("staging", "watched", "sink", "ckpt"))
    os.makedirs(watched)
    for name, rows in (("a", FIRST), ("b", SECOND)):
        _drop(spark, rows, "lap_times", staging, watched, name)
    got = sorted(tuple(r) for r in live_fastest_lap(spark, watched, sink, ckpt, files_per_batch=100).collect())
    assert got == sorted(tuple(r) for r in fastest_laps(spark.createDataFrame(FIRST + SECOND, TABLES["lap_times"].schema)).collect())
    assert [n for n in os.listdir(sink) if n.startswith("_batch=")] == ["_batch=0"]
