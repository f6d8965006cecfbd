"""Live views over racing data arriving as a stream of files.

Each job reads a folder as a Structured Streaming source, keeps its state in
the checkpoint folder it is given (on shared storage), and writes its output
so that a stop and restart neither loses nor double counts a row:

* aggregates run in update mode and append each micro-batch's changed rows
  to ``<sink>/_batch=<id>``, overwriting that batch's folder if the batch is
  replayed; the current answer is each key's row from its latest batch.
  Every ``SNAPSHOT_EVERY`` batches that answer is kept as a snapshot, so a
  read takes the newest one and the few batches after it;
* alerts run in append mode into a file sink, whose commit log makes each
  output row appear once.

No watermark is set, because late rows must still count: state is kept per
key (race, car, season) and grows with the number of keys, so the state
store should be RocksDB on a cluster (see ``paddock.session``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.rows import first_by, order_key
from paddock.schema import TABLES
from paddock.sources.csv import cast_value
from paddock.sources.tables import path_exists
from paddock.plans.reports import fastest_lap_rows


#: Batches after which a view's answer is stored, to be read in place of them.
SNAPSHOT_EVERY = 20


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A folder of Parquet files holding rows of ``table``, read as a stream."""
    schema = TABLES[table].schema
    nullable = schema.__class__([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    return spark.readStream.schema(nullable).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _changelog_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"_batch={batch_id}"))

    return write


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def latest_rows(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """Current answer of a changelog sink: each key's row from its latest batch.

    To be called while no stream writes to the sink.  Batches that a snapshot
    covers stay on disk, but are no longer read.  A snapshot counts once its
    number is in ``_covered``, so one that was cut short is never used.
    """
    log, done = spark.read.parquet(sink), os.path.join(sink, "_covered")
    covered = spark.read.parquet(done).agg(F.max("until")).first()[0] if path_exists(spark, done) else -1
    log = log.where(F.col("_batch") > covered)
    newest = log.agg(F.max("_batch")).first()[0]
    if covered >= 0:
        log = log.unionByName(spark.read.parquet(os.path.join(sink, f"_snapshot-{covered}")))
    rest = [c for c in log.columns if c not in key and c != "_batch"]
    latest = first_by(log, key, [(F.col("_batch"), "desc")], [*rest, "_batch"])
    if newest is not None and newest - covered >= SNAPSHOT_EVERY:
        latest.write.mode("overwrite").parquet(os.path.join(sink, f"_snapshot-{newest}"))
        spark.range(1).select(F.lit(newest).alias("until")).coalesce(1).write.mode("append").parquet(done)
        return latest_rows(spark, sink, key)
    return latest.drop("_batch")


# ------------------------------------------------------------- queries


def live_fastest_lap(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep every race's quickest lap (time, then driver, then lap) up to date."""
    laps = read_stream(spark, source, "lap_times", files_per_batch)
    best = fastest_lap_rows(laps)
    _run(best.writeStream.outputMode("update").foreachBatch(_changelog_writer(sink)), checkpoint)
    return latest_rows(spark, sink, ["race_id"]).select("race_id", "driver_id", "lap", "miliseconds")


def live_race_order(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Track each car's latest lap, position there and laps seen (one race's laps at most)."""
    laps = read_stream(spark, source, "lap_times", files_per_batch).filter(F.col("lap").isNotNull())
    order = (
        laps.groupBy("race_id", "driver_id")
        .agg(F.min(order_key((F.col("lap"), "desc"), F.col("position"))).alias("latest"), F.collect_set("lap").alias("seen"))
        .select("race_id", "driver_id", (-F.col("latest.v0")).alias("last_lap"), F.col("latest.v1").alias("position"),
                F.size("seen").cast("long").alias("laps_seen"))
    )
    _run(order.writeStream.outputMode("update").foreachBatch(_changelog_writer(sink)), checkpoint)
    return latest_rows(spark, sink, ["race_id", "driver_id"]).select(
        "race_id", "driver_id", "last_lap", "position", "laps_seen")


def live_points_table(spark: SparkSession, source: str, races: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Season points and wins per driver; exact repeats across batches count once."""
    results = read_stream(spark, source, "results").dropDuplicates()
    years = races.select(F.col("id").alias("race_id"), "year")
    table = (
        results.join(years, "race_id")
        .groupBy("year", "driver_id")
        .agg(F.sum("points").alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    )
    _run(table.writeStream.outputMode("update").foreachBatch(_changelog_writer(sink)), checkpoint)
    return latest_rows(spark, sink, ["year", "driver_id"]).select(
        "year", "driver_id", F.col("points").cast("double"), F.col("wins").cast("long"))


def pit_stop_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    threshold_ms: int = 60_000) -> DataFrame:
    """Append an alert for every distinct stop longer than ``threshold_ms``, once."""
    stops = read_stream(spark, source, "pit_stops")
    alerts = stops.filter(F.col("miliseconds") > threshold_ms).dropDuplicates()
    _run(alerts.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)
    return spark.read.parquet(sink).select("race_id", "driver_id", "stop", "lap", "duration", "miliseconds")


def ingest_result_files(spark: SparkSession, source: str, table: str, quarantine: str, stats: str,
                        checkpoint: str) -> DataFrame:
    """Append landed result CSV files to ``table``; bad rows go to ``quarantine``.

    A row is bad when a required column is NULL or a value does not fit its
    declared type.  Returns (file_name, rows_in, rows_appended,
    rows_quarantined) per file processed so far.
    """
    spec = TABLES["results"]
    text_schema = ", ".join(f"`{c}` string" for c in spec.column_names)
    raw = (
        spark.readStream.schema(text_schema).option("header", True).option("nullValue", "\\N")
        .option("escape", '"').option("maxFilesPerTrigger", 1).csv(source)
        .withColumn("file_name", F.col("_metadata.file_name"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = batch.select(
            "file_name",
            *[cast_value(F.col(c), t).alias(c) for c, t in spec.columns],
            *[F.col(c).alias(f"_raw_{c}") for c in spec.column_names],
        )
        ok = F.lit(True)
        for c, _ in spec.columns:
            ok = ok & ~(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull())
            if c in spec.required:
                ok = ok & F.col(c).isNotNull()
        flagged = typed.withColumn("_ok", ok).persist()
        part = f"_batch={batch_id}"
        flagged.filter("_ok").select(*spec.column_names).write.mode("overwrite").parquet(os.path.join(table, part))
        flagged.filter(~F.col("_ok")).select("file_name", *[f"_raw_{c}" for c in spec.column_names]) \
            .write.mode("overwrite").parquet(os.path.join(quarantine, part))
        flagged.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_if("_ok").alias("rows_appended"),
            F.count_if(~F.col("_ok")).alias("rows_quarantined"),
        ).write.mode("overwrite").parquet(os.path.join(stats, part))
        flagged.unpersist()

    _run(raw.writeStream.foreachBatch(write), checkpoint)
    return (
        spark.read.parquet(stats).groupBy("file_name")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("rows_in", "rows_appended", "rows_quarantined")])
    )
