"""Driver graphs and ratings: team-mate communities, link-analysis and strength scores.

None of these enumerate the pairs of cars in a race.  A race's finishing
order turns "every driver ahead of me" and "every driver behind me" into
prefix and suffix sums over the race's rows (windows partitioned by race,
whose size is bounded by the cars in one race), and a team's cars in a race
are linked through the team's smallest driver id rather than pairwise.

The iterative jobs keep their per-driver state as a small DataFrame that is
checkpointed to the shared folder every round, so lineage stays short and a
lost executor only recomputes one round.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.components import connected_components
from paddock.operators.rows import distinct_rows
from paddock.session import shared_dir
from paddock.sources.tables import Tables

# An iterative job that hasn't settled after so many rounds has gone wrong.
SAFETY_ROUNDS = 10_000


def rounds(limit: int, what: str) -> Iterator[int]:
    """Counts rounds for a loop that breaks once it has settled; raises after ``limit`` of them."""
    yield from range(limit)
    raise RuntimeError(f"{what} didn't settle within {limit} rounds")


# ------------------------------------------------------ team-mate components


def teammate_components(results: DataFrame) -> DataFrame:
    """Connected communities of drivers who shared a team in a race.

    Each (race, team) links its drivers to the team's smallest driver id, an
    edge list with the same connectivity as all team-mate pairs.  The number
    of rounds grows with the logarithm of the longest chain of team-mates.
    A community is named by its smallest driver id.
    """
    cars = results.select("race_id", "constructor_id", "driver_id").distinct()
    anchor = cars.groupBy("race_id", "constructor_id").agg(F.min("driver_id").alias("b"))
    edges = cars.join(anchor, ["race_id", "constructor_id"]).select(F.col("driver_id").alias("a"), "b")
    alone = cars.select(F.col("driver_id").alias("a"), F.col("driver_id").alias("b"))
    labels = connected_components(edges.unionByName(alone))
    sizes = labels.groupBy("root").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "root").select(F.col("node").alias("driver_id"), F.col("root").alias("component"), "component_size")


# ------------------------------------------------------------------ PageRank


def _finishes(results: DataFrame) -> DataFrame:
    """Distinct result rows as (race, driver, classification order)."""
    return distinct_rows(results).select("race_id", "driver_id", "position_order")


def driver_pagerank(results: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = SAFETY_ROUNDS) -> DataFrame:
    """PageRank where every finisher links to each other driver ahead of it in a race.

    Weights are one per pair of rows of different drivers, so a driver's
    out-weight is the number of rows of other drivers ahead of each of its
    rows.  The score flowing into a row is a suffix sum over the rows behind
    it in the race, less those of its own driver, computed with windows over
    the race's classification order.
    """
    spark = results.sparkSession
    shared_dir(spark)
    po = F.col("position_order")
    race = Window.partitionBy("race_id")
    car = Window.partitionBy("race_id", "driver_id")
    rows = (
        _finishes(results)
        .withColumn("ahead", F.count(F.lit(1)).over(race.orderBy(po).rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("ahead_own", F.count(F.lit(1)).over(car.orderBy(po).rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("out_row", F.col("ahead") - F.col("ahead_own"))
    )
    out = rows.groupBy("driver_id").agg(F.sum("out_row").alias("out"))
    rows = rows.select("race_id", "driver_id", "position_order").repartition("race_id").checkpoint()
    nodes = out.checkpoint()
    n = nodes.count()
    scores = nodes.select("driver_id", "out", F.lit(1.0 / n).alias("s")).checkpoint()
    behind = race.orderBy(po).rangeBetween(1, Window.unboundedFollowing)
    behind_own = car.orderBy(po).rangeBetween(1, Window.unboundedFollowing)
    dangling = scores.filter(F.col("out") == 0).agg(F.coalesce(F.sum("s"), F.lit(0.0))).first()[0]
    for _ in rounds(max_rounds, "the driver ranking"):
        share = scores.select("driver_id", F.when(F.col("out") > 0, F.col("s") / F.col("out")).otherwise(0.0).alias("x"))
        flows = (
            rows.join(share, "driver_id")
            .withColumn("inflow", F.coalesce(F.sum("x").over(behind), F.lit(0.0))
                        - F.coalesce(F.sum("x").over(behind_own), F.lit(0.0)))
            .groupBy("driver_id").agg(F.sum("inflow").alias("inflow"))
        )
        # The round's change and the next dangling mass are observed while
        # the new scores are checkpointed, so a round is a single job.
        watch = Observation()
        new = (
            scores.join(flows, "driver_id", "left")
            .select("driver_id", "out", "s",
                    (F.lit((1 - damping) / n) + damping * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n)))
                    .alias("s_new"))
            .observe(watch,
                     F.sum(F.abs(F.col("s_new") - F.col("s"))).alias("delta"),
                     F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("s_new"))), F.lit(0.0)).alias("dangling"))
            .checkpoint()
        )
        stats = watch.get
        dangling = stats["dangling"]
        scores = new.select("driver_id", "out", F.col("s_new").alias("s"))
        if stats["delta"] < tol:
            break
    return scores.select("driver_id", F.col("s").alias("score"))


# --------------------------------------------------------- strength model


def driver_strength(results: DataFrame, max_rounds: int = SAFETY_ROUNDS, tol: float = 1e-6) -> DataFrame:
    """Paired-comparison strengths fitted to every race's finishing order.

    This is the ranking form of the Bradley-Terry model (Plackett-Luce):
    a race's order is a sequence of choices, each the best of the drivers
    still unplaced, with probability proportional to strength.  Strengths
    are fitted with Hunter's MM updates; the sum over the choices a driver
    took part in is a prefix sum of 1 / (suffix sum of strengths) along the
    race order.  Each driver also gets one virtual win and one virtual loss
    against a reference of strength 1, so drivers who never beat anyone
    still have a finite, positive strength.  Rounds stop once no strength
    moves by more than ``tol`` (relative); strengths are then scaled to a
    geometric mean of 1.
    """
    spark = results.sparkSession
    shared_dir(spark)
    cars = (
        distinct_rows(results).filter(F.col("position").isNotNull())
        .groupBy("race_id", "driver_id").agg(F.min("position").alias("pos"))
    )
    order = Window.partitionBy("race_id").orderBy("pos", "driver_id")
    cars = cars.withColumn("place", F.row_number().over(order)).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("race_id")))
    cars = cars.filter(F.col("n") >= 2).repartition("race_id").checkpoint()
    wins = cars.groupBy("driver_id").agg(
        F.sum(F.when(F.col("place") < F.col("n"), 1).otherwise(0)).alias("w"),
        F.count(F.lit(1)).alias("races"))
    gamma = wins.select("driver_id", "w", "races", F.lit(1.0).alias("g")).checkpoint()
    # One ascending order per race serves every window below, so a round
    # sorts each race once: the strength still unplaced at a place is the
    # race total less the strength placed before it.
    ordered = Window.partitionBy("race_id").orderBy("place")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    for _ in rounds(max_rounds, "the strength model"):
        g = gamma.select("driver_id", "g")
        stage = cars.join(g, "driver_id").withColumn(
            "remaining", F.sum("g").over(whole) - F.coalesce(F.sum("g").over(before), F.lit(0.0)))
        stage = stage.withColumn("inv", F.when(F.col("place") < F.col("n"), 1.0 / F.col("remaining")).otherwise(0.0))
        denom = stage.withColumn("d", F.sum("inv").over(upto)).groupBy("driver_id").agg(F.sum("d").alias("d"))
        watch = Observation()
        updated = (
            gamma.join(denom, "driver_id", "left")
            .select("driver_id", "w", "races", F.col("g").alias("g_old"),
                    ((F.col("w") + 1) / (F.coalesce("d", F.lit(0.0)) + 2.0 / (F.col("g") + 1.0))).alias("g"))
            .observe(watch, F.max(F.abs(F.col("g") / F.col("g_old") - 1.0)).alias("change"))
            .checkpoint()
        )
        gamma = updated.drop("g_old")
        change = watch.get["change"]
        if change is None or change < tol:
            break
    mean_log = gamma.agg(F.avg(F.log("g"))).first()[0] or 0.0
    gamma = gamma.select("driver_id", "w", "races", (F.col("g") / F.exp(F.lit(mean_log))).alias("g"))
    return gamma.select("driver_id", F.col("g").alias("strength"), F.log("g").alias("log_strength"),
                        F.col("races").cast("long"), F.col("w").cast("long").alias("drivers_beaten_stages"))


# ---------------------------------------------------------------- jobs


def teammate_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return teammate_components(Tables(spark, folder).results)


def driver_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    return driver_pagerank(Tables(spark, folder).results)


def bradley_terry_strength_job(spark: SparkSession, folder: str) -> DataFrame:
    return driver_strength(Tables(spark, folder).results)
