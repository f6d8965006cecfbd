"""Season ratings of teams by whom they beat, beside their championship points."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.rows import distinct_rows
from paddock.sources.tables import Tables


def _season_scores(rows: pd.DataFrame, damping: float) -> pd.DataFrame:
    """Scores of one season's teams, solved exactly from the matrix of who finished behind whom."""
    teams, team = np.unique(rows["constructor_id"], return_inverse=True)
    n = len(teams)
    links = np.zeros((n, n))
    order = rows["position_order"].to_numpy()
    for at in rows.groupby("race_id").indices.values():
        behind = order[at][:, None] > order[at][None, :]
        np.add.at(links, (team[at][:, None], team[at][None, :]), behind)
    np.fill_diagonal(links, 0)
    out = links.sum(axis=1, keepdims=True)
    # a team that never finished behind another spreads its score over all
    share = np.divide(links, out, out=np.full((n, n), 1 / n), where=out > 0)
    score = np.linalg.solve(np.eye(n) - damping * share.T, np.full(n, (1 - damping) / n))
    return pd.DataFrame({"year": rows["year"].iloc[0], "constructor_id": teams, "score": score})


def constructor_pagerank(results: DataFrame, races: DataFrame, constructor_results: DataFrame, damping: float = 0.85) -> DataFrame:
    """Link-analysis score of every team and season, with the season's points and place.

    In each race a team's car links to every car of another team that
    finished ahead of it.  Seasons stand alone and hold a bounded number of
    finishes, so each is solved as one small linear system.
    """
    years = races.select(F.col("id").alias("race_id"), "year")
    finishes = distinct_rows(results).select("race_id", "constructor_id", "position_order").join(years, "race_id")
    scores = finishes.groupBy("year").applyInPandas(
        lambda rows: _season_scores(rows, damping), "year int, constructor_id long, score double")
    points = distinct_rows(constructor_results).join(years, "race_id").groupBy("year", "constructor_id").agg(F.sum("points").alias("points"))
    # teams without points rank last, so they don't move the others' places
    place = F.rank().over(Window.partitionBy("year").orderBy(F.desc_nulls_last("points")))
    return scores.join(points, ["year", "constructor_id"], "left").select(
        "year", "constructor_id", "score", "points", F.when(F.col("points").isNotNull(), place).alias("place"))


def constructor_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return constructor_pagerank(t.results, t.races, t.constructor_results)
