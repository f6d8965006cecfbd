"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the component's smallest node.

    Alternates two star steps until the edges stop changing: every node links
    its larger neighbours, then its smaller ones, to its smallest neighbour.
    That needs a number of steps that grows with the logarithm of the longest
    path.  Minima are taken before the shuffle, so a node with very many
    neighbours is no burden, and no step makes more edges than it was given.
    Self-links keep their node; NULL ends are ignored.  No edges: no rows.
    """
    shared_dir(edges.sparkSession)
    now = (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct().checkpoint()
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        far = (
            now.select(F.col("b").alias("a"), F.col("a").alias("b")).join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        near = far.groupBy("a").agg(F.min("b").alias("low"))
        now = (
            far.join(near, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        )
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
