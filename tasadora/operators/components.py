"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node each linked node can reach: one row per node, ``node`` and ``component``.

    Every round hangs the larger neighbors of a node on its smallest one, then
    does the same among the smaller neighbors, so a chain shortens by a factor
    each round and a handful of rounds settles even long chains.  The loop ends
    when a round changes nothing; there is no limit on rounds.  Minimums are
    combined before the shuffle, each round's links are checkpointed to the
    shared folder, and only a count and a checksum reach the driver.

    Links with a NULL end and links from a node to itself are ignored, so a
    node without any other link is not in the result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .distinct().checkpoint())
    before = None
    while True:
        state = pairs.agg(F.count(F.lit(1)),
                          F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        pairs = _small_star(_large_star(pairs)).distinct().checkpoint()
    return (pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(pairs.select("lo", "lo").distinct()))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every node's larger neighbors to the smallest node next to it, or to itself."""
    both = pairs.union(pairs.select("lo", "hi")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where(F.col("other") > F.col("node")).join(least, "node")
            .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbors to the smallest of them."""
    least = pairs.groupBy("hi").agg(F.min("lo").alias("least"))
    return (pairs.join(least, "hi")
            .select(F.when(F.col("lo") == F.col("least"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
                    F.col("least").alias("lo")))
