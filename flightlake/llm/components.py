"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    ``links`` has two columns of one type; direction, repeats and order don't matter.  Each
    round hangs every node's larger neighbours, then its smaller ones, under the smallest
    neighbour, so that chains shorten by half.  It ends when a round changes nothing.  Every
    round's links are checkpointed, and minima are aggregated before the shuffle.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    up = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("under"))
          .where("node <> under").distinct().checkpoint())
    state = None
    while (now := _digest(up)) != state:
        state = now
        both = up.unionByName(up.select(F.col("under").alias("node"), F.col("node").alias("under")))
        lowest = both.groupBy("node").agg(F.min("under").alias("low"))
        larger = (both.join(lowest, "node").where("under > node")
                  .select(F.col("under").alias("node"), F.least("node", "low").alias("under")).distinct())
        lowest = larger.groupBy("node").agg(F.min("under").alias("low"))
        up = (larger.join(lowest, "node")
              .select(F.explode(F.array(F.struct("node", F.col("low").alias("under")),
                                        F.struct(F.col("under").alias("node"), F.col("low").alias("under")))).alias("l"))
              .select("l.*").where("node <> under").distinct().checkpoint())
    roots = up.select(F.col("under").alias("node")).distinct()
    return (up.select("node", F.col("under").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "under"))).first())
