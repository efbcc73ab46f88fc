"""Route network: fewest-flight reachability from a hub.

Breadth-first search as iterated joins: each round joins the current
frontier with the edge list and keeps airports not reached before.  Every
round is checkpointed, so the lineage stays one round deep; the number of
rounds is the graph's eccentricity from the hub, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import shared_root


def route_counts(fact: DataFrame) -> DataFrame:
    """Scheduled and flown flights from ``src`` to ``dst``."""
    return (fact.groupBy(F.col("origin_code").alias("src"), F.col("dest_code").alias("dst"))
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("cancelled") == 0).alias("flown")))


def busiest_origin(routes: DataFrame) -> str | None:
    row = (routes.groupBy("src").agg(F.sum("flights").alias("n"))
           .orderBy(F.col("n").desc(), F.col("src").asc_nulls_last()).first())
    return row.src if row else None


def airport_reachability(fact: DataFrame, source: str | None = None) -> DataFrame:
    spark = fact.sparkSession
    shared_root(spark)
    routes = route_counts(fact).checkpoint(eager=True)
    src = source if source is not None else busiest_origin(routes)
    edges = routes.where("flown > 0").select("src", "dst")
    reached = spark.createDataFrame([(src, 0)], "airport_code string, hops int")
    if src is None:
        return reached.limit(0)
    frontier = reached
    hops = 0
    while True:
        hops += 1
        step = (frontier.join(edges, frontier.airport_code == edges.src)
                .select(F.col("dst").alias("airport_code")).distinct()
                .join(reached, "airport_code", "left_anti")
                .withColumn("hops", F.lit(hops)))
        step = step.checkpoint(eager=True)
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint(eager=True)
        frontier = step
    return reached
