"""Connections between flights: which changes of plane the schedule offers, and which delays break.

Flights are first counted by schedule and delay, so a busy airport's day holds at most one row
per pair of minutes and neighbouring airport, however many years of flights fall on it.  The join
on a band of minutes then uses bins as wide as the band: an arrival meets only the two bins
that its connections can leave in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.rounding import round_ratio

PLACE = ["airport_code", "month", "day_of_month"]


def minutes_of_day(hhmm: str) -> Column:
    return F.floor(F.col(hhmm) / 100) * 60 + F.pmod(F.col(hhmm), F.lit(100))


def missed_connections(fact: DataFrame, min_minutes: int = 45, max_minutes: int = 180) -> DataFrame:
    """Per airport the same-day connections between flown flights, and how many the delays broke.

    The second flight leaves ``min_minutes`` to ``max_minutes`` after the first is due, and not back to where it
    came from.  It is missed if the first arrives after it has left.
    """
    flown = fact.where((F.col("cancelled") == 0) & F.col("day_of_month").isNotNull())
    width = max_minutes - min_minutes + 1
    due, leaves = minutes_of_day("crs_arr_time"), minutes_of_day("crs_dep_time")
    arrivals = (flown.where("crs_arr_time > crs_dep_time and arr_delay_minutes is not null")
                .groupBy(F.col("dest_code").alias("airport_code"), "month", "day_of_month", F.col("origin_code").alias("from_code"),
                         due.alias("due"), (due + F.col("arr_delay_minutes")).alias("arrived"))
                .agg(F.count(F.lit(1)).alias("arrivals"))
                .withColumn("bin", F.explode(F.sequence(F.floor((F.col("due") + min_minutes) / width),
                                                        F.floor((F.col("due") + max_minutes) / width)))))
    departures = (flown.where("crs_dep_time is not null and dep_delay_minutes is not null")
                  .groupBy(F.col("origin_code").alias("airport_code"), "month", "day_of_month", F.col("dest_code").alias("to_code"),
                           leaves.alias("leaves"), (leaves + F.col("dep_delay_minutes")).alias("left"))
                  .agg(F.count(F.lit(1)).alias("departures"))
                  .withColumn("bin", F.floor(F.col("leaves") / width)))
    pairs = F.col("arrivals") * F.col("departures")
    return (arrivals.join(departures, [*PLACE, "bin"])
            .where((F.col("leaves") - F.col("due")).between(min_minutes, max_minutes) & (F.col("from_code") != F.col("to_code")))
            .groupBy("airport_code")
            .agg(F.sum(pairs).alias("connections"), F.sum(F.when(F.col("arrived") > F.col("left"), pairs).otherwise(0)).alias("missed"))
            .withColumn("missed_pct", round_ratio(F.col("missed") * 100, "connections")))
