"""Aircraft rotations: what one tail number does over a day.

A rotation is the flown flights of one tail, month and day, ordered by
scheduled departure (then flight number, origin, destination).  A tail number
that stands for many aircraft, such as a placeholder, can have very many flights
a day.  So each hour of a rotation is ordered on its own, and only what lies at the
edges of the hours is then joined up over the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROTATION_KEYS = ["tail_num", "month", "day_of_month"]
ROTATION_ORDER = ["crs_dep_time", "flight_num", "origin_code", "dest_code"]


HOUR = [*ROTATION_KEYS, "hour"]


def _rotation_flights(fact: DataFrame) -> DataFrame:
    """Flown flights with their hour and ``at``, their place in the rotation's order."""
    return (fact.where((F.col("cancelled") == 0) & F.col("tail_num").isNotNull()
                       & F.col("day_of_month").isNotNull() & F.col("crs_dep_time").isNotNull())
            .withColumn("hour", F.floor(F.col("crs_dep_time") / 100)).withColumn("at", F.struct(*ROTATION_ORDER)))


def tail_daily_utilization(fact: DataFrame) -> DataFrame:
    """Flights scheduled, flights flown and airborne minutes per tail and day."""
    flown = F.col("cancelled") == 0
    return (fact.where(F.col("tail_num").isNotNull() & F.col("day_of_month").isNotNull())
            .groupBy(*ROTATION_KEYS)
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(flown).alias("flown"),
                 F.sum(F.when(flown, F.col("actual_elapsed_minutes"))).cast("long").alias("elapsed_minutes")))


def _joined_runs(runs: DataFrame, group: list[str], parted: bool = False) -> DataFrame:
    """Runs that follow each other within ``group`` and are alike in ``late``, as one; if ``parted``, only over a change of hour."""
    in_order = Window.partitionBy(*group).orderBy("first")
    turn = F.col("late") != F.lag("late").over(in_order)
    if parted:
        turn = turn | (F.col("hour") == F.lag("hour").over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (runs.withColumn("turn", turn).withColumn("run", F.count_if("turn").over(so_far))
            .groupBy(*group, "late", "run")
            .agg(F.min("first").alias("first"), F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes")))


def late_aircraft_chains(fact: DataFrame) -> DataFrame:
    """Maximal runs (length >= 2) of consecutive flights carrying late-aircraft delay.

    Each hour is cut into runs of late and other flights.  An hour's first and last run may go on in
    the hours around it, so these are joined over the day; the others are complete.
    """
    late = F.coalesce(F.col("late_aircraft_delay_minutes") > 0, F.lit(False))
    flights = _rotation_flights(fact).select(*HOUR, F.col("at").alias("first"), late.alias("late"), F.lit(1).alias("flights"),
                                             F.col("late_aircraft_delay_minutes").cast("long").alias("minutes"))
    hour = Window.partitionBy(*HOUR)
    complete = (F.col("run") > 0) & (F.col("run") < F.max("run").over(hour))
    runs = _joined_runs(flights, HOUR).withColumn("complete", complete)
    edges = _joined_runs(runs.where("not complete"), ROTATION_KEYS, parted=True)
    columns = [*ROTATION_KEYS, "late", "first", "flights", "minutes"]
    return (runs.where("complete").select(*columns).unionByName(edges.select(*columns)).where("late and flights >= 2")
            .select(*ROTATION_KEYS, F.col("first.flight_num").alias("first_flight_num"), F.col("first.crs_dep_time").alias("first_dep_time"),
                    F.col("flights").alias("chain_length"), F.col("minutes").alias("total_late_aircraft_minutes")))


def rotation_breaks(fact: DataFrame) -> DataFrame:
    """Consecutive flights where the next departs from elsewhere than the last arrived.

    The last flight of an hour is followed by the first one of the next hour that has any.
    """
    hour = Window.partitionBy(*HOUR).orderBy("at")
    edge = F.col("next").isNull() | F.col("opens")
    day = Window.partitionBy(*ROTATION_KEYS, F.when(~edge, F.col("hour"))).orderBy("at")
    return (_rotation_flights(fact).select(*HOUR, "at")
            .withColumn("next", F.lead("at").over(hour)).withColumn("opens", F.row_number().over(hour) == 1)
            .withColumn("next", F.coalesce("next", F.lead("at").over(day)))
            .where(F.col("next.origin_code").isNotNull() & ~F.col("next.origin_code").eqNullSafe(F.col("at.dest_code")))
            .select(*ROTATION_KEYS, F.col("at.flight_num").alias("prev_flight_num"), F.col("at.dest_code").alias("prev_dest_code"),
                    F.col("next.flight_num").alias("next_flight_num"), F.col("next.origin_code").alias("next_origin_code")))
