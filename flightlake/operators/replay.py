"""Replay audits over typed deliveries: repeats, corrections and lateness.

These read the typed, accepted deliveries (the input of the Silver merge) so
they explain what deduplication did.  Version comparisons group by the full
typed content first, which both spreads a hot key over its distinct versions
and bounds what any later step holds per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.contract import Contract, DEFAULT_CONTRACT
from flightlake.functions.calendar import calendar_date
from flightlake.functions.rounding import round_ratio
from flightlake.operators.silver import VERSION_ORDER, required_typed

_HOUR_US = 3_600_000_000


def day_of_month_check(silver: DataFrame, year: int = 2024) -> DataFrame:
    """Silver rows whose day of month is missing or impossible for the month."""
    d = calendar_date(F.lit(year), F.col("month"), F.col("day_of_month"))
    problem = F.when(F.col("day_of_month").isNull(), "null_day").when(d.isNull(), "out_of_range")
    return (silver.select("month", "day_of_month", "carrier_code", "flight_num", "origin_code",
                          "dest_code", "crs_dep_time", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def replay_audit(accepted: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Per key delivered at least twice: deliveries, distinct versions and enqueue span."""
    keys = contract.key_columns
    content = contract.flight_columns
    per_version = (accepted.groupBy(*content)
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.min("eh_enqueued_time").alias("t0"), F.max("eh_enqueued_time").alias("t1")))
    return (per_version.groupBy(*keys)
            .agg(F.sum("n").cast("long").alias("deliveries"), F.count(F.lit(1)).alias("versions"),
                 F.min("t0").alias("first_enqueued"), F.max("t1").alias("last_enqueued"))
            .where(F.col("deliveries") >= 2))


def correction_history(accepted: DataFrame, prior_silver: DataFrame,
                       contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Keys whose winning version differs from their earliest one, and how.

    Versions are distinct typed contents with their first and last enqueue
    time; a key whose earliest or latest time is shared by two contents is
    ambiguous and left out.
    """
    keys = contract.key_columns
    content = contract.flight_columns
    versions = (accepted.select(*content, "eh_enqueued_time")
                .unionByName(prior_silver.select(*content, "eh_enqueued_time"))
                .groupBy(*content)
                .agg(F.min("eh_enqueued_time").alias("t0"), F.max("eh_enqueued_time").alias("t1")))
    w = Window.partitionBy(*keys)
    marked = (versions.withColumn("_min", F.min("t0").over(w)).withColumn("_max", F.max("t1").over(w)))
    row = F.struct(*content)
    per_key = (marked.groupBy(*keys)
               .agg(F.count_if(F.col("t0") == F.col("_min")).alias("_n_first"),
                    F.count_if(F.col("t1") == F.col("_max")).alias("_n_last"),
                    F.max_by(row, F.when(F.col("t0") == F.col("_min"), F.lit(1))).alias("first"),
                    F.max_by(row, F.when(F.col("t1") == F.col("_max"), F.lit(1))).alias("final"))
               .where((F.col("_n_first") == 1) & (F.col("_n_last") == 1)))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"final.{c}")), F.lit(c)) for c in content]))
    return (per_key.select(*keys, changed.alias("changed_columns"),
                           F.col("first.dep_delay_minutes").alias("first_dep_delay_minutes"),
                           F.col("final.dep_delay_minutes").alias("final_dep_delay_minutes"),
                           F.col("first.cancelled").alias("first_cancelled"),
                           F.col("final.cancelled").alias("final_cancelled"))
            .where(F.size("changed_columns") > 0))


def scheduled_departure(year: int = 2024) -> Column:
    """UTC timestamp of the scheduled departure, NULL if the date or hhmm time does not exist."""
    t = F.col("crs_dep_time")
    hh, mm = F.floor(t / 100).cast("int"), F.pmod(t, F.lit(100))
    d = calendar_date(F.lit(year), F.col("month"), F.col("day_of_month"))
    ok = t.isNotNull() & (t >= 0) & (hh <= 23) & (mm <= 59) & d.isNotNull()
    micros = F.unix_micros(d.cast("timestamp")) + (hh * 60 + mm).cast("long") * 60_000_000
    return F.when(ok, F.timestamp_micros(micros))


def late_delivery_profile(accepted: DataFrame, year: int = 2024) -> DataFrame:
    """Deliveries per flight month and lag bucket (enqueue time minus scheduled departure)."""
    sched = scheduled_departure(year)
    lag = F.unix_micros(F.col("eh_enqueued_time")) - F.unix_micros(sched)
    bucket = (F.when(sched.isNull(), "unknown")
              .when(lag < 6 * _HOUR_US, "under_6h")
              .when(lag < 24 * _HOUR_US, "6h_to_24h")
              .when(lag < 7 * 24 * _HOUR_US, "1d_to_7d")
              .otherwise("over_7d"))
    g = (accepted.groupBy("month", bucket.alias("lag_bucket"))
         .agg(F.count(F.lit(1)).alias("deliveries")))
    w = Window.partitionBy("month")
    return g.select("month", "lag_bucket", "deliveries",
                    round_ratio(F.col("deliveries") * 100, F.sum("deliveries").over(w)).alias("share_pct"))


def merge_batch_metrics(accepted: DataFrame, prior_silver: DataFrame,
                        contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """What daily merges (oldest UTC enqueue date first) do to Silver.

    Instead of replaying day by day, each key's daily offer (its latest
    enqueue time that day) is compared with the best version stored before
    that day: the prior Silver row or any earlier offer.  One window per key
    over its few daily offers decides insert / update / ignore; a window over
    one row per day accumulates the Silver size.
    """
    keys = contract.key_columns
    offers = (accepted.groupBy(*keys, F.to_date("eh_enqueued_time").alias("day"))
              .agg(F.max("eh_enqueued_time").alias("t"), F.count(F.lit(1)).alias("n")))
    prior = prior_silver.select(*keys, F.lit(None).cast("date").alias("day"), F.col("eh_enqueued_time").alias("t"),
                                F.lit(0).cast("long").alias("n"))
    earlier = (Window.partitionBy(*keys).orderBy(F.col("day").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    judged = (offers.unionByName(prior)
              .withColumn("_seen", F.count(F.lit(1)).over(earlier))
              .withColumn("_best", F.max("t").over(earlier))
              .where(F.col("day").isNotNull()))
    action = (F.when(F.col("_seen") == 0, "inserted")
              .when(F.col("t") > F.col("_best"), "updated").otherwise("ignored"))
    per_day = (judged.groupBy("day")
               .agg(F.sum("n").alias("deliveries"), F.count_if(action == "inserted").alias("inserted"),
                    F.count_if(action == "updated").alias("updated"),
                    F.count_if(action == "ignored").alias("ignored")))
    base = prior_silver.agg(F.count(F.lit(1))).scalar()
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", "deliveries", "inserted", "updated", "ignored",
                          (base + F.sum("inserted").over(running)).cast("long").alias("silver_rows"))


def flight_version_history(accepted: DataFrame, prior_silver: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Every version of each flight with the span of enqueue times in which it held.

    Of versions enqueued at one time the last in log order counts.  One that repeats the values before it is no
    new version; a return to older values is.  All steps share one sort by flight and version.
    """
    content = contract.flight_columns
    columns = [*content, *VERSION_ORDER]
    flight = Window.partitionBy(*contract.key_columns).orderBy(*VERSION_ORDER)
    values = F.struct(*content)
    following = F.lead("eh_enqueued_time").over(flight)
    return (accepted.select(*columns).unionByName(prior_silver.select(*columns))
            .withColumn("next_time", following).where("next_time is null or next_time <> eh_enqueued_time")
            .withColumn("before", F.lag(values).over(flight)).where(F.col("before").isNull() | (F.col("before") != values))
            .select(*content, F.row_number().over(flight).alias("version_no"), F.col("eh_enqueued_time").alias("valid_from"),
                    following.alias("valid_to"), following.isNull().alias("is_current")))


def trace_deliveries(judged: DataFrame, prior_silver: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """What became of every delivery, and the Silver row of its flight.

    ``judged`` has all deliveries typed, with ``is_valid`` from the Bronze expectations.  A delivery is
    ``quarantined``, ``rejected`` by typing, the ``current`` version of its flight, ``repeated`` if it has the same
    values as that, or ``superseded``.  Deliveries that never reach Silver have no flight to be compared in.
    """
    content = contract.flight_columns
    merged = F.col("is_valid") & required_typed(contract)
    flight = Window.partitionBy(*contract.key_columns).orderBy(*[F.desc(c) for c in VERSION_ORDER])
    columns = [*content, *VERSION_ORDER]
    versions = (judged.where(merged).select(*columns, F.lit(True).alias("delivered"))
                .unionByName(prior_silver.select(*columns, F.lit(False).alias("delivered"))))
    winner = F.first(F.struct("delivered", "eh_partition_id", "eh_offset", F.struct(*content).alias("values"))).over(flight)
    current = F.col("winner.delivered") & (F.struct("winner.eh_partition_id", "winner.eh_offset") == F.struct("eh_partition_id", "eh_offset"))
    placed = (versions.withColumn("winner", winner).where("delivered")
              .select("eh_partition_id", "eh_offset",
                      F.when(current, "current").when(F.col("winner.values") == F.struct(*content), "repeated").otherwise("superseded").alias("fate"),
                      F.col("winner.eh_partition_id").alias("silver_partition_id"), F.col("winner.eh_offset").alias("silver_offset")))
    left_out = (judged.where(~merged)
                .select("eh_partition_id", "eh_offset", F.when(F.col("is_valid"), "rejected").otherwise("quarantined").alias("fate"),
                        F.lit(None).cast("int").alias("silver_partition_id"), F.lit(None).cast("long").alias("silver_offset")))
    return placed.unionByName(left_out)
