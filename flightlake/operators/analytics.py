"""Analytical queries over the Gold flight fact.

Every function takes the fact DataFrame and returns a DataFrame.  "Flown"
means ``cancelled = 0`` (NULL is neither flown nor cancelled); a route is
``origin_code-dest_code`` and is directional.  Means and percentages are
exact ratios of integer aggregates rounded half away from zero to two
places; orderings use the same integer hundredths, so ties are real ties.

All aggregation happens before any window, so windows only ever see one row
per group (route, day, carrier, ...), never raw flights; global shares use a
scalar subquery instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.calendar import calendar_date, day_name
from flightlake.functions.rounding import hundredths_to_double, round_hundredths, round_ratio

# Delay causes: output label and fact column, in reporting order.
DELAY_CAUSES = [
    ("carrier", "carrier_delay_minutes"),
    ("weather", "weather_delay_minutes"),
    ("nas", "nas_delay_minutes"),
    ("security", "security_delay_minutes"),
    ("late_aircraft", "late_aircraft_delay_minutes"),
]

# Haul buckets: upper edge (exclusive) and label; an edge value goes to the longer bucket.
DISTANCE_BUCKETS = [
    (500, "Short-haul (<500 mi)"),
    (1500, "Medium-haul (500-1500 mi)"),
    (3000, "Long-haul (1500-3000 mi)"),
    (None, "Ultra-long-haul (3000+ mi)"),
]


def flown() -> Column:
    return F.col("cancelled") == 0


def route() -> Column:
    return F.concat(F.col("origin_code"), F.lit("-"), F.col("dest_code"))


def _delay() -> Column:
    return F.col("dep_delay_minutes")


def _mean_parts(x: Column, cond: Column | None = None, name: str = "d"):
    v = x if cond is None else F.when(cond, x)
    return [F.sum(v).cast("long").alias(f"{name}_sum"), F.count(v).alias(f"{name}_n")]


def _on_time(cond: Column | None = None) -> Column:
    base = F.coalesce(_delay() < 15, F.lit(False))
    return F.count_if(base if cond is None else (cond & base))


def top_carriers_by_delay(fact: DataFrame, n: int = 5) -> DataFrame:
    """Carriers with the worst mean departure delay over flown flights."""
    g = (fact.where(flown()).groupBy("carrier_code")
         .agg(*_mean_parts(_delay()), F.count(F.lit(1)).alias("total_flights"))
         .withColumn("_h", round_hundredths("d_sum", "d_n")))
    return (g.orderBy(F.col("_h").desc_nulls_last(), F.col("carrier_code").asc_nulls_first())
            .limit(n)
            .select("carrier_code", hundredths_to_double("_h").alias("avg_delay_minutes"),
                    "total_flights"))


def busiest_routes(fact: DataFrame, n: int = 10) -> DataFrame:
    """Routes with the most flights, cancelled ones included."""
    return (fact.groupBy(route().alias("route")).agg(F.count(F.lit(1)).alias("flight_count"))
            .orderBy(F.col("flight_count").desc(), F.col("route").asc_nulls_first()).limit(n))


def weekday_delays(fact: DataFrame) -> DataFrame:
    """Mean departure delay of flown flights per weekday, worst first."""
    g = (fact.where(flown()).groupBy("day_of_week")
         .agg(*_mean_parts(_delay()), F.count(F.lit(1)).alias("flight_count"))
         .withColumn("_h", round_hundredths("d_sum", "d_n")))
    return (g.orderBy(F.col("_h").desc_nulls_last(), F.col("day_of_week").asc_nulls_first())
            .select("day_of_week", day_name("day_of_week").alias("day_name"),
                    hundredths_to_double("_h").alias("avg_dep_delay_minutes"), "flight_count"))


def route_cancellation_rates(fact: DataFrame, min_flights: int = 20, n: int = 10) -> DataFrame:
    """Highest cancellation rates among routes with at least ``min_flights``."""
    g = (fact.groupBy(route().alias("route"))
         .agg(F.count(F.lit(1)).alias("total_flights"),
              F.count_if(F.col("cancelled") == 1).alias("cancelled_flights"))
         .where(F.col("total_flights") >= min_flights)
         .withColumn("_h", round_hundredths(F.col("cancelled_flights") * 100, "total_flights")))
    return (g.orderBy(F.col("_h").desc(), F.col("route").asc_nulls_first()).limit(n)
            .select("route", "total_flights", "cancelled_flights",
                    hundredths_to_double("_h").alias("cancellation_rate_pct")))


def cumulative_cancellations(fact: DataFrame, routes: list[str] | None = None, n: int = 3) -> DataFrame:
    """Daily flights and cancellations with running totals per chosen route.

    Without ``routes`` the ``n`` busiest ones are used.  Given routes are filtered on their
    codes so the scan can skip data.  Flights are summed by route and day once; a route's
    days, 32 at most, then travel together while the busiest are picked.
    """
    if routes:
        cond = F.lit(False)
        for o, d in (r.split("-", 1) for r in routes):
            cond = cond | ((F.col("origin_code") == o) & (F.col("dest_code") == d))
        fact = fact.where(cond)
    daily = (fact.groupBy(route().alias("route"), "day_of_month")
             .agg(F.count(F.lit(1)).alias("daily_flights"),
                  F.count_if(F.col("cancelled") == 1).alias("daily_cancelled")))
    if not routes:
        daily = (daily.where("route is not null").groupBy("route")
                 .agg(F.sum("daily_flights").alias("_all"),
                      F.collect_list(F.struct("day_of_month", "daily_flights", "daily_cancelled")).alias("days"))
                 .orderBy(F.col("_all").desc(), "route").limit(n).select("route", F.inline("days")))
    w = (Window.partitionBy("route").orderBy(F.col("day_of_month").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (daily.withColumn("cumulative_flights", F.sum("daily_flights").over(w))
           .withColumn("cumulative_cancelled", F.sum("daily_cancelled").over(w)))
    return (out.select("route", "day_of_month", "daily_flights", "daily_cancelled",
                       "cumulative_flights", "cumulative_cancelled",
                       round_ratio(F.col("cumulative_cancelled") * 100, "cumulative_flights")
                       .alias("rolling_cancellation_rate_pct"))
            .orderBy("route", F.col("day_of_month").asc_nulls_first()))


def _cause_sums(fact: DataFrame, min_delay: int, keys: list[str]) -> DataFrame:
    """Per group, the sum of counted (non-NULL, > 0) minutes for each cause."""
    aggs = [F.sum(F.when(F.col(c) > 0, F.col(c))).cast("long").alias(label)
            for label, c in DELAY_CAUSES]
    base = fact.where(_delay() >= min_delay)
    return base.groupBy(*keys).agg(*aggs) if keys else base.agg(*aggs)


def _long_causes(sums: DataFrame, keys: list[str]) -> DataFrame:
    labels = [label for label, _ in DELAY_CAUSES]
    total = sum((F.coalesce(F.col(l), F.lit(0)) for l in labels[1:]),
                F.coalesce(F.col(labels[0]), F.lit(0)))
    return (sums.withColumn("_all", total.cast("long"))
            .unpivot([*keys, "_all"], labels, "delay_type", "total_delay_minutes")
            .where(F.col("total_delay_minutes").isNotNull()))


def delay_attribution(fact: DataFrame, min_delay: int = 15) -> DataFrame:
    """Delay minutes by cause for flights delayed at least ``min_delay``, with shares.

    One global aggregation pass produces all five sums; only five rows are
    ever reshaped.
    """
    long = _long_causes(_cause_sums(fact, min_delay, []), [])
    return (long.select("delay_type", "total_delay_minutes",
                        round_ratio(F.col("total_delay_minutes") * 100, "_all").alias("pct_of_total_delay"))
            .orderBy(F.col("total_delay_minutes").desc(), "delay_type"))


def delay_cause_by_carrier(fact: DataFrame, min_delay: int = 15) -> DataFrame:
    """Per carrier, each cause's delay minutes and share of that carrier's total."""
    long = _long_causes(_cause_sums(fact, min_delay, ["carrier_code"]), ["carrier_code"])
    return long.select("carrier_code", "delay_type", "total_delay_minutes",
                       round_ratio(F.col("total_delay_minutes") * 100, "_all")
                       .alias("pct_of_carrier_delay"))


def worst_flights_per_route(fact: DataFrame, n: int = 3) -> DataFrame:
    """Every flown flight whose delay is among its route's top ``n`` distinct delays.

    A ``dense_rank <= n`` filter becomes a partial per-route limit before the
    shuffle, so only candidate rows cross the network.
    """
    w = Window.partitionBy("route").orderBy(_delay().desc())
    ranked = (fact.where(flown() & _delay().isNotNull())
              .select(route().alias("route"), "day_of_month", "flight_num", "dep_delay_minutes")
              .withColumn("delay_rank", F.dense_rank().over(w)))
    return ranked.where(F.col("delay_rank") <= n).orderBy("route", "delay_rank")


def _route_day_means(fact: DataFrame, min_daily: int = 1) -> DataFrame:
    base = fact.where(flown() & _delay().isNotNull() & F.col("day_of_month").isNotNull())
    g = (base.groupBy(route().alias("route"), "day_of_month")
         .agg(*_mean_parts(_delay())))
    if min_daily > 1:
        g = g.where(F.col("d_n") >= min_daily)
    return g.withColumn("_h", round_hundredths("d_sum", "d_n"))


def _day_over_day(days: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("route").orderBy("day_of_month")
    out = (days.withColumn("_prev", F.lag("_h").over(w))
           .where(F.col("_prev").isNotNull())
           .withColumn("_chg", F.col("_h") - F.col("_prev")))
    return (out.orderBy(F.col("_chg").desc(), "route", "day_of_month").limit(n)
            .select("route", "day_of_month",
                    hundredths_to_double("_h").alias("avg_delay_today"),
                    hundredths_to_double("_prev").alias("avg_delay_yesterday"),
                    hundredths_to_double("_chg").alias("delay_change")))


def daily_delay_change(fact: DataFrame, n: int = 15) -> DataFrame:
    """Largest increases of a route's rounded daily mean delay over its previous flown day."""
    return _day_over_day(_route_day_means(fact), n)


def steady_route_delay_change(fact: DataFrame, min_daily_flights: int = 5, n: int = 15) -> DataFrame:
    """As :func:`daily_delay_change`, counting only days with enough flights."""
    return _day_over_day(_route_day_means(fact, min_daily_flights), n)


def calendar_delay_change(fact: DataFrame, year: int = 2024) -> DataFrame:
    """Day-over-day change against the true previous calendar date.

    A route's previous flown date counts only if it is the day before.
    """
    d = calendar_date(F.lit(year), F.col("month"), F.col("day_of_month"))
    days = (fact.where(flown() & _delay().isNotNull())
            .select(route().alias("route"), d.alias("flight_date"), "dep_delay_minutes")
            .where(F.col("flight_date").isNotNull())
            .groupBy("route", "flight_date").agg(*_mean_parts(_delay()))
            .withColumn("_h", round_hundredths("d_sum", "d_n")))
    w = Window.partitionBy("route").orderBy("flight_date")
    j = (days.withColumn("_prev", F.lag("_h").over(w)).withColumn("_date", F.lag("flight_date").over(w))
         .where(F.col("_date") == F.date_sub("flight_date", 1)))
    return j.select("route", "flight_date",
                    hundredths_to_double("_h").alias("avg_delay_today"),
                    hundredths_to_double("_prev").alias("avg_delay_yesterday"),
                    hundredths_to_double(F.col("_h") - F.col("_prev")).alias("delay_change"))


def _kept_routes(fact: DataFrame, min_flights: int) -> DataFrame:
    return (fact.where(flown() & _delay().isNotNull())
            .groupBy(route().alias("route"))
            .agg(*_mean_parts(_delay()), F.count(F.lit(1)).alias("total_flights"))
            .where(F.col("total_flights") >= min_flights)
            .withColumn("_h", round_hundredths("d_sum", "d_n")))


def routes_worse_than_network(fact: DataFrame, min_flights: int = 30) -> DataFrame:
    """Routes whose rounded mean delay beats the unweighted mean of route means.

    With route means in hundredths ``h`` over ``R`` routes summing to ``S``,
    the benchmark is ``S / (100 R)``; comparisons stay in integers.
    """
    kept = _kept_routes(fact, min_flights)
    stats = kept.agg(F.struct(F.sum("_h").cast("long").alias("S"),
                              F.count(F.lit(1)).alias("R"))).scalar()
    s_val, r_val = stats["S"], stats["R"]
    diff = F.col("_h") * r_val - s_val
    return (kept.where(diff > 0)
            .select("route", hundredths_to_double("_h").alias("route_avg_delay"),
                    round_ratio(s_val, r_val * 100).alias("network_avg_delay"),
                    round_ratio(diff, r_val * 100).alias("minutes_worse_than_network"),
                    "total_flights", diff.alias("_o"))
            .orderBy(F.col("_o").desc(), "route").drop("_o"))


def routes_worse_than_weighted_network(fact: DataFrame, min_flights: int = 30) -> DataFrame:
    """As :func:`routes_worse_than_network` with the flight-weighted benchmark."""
    kept = _kept_routes(fact, min_flights)
    stats = kept.agg(F.struct(F.sum("d_sum").cast("long").alias("T"),
                              F.sum("d_n").cast("long").alias("N"))).scalar()
    t_val, n_val = stats["T"], stats["N"]
    diff = F.col("_h") * n_val - t_val * 100
    return (kept.where(diff > 0)
            .select("route", hundredths_to_double("_h").alias("route_avg_delay"),
                    round_ratio(t_val, n_val).alias("network_avg_delay"),
                    round_ratio(diff, n_val * 100).alias("minutes_worse_than_network"),
                    "total_flights", diff.alias("_o"))
            .orderBy(F.col("_o").desc(), "route").drop("_o"))


def distance_bucket_number() -> Column:
    m = F.col("distance_miles")
    expr = None
    for i, (edge, _) in enumerate(DISTANCE_BUCKETS, start=1):
        if edge is None:
            expr = expr.otherwise(i)
        else:
            expr = F.when(m < edge, i) if expr is None else expr.when(m < edge, i)
    return expr


def distance_cohorts(fact: DataFrame) -> DataFrame:
    """Volume, delay, on-time and cancellation rates by haul-distance bucket."""
    labels = F.element_at(F.array(*[F.lit(lbl) for _, lbl in DISTANCE_BUCKETS]), F.col("_b"))
    g = (fact.where(F.col("distance_miles").isNotNull())
         .withColumn("_b", distance_bucket_number())
         .groupBy("_b")
         .agg(F.count(F.lit(1)).alias("total_flights"),
              *_mean_parts(_delay(), flown()),
              F.count_if(flown()).alias("_flown"),
              _on_time(flown()).alias("_ontime"),
              F.count_if(F.col("cancelled") == 1).alias("_canc")))
    return (g.orderBy("_b")
            .select(labels.alias("distance_bucket"), "total_flights",
                    round_ratio("d_sum", "d_n").alias("avg_delay_minutes"),
                    round_ratio(F.col("_ontime") * 100, "_flown").alias("on_time_rate_pct"),
                    round_ratio(F.col("_canc") * 100, "total_flights").alias("cancellation_rate_pct")))


def _performance_aggs():
    return [F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled"),
            *_mean_parts(_delay(), flown()),
            F.count_if(flown()).alias("_flown"),
            _on_time(flown()).alias("_ontime")]


def route_scorecard(fact: DataFrame) -> DataFrame:
    """One row per route: volume, cancellations, delays, on-time rate and distance."""
    g = (fact.groupBy(route().alias("route"))
         .agg(*_performance_aggs(),
              *_mean_parts(F.col("arr_delay_minutes"), flown(), "a"),
              F.max("distance_miles").alias("distance_miles")))
    return g.select("route", "flights", "cancelled",
                    round_ratio(F.col("cancelled") * 100, "flights").alias("cancellation_rate_pct"),
                    round_ratio("d_sum", "d_n").alias("avg_dep_delay"),
                    round_ratio("a_sum", "a_n").alias("avg_arr_delay"),
                    round_ratio(F.col("_ontime") * 100, "_flown").alias("on_time_rate_pct"),
                    "distance_miles")


def carrier_monthly_scorecard(fact: DataFrame) -> DataFrame:
    """Flights, cancellations, mean delay and on-time rate per carrier and month."""
    g = fact.groupBy("carrier_code", "month").agg(*_performance_aggs())
    return g.select("carrier_code", "month", "flights", "cancelled",
                    round_ratio(F.col("cancelled") * 100, "flights").alias("cancellation_rate_pct"),
                    round_ratio("d_sum", "d_n").alias("avg_dep_delay"),
                    round_ratio(F.col("_ontime") * 100, "_flown").alias("on_time_rate_pct"))


def airport_departure_performance(fact: DataFrame) -> DataFrame:
    """Departure performance per origin airport with its share of all departures.

    The total is summed over the airports' rows, so the flights are read once.
    """
    total = F.sum("flights").over(Window.partitionBy(F.lit(0)))
    g = fact.groupBy("origin_code").agg(*_performance_aggs())
    return g.select("origin_code", F.col("flights").alias("departures"),
                    round_ratio(F.col("flights") * 100, total).alias("share_pct"),
                    "cancelled",
                    round_ratio("d_sum", "d_n").alias("avg_dep_delay"),
                    round_ratio(F.col("_ontime") * 100, "_flown").alias("on_time_rate_pct"))


def cancellation_code_breakdown(fact: DataFrame) -> DataFrame:
    """Each carrier's cancelled flights by cancellation code, with shares."""
    g = (fact.where(F.col("cancelled") == 1)
         .groupBy("carrier_code", "cancellation_code").agg(F.count(F.lit(1)).alias("flights")))
    w = Window.partitionBy("carrier_code")
    return g.select("carrier_code", "cancellation_code", "flights",
                    round_ratio(F.col("flights") * 100, F.sum("flights").over(w)).alias("share_pct"))


def time_block_delays(fact: DataFrame) -> DataFrame:
    """Mean delay and on-time rate of flown flights per scheduled departure block."""
    g = (fact.where(flown()).groupBy("dep_time_block")
         .agg(F.count(F.lit(1)).alias("flights"), *_mean_parts(_delay()),
              _on_time().alias("_ontime")))
    return (g.orderBy(F.col("dep_time_block").asc_nulls_first())
            .select("dep_time_block", "flights",
                    round_ratio("d_sum", "d_n").alias("avg_dep_delay"),
                    round_ratio(F.col("_ontime") * 100, "flights").alias("on_time_rate_pct")))


def airborne_recovery_by_route(fact: DataFrame) -> DataFrame:
    """Delay recovered in the air and elapsed time against schedule, per route."""
    rec = F.col("dep_delay_minutes") - F.col("arr_delay_minutes")
    over = F.col("actual_elapsed_minutes") - F.col("crs_elapsed_minutes")
    g = (fact.where(flown()).groupBy(route().alias("route"))
         .agg(F.count(F.lit(1)).alias("flights"), *_mean_parts(rec, None, "r"),
              *_mean_parts(over, None, "e")))
    return g.select("route", "flights",
                    round_ratio("r_sum", "r_n").alias("avg_recovered_minutes"),
                    round_ratio("e_sum", "e_n").alias("avg_elapsed_over_schedule"))


def weekly_on_time_trend(fact: DataFrame, year: int = 2024) -> DataFrame:
    """Weekly on-time rate per carrier and its change from the previous week present."""
    d = calendar_date(F.lit(year), F.col("month"), F.col("day_of_month"))
    g = (fact.where(flown()).withColumn("_d", d).where(F.col("_d").isNotNull())
         .groupBy("carrier_code", F.date_trunc("week", F.col("_d")).cast("date").alias("week_start"))
         .agg(F.count(F.lit(1)).alias("flown"), _on_time().alias("_ontime"))
         .withColumn("_h", round_hundredths(F.col("_ontime") * 100, "flown")))
    w = Window.partitionBy("carrier_code").orderBy("week_start")
    return g.select("carrier_code", "week_start", "flown",
                    hundredths_to_double("_h").alias("on_time_rate_pct"),
                    hundredths_to_double(F.col("_h") - F.lag("_h").over(w)).alias("change_pct_points"))


def median_delay_by_route(fact: DataFrame) -> DataFrame:
    """Exact median departure delay per route beside the mean.

    ``median`` aggregates a value-to-frequency map per group, so its state is
    bounded by the distinct delay values, not the number of flights.
    """
    g = (fact.where(flown() & _delay().isNotNull()).groupBy(route().alias("route"))
         .agg(F.count(F.lit(1)).alias("flights"), F.median(_delay()).alias("_med"),
              *_mean_parts(_delay())))
    return g.select("route", "flights",
                    round_ratio(F.round(F.col("_med") * 2).cast("long"), 2).alias("median_delay"),
                    round_ratio("d_sum", "d_n").alias("avg_delay"))


def approx_delay_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 departure delay per route (rank error about 1/accuracy)."""
    g = (fact.where(flown() & _delay().isNotNull()).groupBy(route().alias("route"))
         .agg(F.count(F.lit(1)).alias("flights"),
              F.percentile_approx(_delay(), [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return g.select("route", "flights", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def approx_distinct_tails(fact: DataFrame) -> DataFrame:
    """Departures and distinct aircraft per origin.

    Flights are first counted per airport and aircraft, on both sides of the shuffle, so
    an exact count costs no more than one row per aircraft seen there.
    """
    return (fact.groupBy("origin_code", "tail_num").agg(F.count(F.lit(1)).alias("flights"))
            .groupBy("origin_code").agg(F.sum("flights").alias("departures"),
                                        F.count("tail_num").alias("distinct_tails")))
