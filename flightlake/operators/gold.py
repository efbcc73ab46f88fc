"""Gold: the flight fact and its carrier, airport and date dimensions.

Gold is rebuilt whole from Silver in one batch.  The fact keeps the natural
codes and measures and drops event lineage; the dimensions are keyed by
natural codes so queries never need a join to read the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.contract import Contract, DEFAULT_CONTRACT, NON_FACT
from flightlake.functions.calendar import calendar_date, day_name, iso_weekday


def fact_columns(contract: Contract = DEFAULT_CONTRACT) -> list[str]:
    return [c for c in contract.flight_columns if c not in NON_FACT]


def fact_flights(silver: DataFrame, contract: Contract = DEFAULT_CONTRACT,
                 refreshed_at: Column | None = None) -> DataFrame:
    """One fact row per Silver row, one refresh time for all."""
    ts = refreshed_at if refreshed_at is not None else F.current_timestamp()
    return silver.select(*fact_columns(contract), ts.alias("refreshed_at"))


def dim_carrier(fact: DataFrame) -> DataFrame:
    return fact.select("carrier_code").where(F.col("carrier_code").isNotNull()).distinct()


def dim_airport(silver: DataFrame) -> DataFrame:
    """One row per airport code in either role.

    Id and city each come from the most recently enqueued row that carries a
    non-NULL value for them; partial aggregation keeps a hot airport cheap.
    """
    roles = silver.select(
        F.inline(F.array(
            F.struct(F.col("origin_code").alias("airport_code"),
                     F.col("origin_airport_id").alias("airport_id"),
                     F.col("origin_city").alias("city"),
                     F.col("eh_enqueued_time").alias("t")),
            F.struct(F.col("dest_code").alias("airport_code"),
                     F.col("dest_airport_id").alias("airport_id"),
                     F.col("dest_city").alias("city"),
                     F.col("eh_enqueued_time").alias("t")))))
    return (roles.where(F.col("airport_code").isNotNull())
            .groupBy("airport_code")
            .agg(F.max_by("airport_id", F.when(F.col("airport_id").isNotNull(), F.col("t")))
                 .alias("airport_id"),
                 F.max_by("city", F.when(F.col("city").isNotNull(), F.col("t"))).alias("city")))


def dim_date(fact: DataFrame, year: int = 2024) -> DataFrame:
    """One row per (month, day) present, with its ISO weekday and name."""
    days = (fact.select("month", "day_of_month")
            .where(F.col("day_of_month").isNotNull()).distinct())
    d = calendar_date(F.lit(year), F.col("month"), F.col("day_of_month"))
    dow = iso_weekday(d)
    return days.select("month", "day_of_month", dow.alias("day_of_week"),
                       day_name(dow).alias("day_name"))
