"""Daily figures per departure airport, kept current from what changes in Silver.

All figures are sums over flights, so a changed flight is dealt with by taking out what its old version
added and adding what its new one does.  A flight never moves to another day or airport, as both
belong to its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.contract import Contract, DEFAULT_CONTRACT
from flightlake.operators.silver import VERSION_ORDER, dedup_latest

MART_KEYS = ["month", "day_of_month", "origin_code"]
FIGURES = ["flights", "flown", "cancelled", "delayed_15", "dep_delay_minutes"]


def _figures(flight: str) -> list[Column]:
    """What the flight in the struct ``flight`` adds to its day; zeros if that is NULL."""
    cancelled, delay = F.col(f"{flight}.cancelled"), F.col(f"{flight}.dep_delay_minutes")
    flown = cancelled == 0
    values = [F.col(flight).isNotNull(), flown, cancelled == 1, flown & (delay >= 15), F.when(flown, delay)]
    return [F.coalesce(value.cast("long"), F.lit(0)) for value in values]


def _summed(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*MART_KEYS).agg(*[F.sum(name).alias(name) for name in FIGURES])
            .where(F.col("flights") > 0))


def daily_figures(silver: DataFrame) -> DataFrame:
    """The figures of all days, worked out from every flight."""
    flights = silver.select(*MART_KEYS, F.struct("cancelled", "dep_delay_minutes").alias("flight"))
    return _summed(flights.select(*MART_KEYS, *[value.alias(name) for name, value in zip(FIGURES, _figures("flight"))]))


def changes_by_batch(deliveries: DataFrame, stored: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """What each day's batch of deliveries changes in Silver, if the batches are merged one after another.

    ``stored`` has at least the Silver rows of the delivered flights.  One row per batch and flight that it
    inserts or updates: the ``batch`` date, the version ``after`` it and the figures' columns ``before`` it,
    NULL for a new flight.  Deliveries that are no newer than what Silver has by then change nothing.
    """
    row = [*contract.columns, *VERSION_ORDER, "ingest_ts"]
    batches = dedup_latest(deliveries.select(*row, F.to_date("eh_enqueued_time").alias("batch")), [*contract.key_columns, "batch"])
    known = stored.select(*row, F.lit(None).cast("date").alias("batch"))
    earlier = (Window.partitionBy(*contract.key_columns).orderBy(F.col("batch").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    version = F.struct(*VERSION_ORDER)
    best = F.max(F.struct(version.alias("version"), F.struct("cancelled", "dep_delay_minutes").alias("flight"))).over(earlier)
    return (batches.unionByName(known).withColumn("best", best)
            .where(F.col("batch").isNotNull() & (F.col("best").isNull() | (version > F.col("best.version"))))
            .select("batch", F.col("best.flight").alias("before"), F.struct(*row).alias("after")))


def apply_changes(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """The mart after ``changes``: replaced versions taken out, new ones added."""
    differences = [(new - old).alias(name) for name, new, old in zip(FIGURES, _figures("after"), _figures("before"))]
    return _summed(mart.unionByName(changes.select(*[F.col(f"after.{c}") for c in MART_KEYS], *differences)))
