"""Risk models: how likely a scheduled flight is to be cancelled, or to leave 15 or more minutes late.

A logistic regression on schedule attributes learns from an archive of flights with known outcomes and
scores later ones.  It sees nothing of a scored flight but its schedule, so flights with equal schedules get
equal probabilities.  Hours, months and weekdays are categories like airports, as risk does not rise evenly with them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.session import shared_root

KEYS = ["year", "month", "day_of_month", "carrier_code", "flight_num", "origin_code", "dest_code", "crs_dep_time"]
CATEGORIES = ["carrier_code", "origin_code", "dest_code", "hour", "month", "day_of_week"]
LATE_MINUTES = 15
#: Flights from this year and month on are scored, not learned from.
FIRST_SCORED = (2023, 10)


def schedule_features(flights: DataFrame, *more: Column) -> DataFrame:
    """The flights' keys with their schedule as text categories and numbers; a missing value is a category of its own."""
    values = flights.withColumn("hour", F.floor(F.col("crs_dep_time") / 100))
    return values.select(*KEYS, *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(f"{c}_text") for c in CATEGORIES],
                         (F.coalesce(F.col("distance_miles"), F.lit(0)) / 1000).alias("distance"), *more)


def _pipeline() -> Pipeline:
    named = lambda suffix: [f"{c}_{suffix}" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=named("text"), outputCols=named("index"), handleInvalid="keep"),
        OneHotEncoder(inputCols=named("index"), outputCols=named("flags"), dropLast=False),
        VectorAssembler(inputCols=[*named("flags"), "distance"], outputCol="features"),
        LogisticRegression(labelCol="outcome", maxIter=50, regParam=0.003, standardization=False)])


def risk_scores(archive: DataFrame, fact: DataFrame, outcome: Column, name: str, year: int = 2024) -> DataFrame:
    """The probability ``name`` of ``outcome`` for all flights of ``fact``, which are of ``year``, and the archive's later ones.

    The model learns from the archive's flights before ``FIRST_SCORED`` whose outcome is not NULL.  Without any,
    every flight gets 0.5.
    """
    shared_root(fact.sparkSession)
    scored = F.struct("year", "month") >= F.struct(*map(F.lit, FIRST_SCORED))
    # fitting reads its input many times
    known = schedule_features(archive.where(~scored), outcome.cast("double").alias("outcome")).where("outcome is not null").checkpoint()
    columns = [*KEYS, "day_of_week", "distance_miles"]
    flights = schedule_features(archive.where(scored).select(columns).unionByName(
        fact.withColumn("year", F.lit(year)).withColumn("flight_num", F.col("flight_num").cast("long")).select(columns)))
    if known.isEmpty():
        return flights.select(*KEYS, F.lit(0.5).alias(name))
    return _pipeline().fit(known).transform(flights).select(*KEYS, vector_to_array("probability")[1].alias(name))


def cancellation_risk(archive: DataFrame, fact: DataFrame) -> DataFrame:
    """``cancel_probability`` of scheduled flights."""
    outcome = F.when(F.col("cancelled").isin(0, 1), F.col("cancelled"))
    return risk_scores(archive, fact, outcome, "cancel_probability")


def delay_risk(archive: DataFrame, fact: DataFrame) -> DataFrame:
    """``late_probability``: that a flight that is not cancelled leaves 15 or more minutes late."""
    outcome = F.when((F.col("cancelled") == 0) & F.col("dep_delay_minutes").isNotNull(), F.col("dep_delay_minutes") >= LATE_MINUTES)
    return risk_scores(archive, fact, outcome, "late_probability")
