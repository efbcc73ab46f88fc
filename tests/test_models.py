"""The risk models rank and calibrate flights of the archive that they have not learned from."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flightlake.operators import models
from flightlake.plans import jobs
from flightlake.plans.flights import FlightInputs, gold_fact
from flightlake.sources.tables import read_table

KEY = ["year", "month", "day_of_month", "carrier_code", "flight_num", "origin_code", "dest_code", "crs_dep_time"]


def quality(scores, archive, outcome, column):
    """Share of pairs ranked right, mean prediction and true share, over later archive flights."""
    known = archive.withColumn("outcome", F.expr(outcome).cast("int")).where("outcome is not null")
    same = [scores[k].eqNullSafe(known[k]) for k in KEY]
    rows = known.join(scores, same).select("outcome", column)
    ranked = rows.withColumn("place", F.percent_rank().over(Window.orderBy(column))).toPandas()
    place, good = ranked[column].rank(), ranked.outcome == 1
    pairs = (place[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    return pairs, ranked[column].mean(), good.mean()


@pytest.mark.parametrize("job, column, outcome", [
    (jobs.run_cancellation_risk_model, "cancel_probability", "cancelled"),
    (jobs.run_delay_risk_model, "late_probability",
     "case when cancelled = 0 then dep_delay_minutes >= 15 end"),
])
def test_later_flights(spark, data_root, job, column, outcome):
    root = os.path.join(data_root, "sf0.1")
    archive = read_table(spark, root, "flight_archive")
    later = archive.where("year = 2023 and month >= 10")
    scores = job(spark, root).cache()
    assert scores.columns == [*KEY, column]
    assert scores.where(f"{column} is null or {column} not between 0 and 1").count() == 0
    assert scores.where("year < 2024").count() == later.count()
    assert scores.where("year = 2024").count() == gold_fact(FlightInputs.load(spark, root)).count()
    pairs, mean, share = quality(scores, later, outcome, column)
    assert pairs >= 0.65 and abs(mean - share) <= share / 4
    print(column, pairs, mean, share)
    scores.unpersist()


def test_nothing_to_learn_from(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    archive, fact = read_table(spark, root, "flight_archive").where("year = 2023 and month > 10"), gold_fact(FlightInputs.load(spark, root))
    assert {r.cancel_probability for r in models.cancellation_risk(archive, fact).collect()} == {0.5}
