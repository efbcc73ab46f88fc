"""How long deliveries wait on the log: for the refreshes that ran, and for those that might be planned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.operators.health import workflow_run_health

_MINUTE_US = 60_000_000
_HOUR_US = 60 * _MINUTE_US


def _hour(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / _HOUR_US)


def retention_exposure(log: DataFrame, runs: DataFrame, retention_hours: int = 24) -> DataFrame:
    """Per day of enqueue time, how long deliveries waited for an ingest, and how many outlived the log's retention.

    Each successful ingest picks up what was enqueued since the one before.  That span is spread over
    the hours it touches, so a delivery is compared only with the ingests of its own hour.
    """
    starts = (runs.where("task_key = 'bronze_ingest' and state = 'SUCCESS' and started_at is not null")
              .select("started_at").distinct())
    after = F.lag("started_at").over(Window.orderBy("started_at"))
    oldest = log.agg(F.min("enqueued_time")).scalar()
    spans = (starts.withColumn("after", after)
             .withColumn("since", F.coalesce("after", F.least(oldest, F.col("started_at"))))
             .select("started_at", "after", F.explode(F.sequence(_hour(F.col("since")), _hour(F.col("started_at")))).alias("hour")))
    taken = (F.col("enqueued_time") <= F.col("started_at")) & (F.col("after").isNull() | (F.col("enqueued_time") > F.col("after")))
    wait = F.unix_micros("started_at") - F.unix_micros("enqueued_time")
    return (log.select("enqueued_time", _hour(F.col("enqueued_time")).alias("enqueued_hour"))
            .join(spans, (F.col("enqueued_hour") == F.col("hour")) & taken, "left")
            .groupBy(F.to_date("enqueued_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("started_at").isNull()).alias("not_picked_up"),
                 F.count_if(wait > retention_hours * _HOUR_US).alias("expired"),
                 F.avg(wait / _MINUTE_US).alias("avg_wait_minutes"), (F.max(wait) / _MINUTE_US).alias("max_wait_minutes")))


def refresh_cadence(log: DataFrame, runs: DataFrame, interval_hours: Sequence[int] = (1, 3, 6, 12, 24)) -> DataFrame:
    """For each interval between refreshes, how long deliveries would wait and how long the runs would compute.

    Refreshes start at midnight UTC and every interval after it.  The log is summed up by hour once; every
    interval is worked out from those sums.  Past successful runs tell how long a run takes.
    """
    if bad := [h for h in interval_hours if h < 1 or 24 % h]:
        raise ValueError(f"intervals must divide a day: {bad}")
    micros = F.unix_micros("enqueued_time")
    slot = F.ceil(micros / _HOUR_US)
    hours = (log.select(slot.alias("slot"), (slot * _HOUR_US - micros).alias("wait")).groupBy("slot")
             .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("wait") / _MINUTE_US).alias("mean"), F.max("wait").alias("longest")))
    starts = (hours.withColumn("interval_hours", F.explode(F.array(*map(F.lit, interval_hours))))
              .withColumn("start", F.ceil(F.col("slot") / F.col("interval_hours")))
              .withColumn("more", (F.col("start") * F.col("interval_hours") - F.col("slot")) * 60))
    length = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / _MINUTE_US
    usual = workflow_run_health(runs).where("run_state = 'SUCCESS'").agg(F.avg(length)).scalar()
    count = F.max("start") - F.min("start") + 1
    return (starts.groupBy("interval_hours")
            .agg(count.alias("runs"), (count - F.countDistinct("start")).alias("idle_runs"),
                 (F.sum(F.col("n") * (F.col("mean") + F.col("more"))) / F.sum("n")).alias("avg_wait_minutes"),
                 F.max(F.col("longest") / _MINUTE_US + F.col("more")).alias("max_wait_minutes"))
            .withColumn("compute_minutes", F.col("runs") * usual))
