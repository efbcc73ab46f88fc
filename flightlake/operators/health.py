"""Data-health checks over the layers and the refresh workflow's run log.

Each check is a Spark job returning a small report DataFrame; thresholds and
the reference clock are parameters so a scheduler can pass its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.rounding import hundredths_to_double, round_hundredths

TASK_ORDER = ["bronze_ingest", "silver_merge", "gold_refresh"]
DEFAULT_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

_MINUTE_US = 60_000_000


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def _floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def layer_counts(raw: DataFrame, valid_flag: Column, silver: DataFrame, prior_silver: DataFrame,
                 fact: DataFrame | None = None) -> DataFrame:
    """Row counts per layer and whether they are consistent with each other.

    Without a stored ``fact``, it is the one derived from ``silver`` row by row, and is not counted again.
    """
    c = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_if(valid_flag).alias("valid"),
                F.count_if(~valid_flag).alias("quarantine"))
    s = silver.agg(F.count(F.lit(1))).scalar()
    p = prior_silver.agg(F.count(F.lit(1))).scalar()
    f = s if fact is None else fact.agg(F.count(F.lit(1))).scalar()
    consistent = F.col("valid") + F.col("quarantine") == F.col("raw")

    def row(layer, rows, ok):
        return F.struct(F.lit(layer).alias("layer"), rows.cast("long").alias("rows"), ok.alias("ok"))

    rows = F.array(
        row("raw", F.col("raw"), F.col("raw") > 0),
        row("valid", F.col("valid"), consistent),
        row("quarantine", F.col("quarantine"), consistent),
        row("silver", s, (s > 0) & (s <= p + F.col("valid"))),
        row("fact", f, f == s),
    )
    return c.select(F.inline(rows)).select("layer", F.col("rows").cast("long"), "ok")


def bronze_freshness(log: DataFrame, as_of=DEFAULT_AS_OF, max_age_minutes: int = 1440) -> DataFrame:
    """Latest enqueue time and its age per log partition, plus an overall row."""
    latest = log.rollup("partition_id").agg(F.max("enqueued_time").alias("latest"))
    age = _floor_div(F.unix_micros(_ts(as_of)) - F.unix_micros(F.col("latest")), _MINUTE_US)
    return latest.select("partition_id", "latest", age.alias("age_minutes"),
                         (age <= max_age_minutes).alias("ok"))


def quarantine_growth(validated: DataFrame, max_rate_pct: float = 1.0) -> DataFrame:
    """Daily quarantine rate and the previous day's, flagging days above ``max_rate_pct``.

    The window runs over one row per day, never over deliveries.
    """
    daily = (validated.groupBy(F.to_date("eh_enqueued_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("raw"), F.count_if(~F.col("is_valid")).alias("quarantined"))
             .withColumn("_h", round_hundredths(F.col("quarantined") * 100, "raw")))
    w = Window.orderBy("day")
    rate = hundredths_to_double("_h")
    return daily.select("day", "raw", "quarantined", rate.alias("rate_pct"),
                        hundredths_to_double(F.lag("_h").over(w)).alias("prev_rate_pct"),
                        (rate > F.lit(max_rate_pct)).alias("flagged"))


def _task_rank() -> Column:
    expr = F.when(F.col("task_key") == TASK_ORDER[0], 1)
    for i, t in enumerate(TASK_ORDER[1:], start=2):
        expr = expr.when(F.col("task_key") == t, i)
    return expr.otherwise(len(TASK_ORDER) + 1)


def layer_order(runs: DataFrame) -> DataFrame:
    """Per run with a successful attempt of every task: did each layer start after the last ended?"""
    ok = (runs.where(F.col("state") == "SUCCESS").groupBy("run_id", "task_key")
          .agg(F.max_by(F.struct("started_at", "ended_at"), "attempt").alias("a")))
    wide = (ok.groupBy("run_id")
            .agg(*[F.max(F.when(F.col("task_key") == t, F.col("a"))).alias(t) for t in TASK_ORDER]))
    b_end = F.col("bronze_ingest.ended_at")
    s_start, s_end = F.col("silver_merge.started_at"), F.col("silver_merge.ended_at")
    g_start = F.col("gold_refresh.started_at")
    complete = F.col("bronze_ingest").isNotNull() & F.col("silver_merge").isNotNull() & F.col("gold_refresh").isNotNull()
    return wide.where(complete).select(
        "run_id", b_end.alias("bronze_ended_at"), s_start.alias("silver_started_at"),
        s_end.alias("silver_ended_at"), g_start.alias("gold_started_at"),
        F.coalesce((b_end <= s_start) & (s_end <= g_start), F.lit(False)).alias("ok"))


def workflow_run_health(runs: DataFrame) -> DataFrame:
    """Final state, first failing task, retries and duration per workflow run."""
    final = (runs.groupBy("run_id", "task_key")
             .agg(F.max_by("state", "attempt").alias("final_state"),
                  F.count_if(F.col("attempt") > 1).alias("retries"),
                  F.min("started_at").alias("started_at"),
                  F.max("ended_at").alias("ended_at"))
             .withColumn("_rank", _task_rank()))
    failing = F.when(F.col("final_state") != "SUCCESS", F.col("_rank"))
    per_run = (final.groupBy("run_id")
               .agg(F.min_by(F.struct(F.col("final_state").alias("state"), F.col("task_key").alias("task")),
                             failing).alias("first_fail"),
                    F.sum("retries").cast("long").alias("retries"),
                    F.min("started_at").alias("started_at"),
                    F.max("ended_at").alias("ended_at"),
                    F.max((F.col("final_state") == "RUNNING").cast("int")).alias("_running")))
    latest = runs.agg(F.max("run_id")).scalar()
    return per_run.select(
        "run_id",
        F.coalesce(F.col("first_fail.state"), F.lit("SUCCESS")).alias("run_state"),
        F.col("first_fail.task").alias("failed_task"),
        "retries", "started_at",
        F.when(F.col("_running") == 0, F.col("ended_at")).alias("ended_at"),
        (F.col("run_id") == latest).alias("is_latest"))


def long_running_tasks(runs: DataFrame, limit_minutes: float = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Task attempts that ran, or have been running, longer than ``limit_minutes``."""
    end = F.coalesce(F.col("ended_at"), _ts(as_of))
    minutes = (F.unix_micros(end) - F.unix_micros(F.col("started_at"))) / F.lit(float(_MINUTE_US))
    return (runs.where(F.col("started_at").isNotNull())
            .select("task_run_id", "run_id", "task_key", "state", minutes.alias("minutes"))
            .where(F.col("minutes") > limit_minutes))


def workflow_incidents(runs: DataFrame) -> DataFrame:
    """Unbroken series of failed runs, with the first failure and the run that recovered.

    Counting the successful runs before each run numbers the series: all failed runs between two
    successes share a count, and the next success has it too.
    """
    attempt = F.struct("state", "error_message")
    final = (runs.groupBy("run_id", "task_key")
             .agg(F.max_by(attempt, F.struct("attempt", "task_run_id")).alias("final"), F.min("started_at").alias("started_at"),
                  F.max("ended_at").alias("ended_at"))
             .withColumn("rank", _task_rank()))
    per_run = (final.groupBy("run_id")
               .agg(F.min_by(F.struct("task_key", "final"), F.when(F.col("final.state") != "SUCCESS", F.col("rank"))).alias("failure"),
                    F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")))
    earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = per_run.withColumn("series", F.coalesce(F.count_if(F.col("failure").isNull()).over(earlier), F.lit(0)))
    incidents = (numbered.where("failure is not null").groupBy("series")
                 .agg(F.min("run_id").alias("first_run_id"), F.count(F.lit(1)).alias("failed_runs"),
                      F.min_by("failure", "run_id").alias("first"), F.min_by("started_at", "run_id").alias("started_at")))
    recoveries = numbered.where("failure is null").select("series", F.col("run_id").alias("recovered_run_id"),
                                                          F.col("ended_at").alias("recovered_at"))
    minutes = (F.unix_micros("recovered_at") - F.unix_micros("started_at")) / _MINUTE_US
    return (incidents.join(recoveries, "series", "left")
            .select("first_run_id", "failed_runs", F.col("first.task_key").alias("failed_task"), F.col("first.final.state").alias("state"),
                    F.col("first.final.error_message").alias("error_message"), "started_at", "recovered_run_id", "recovered_at",
                    minutes.alias("minutes_to_recover")))


def unsuccessful_tasks(runs: DataFrame) -> DataFrame:
    """``value``: how many tasks of the latest run ended without success, or have not ended."""
    final = runs.groupBy("run_id", "task_key").agg(F.max_by("state", F.struct("attempt", "task_run_id")).alias("state"))
    latest = runs.agg(F.max("run_id")).scalar()
    return final.where(F.col("run_id") == latest).agg(F.count_if(F.col("state") != "SUCCESS").cast("double").alias("value"))


def daily_health_check(runs: DataFrame, counts: DataFrame, freshness: DataFrame, growth: DataFrame, order: DataFrame,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The five checks of the day, always one row each: a measured value and whether it is as it should be.

    ``counts``, ``freshness``, ``growth`` and ``order`` are the reports of the functions above; ``as_of`` is the
    clock of the checks.  A check without data to judge is not ok, but a day without deliveries has no bad ones.
    """
    value = F.col("value")
    day = (as_of.astimezone(dt.timezone.utc) - dt.timedelta(days=1)).date()
    last_order = F.max_by(F.unix_micros("gold_started_at") - F.unix_micros("silver_ended_at"), "run_id") / 1e6
    checks = [
        ("latest_run", unsuccessful_tasks(runs), value == 0),
        ("row_counts", counts.agg(F.count_if(~F.col("ok")).cast("double").alias("value")), value == 0),
        ("bronze_freshness", freshness.where("partition_id is null")
         .agg(F.max("age_minutes").cast("double").alias("value"), F.bool_and("ok").alias("fine")), F.col("fine")),
        ("quarantine_growth", growth.where(F.col("day") == F.lit(day))
         .agg(F.max("rate_pct").alias("value"), F.bool_or("flagged").alias("flagged")), ~F.coalesce("flagged", F.lit(False))),
        ("gold_after_silver", order.agg(last_order.alias("value")), value >= 0),
    ]
    rows = [found.select(F.lit(i).alias("check_no"), F.lit(name).alias("check_name"), value, F.coalesce(ok, F.lit(False)).alias("ok"))
            for i, (name, found, ok) in enumerate(checks, start=1)]
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out
