"""The refresh workflow: Bronze ingest, validation, drift gate, Silver merge, Gold.

Layers run in dependency order and each waits for the previous one; if a
layer fails (or the drift gate says stop), later layers are not written and
keep their previous contents.  Streaming hops use ``availableNow`` triggers:
each run consumes whatever the log holds beyond its checkpoint and stops, so
a rerun over an unchanged log adds nothing.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.contract import Contract, DEFAULT_CONTRACT
from flightlake.operators import bronze, daily_mart, drift, gold
from flightlake.session import ensure_utc, shared_root
from flightlake.sources import silver_table
from flightlake.streaming import event_log, layers


@dataclass(frozen=True)
class LayerPaths:
    """Where each table and checkpoint of one lakehouse lives."""
    base: str

    def table(self, name: str) -> str:
        return os.path.join(self.base, "tables", name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.base, "checkpoints", name)


def ingest_bronze(spark: SparkSession, log_path: str, paths: LayerPaths,
                  contract: Contract = DEFAULT_CONTRACT, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the log beyond the checkpoint into ``events_raw``; returns the table."""
    ensure_utc(spark)
    log = event_log.read_log_files(spark, log_path, max_files_per_trigger)
    q = layers.start_ingest(log, paths.table("events_raw"), paths.checkpoint("events_raw"), contract)
    q.awaitTermination()
    return spark.read.parquet(paths.table("events_raw"))


def validate_bronze(spark: SparkSession, paths: LayerPaths, contract: Contract = DEFAULT_CONTRACT) -> None:
    for q in layers.start_validation(spark, paths.table("events_raw"), paths.table("events_bronze_valid"),
                                     paths.table("events_quarantine"), paths.checkpoint("validation"),
                                     contract):
        q.awaitTermination()


def seed_silver(spark: SparkSession, prior: DataFrame, paths: LayerPaths,
                contract: Contract = DEFAULT_CONTRACT) -> None:
    """Create the Silver table from an existing Silver snapshot if it does not exist yet."""
    if not silver_table.exists(spark, paths.table("silver")):
        silver_table.write_silver(prior, paths.table("silver"), contract)


class DriftBlocked(Exception):
    """Breaking drift is too common to let these deliveries into Silver."""


def merge_passed_deliveries(spark: SparkSession, paths: LayerPaths, contract: Contract = DEFAULT_CONTRACT,
                            max_share: float = 0.01) -> bool:
    """Judge all deliveries not yet in Silver and merge them if they pass; False if they are blocked.

    Gate and merge are one step of a stream over ``events_raw``.  If the gate fails, the step is
    not committed: the next run judges the same deliveries again, before and apart from newer ones.
    """
    blocked: list[str] = []

    def release(batch: DataFrame, batch_id: int) -> None:
        log = batch.select(F.col("eh_partition_id").alias("partition_id"), F.col("eh_offset").alias("event_offset"),
                           F.col("eh_enqueued_time").alias("enqueued_time"), F.col("raw_payload").alias("event_body"))
        verdict = drift.drift_gate(drift.detect_drift(log, contract), contract, max_share).first()
        if not verdict.passed:
            blocked.append(f"{verdict.worst_field}: {verdict.max_breaking_share:.4f}")
            raise DriftBlocked(blocked[0])
        layers.merge_batch(bronze.valid_rows(batch, contract), batch_id, paths.table("silver"),
                           paths.table("silver_rejects"), contract)

    query = (layers.read_raw_stream(spark, paths.table("events_raw"), contract).writeStream.foreachBatch(release)
             .option("checkpointLocation", paths.checkpoint("silver")).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not blocked:
            raise
    return not blocked


def refresh_gold(spark: SparkSession, silver_df: DataFrame, paths: LayerPaths,
                 contract: Contract = DEFAULT_CONTRACT, year: int = 2024) -> DataFrame:
    """Rebuild the fact and the three dimensions from Silver; one refresh time for all."""
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    fact_path = paths.table("fact_flights")
    gold.fact_flights(silver_df, contract, now).write.mode("overwrite").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    gold.dim_carrier(fact).write.mode("overwrite").parquet(paths.table("dim_carrier"))
    gold.dim_airport(silver_df).write.mode("overwrite").parquet(paths.table("dim_airport"))
    gold.dim_date(fact, year).write.mode("overwrite").parquet(paths.table("dim_date"))
    return fact


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count() if silver_table.exists(spark, path) else 0


LAYERS = ("events_raw", "events_bronze_valid", "events_quarantine", "silver", "silver_rejects", "fact_flights")


def layer_rows(spark: SparkSession, paths: LayerPaths) -> dict[str, int]:
    """Row counts of a lakehouse's layers; 0 for those not written yet."""
    return {name: _count(spark, paths.table(name)) for name in LAYERS}


def refresh_layers(spark: SparkSession, log_path: str, prior_silver: DataFrame, paths: LayerPaths,
                   contract: Contract = DEFAULT_CONTRACT, max_share: float = 0.01) -> DataFrame:
    """Run every layer in order and report each layer's row count.

    ``ok`` is true for a layer written by this run.  When the drift gate
    fails, Silver, its rejects and the fact are left untouched, in this run and in every later
    one that meets the same deliveries.
    """
    ensure_utc(spark)
    shared_root(spark)
    ingest_bronze(spark, log_path, paths, contract)
    validate_bronze(spark, paths, contract)
    seed_silver(spark, prior_silver, paths, contract)
    passed = merge_passed_deliveries(spark, paths, contract, max_share)
    if passed:
        refresh_gold(spark, silver_table.read_silver(spark, paths.table("silver"), contract), paths, contract)
    gated = ("silver", "silver_rejects", "fact_flights")
    counts = [(name, rows, passed or name not in gated) for name, rows in layer_rows(spark, paths).items()]
    return spark.createDataFrame(counts, "layer string, rows bigint, ok boolean")


def refresh_by_month(spark: SparkSession, deliveries: DataFrame, prior_silver: DataFrame, paths: LayerPaths,
                     contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Refreshes one lakehouse once for each month of ``deliveries``, oldest first, and reports its growth.

    Each month is appended to the lakehouse's own log before its refresh, which reads only what is new to
    it.  A month that the log already holds is not appended again, so a stopped series of runs can be repeated.
    Drift never blocks.  One row per run and layer: its row count when the run started and when it ended.
    """
    ensure_utc(spark)
    shared_root(spark)
    log = paths.table("event_log")
    seed_silver(spark, prior_silver, paths, contract)
    month = F.date_trunc("month", "enqueued_time").cast("date")
    before = layer_rows(spark, paths)
    growth = []
    for (run_month,) in deliveries.select(month.alias("run_month")).distinct().orderBy("run_month").collect():
        arrived = os.path.join(log, f"month={run_month:%Y-%m}")
        if not silver_table.exists(spark, os.path.join(arrived, "_SUCCESS")):
            start = F.lit(run_month)
            arriving = deliveries.where((F.col("enqueued_time") >= start.cast("timestamp"))
                                        & (F.col("enqueued_time") < F.add_months(start, 1).cast("timestamp")))
            # A log in order of time has each month in a few files, which as few tasks would parse.
            arriving.repartition("partition_id", "event_offset").write.mode("overwrite").parquet(arrived)
        after = {r.layer: r.rows for r in refresh_layers(spark, os.path.join(log, "month=*"), prior_silver, paths, contract, 1.0).collect()}
        growth += [(run_month, layer, before[layer], rows) for layer, rows in after.items()]
        before = after
    return spark.createDataFrame(growth, "run_month date, layer string, rows_before bigint, rows_after bigint")


def _last_run(spark: SparkSession, mart: str) -> int | None:
    fs, written = silver_table.located(spark, f"{mart}/run=*/_SUCCESS")
    return max((int(found.getPath().getParent().getName().removeprefix("run=")) for found in fs.globStatus(written)), default=None)


def maintain_daily_mart(spark: SparkSession, deliveries: DataFrame, paths: LayerPaths,
                        contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Merges accepted deliveries into Silver and applies what that changes to the stored daily mart.

    Each run first writes down the changes of all its daily batches, then brings Silver and then the mart up to
    them.  Both steps can be repeated: Silver ignores versions that it has, and the mart of a run is made from
    that of the run before.  So a run that stopped halfway is finished by the next one, and no batch counts twice.
    Only the first run reads all of Silver.  Between runs nothing else may change Silver.
    """
    shared_root(spark)
    silver, mart = paths.table("silver"), paths.table("daily_mart")
    silver_table.finish_commits(spark, silver, contract)

    def changes_of(run: int) -> str:
        return f"{paths.table('daily_mart_changes')}/run={run}"

    def take_in(run: int) -> None:
        changes = spark.read.parquet(changes_of(run))
        silver_table.upsert(spark, silver, changes.select("after.*"), contract)
        before = spark.read.parquet(f"{mart}/run={run - 1}")
        daily_mart.apply_changes(before, changes).write.mode("overwrite").parquet(f"{mart}/run={run}")

    run = _last_run(spark, mart)
    if run is None:
        run = 0
        daily_mart.daily_figures(silver_table.read_silver(spark, silver, contract)).write.mode("overwrite").parquet(f"{mart}/run=0")
    if silver_table.exists(spark, f"{changes_of(run + 1)}/_SUCCESS"):
        run += 1
        take_in(run)
    deliveries = deliveries.checkpoint()
    stored = silver_table.read_silver(spark, silver, contract).where(silver_table.partitions_of(deliveries))
    daily_mart.changes_by_batch(deliveries, stored, contract).write.mode("overwrite").parquet(changes_of(run + 1))
    take_in(run + 1)
    return spark.read.parquet(f"{mart}/run={run + 1}")
