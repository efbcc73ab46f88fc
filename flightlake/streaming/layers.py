"""Streaming hops of the refresh: log -> events_raw -> valid / quarantine -> Silver.

Each hop is its own query with its own checkpoint.  File sinks commit each
micro-batch through their metadata log, so a failed batch leaves nothing
visible and a restart re-runs it.  The Silver hop uses ``foreachBatch``: the
merge is idempotent (the same deliveries always pick the same winners) and
rejects are written per batch id, so a re-run batch overwrites rather than
duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flightlake.contract import Contract, DEFAULT_CONTRACT
from flightlake.operators import bronze, silver
from flightlake.sources import silver_table


def raw_schema(spark: SparkSession, contract: Contract = DEFAULT_CONTRACT):
    empty = spark.createDataFrame([], "partition_id int, event_offset bigint, enqueued_time timestamp, "
                                      "event_key string, event_body string")
    return bronze.parse_events(empty, contract).schema


def _trigger(writer, available_now: bool, once_batches: bool = False):
    return writer.trigger(availableNow=True) if available_now else writer


def start_ingest(log: DataFrame, raw_path: str, checkpoint: str,
                 contract: Contract = DEFAULT_CONTRACT, available_now: bool = True) -> StreamingQuery:
    """Append every delivery of the log stream to ``events_raw``."""
    raw = bronze.parse_events(log, contract)
    w = (raw.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now).start(raw_path)


def read_raw_stream(spark: SparkSession, raw_path: str, contract: Contract = DEFAULT_CONTRACT,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(raw_schema(spark, contract))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(raw_path)


def start_validation(spark: SparkSession, raw_path: str, valid_path: str, quarantine_path: str,
                     checkpoint_root: str, contract: Contract = DEFAULT_CONTRACT,
                     available_now: bool = True) -> list[StreamingQuery]:
    """Two queries over ``events_raw``: the valid rows and their exact complement."""
    raw = read_raw_stream(spark, raw_path, contract)
    valid = bronze.valid_rows(raw, contract)
    quarantined = bronze.quarantine(raw, contract)
    qs = []
    for df, path, name in ((valid, valid_path, "valid"), (quarantined, quarantine_path, "quarantine")):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(checkpoint_root, name)))
        qs.append(_trigger(w, available_now).start(path))
    return qs


def merge_batch(batch: DataFrame, batch_id: int, silver_path: str, rejects_path: str,
                contract: Contract = DEFAULT_CONTRACT) -> None:
    """Type one micro-batch of valid deliveries, write its rejects, upsert the rest."""
    spark = batch.sparkSession
    typed = silver.apply_contract(batch, contract)
    (silver.rejects(typed, contract).write.mode("overwrite")
     .parquet(os.path.join(rejects_path, f"batch={batch_id}")))
    silver_table.upsert(spark, silver_path, silver.accepted(typed, contract), contract)


def start_silver_merge(spark: SparkSession, valid_stream: DataFrame, silver_path: str, rejects_path: str,
                       checkpoint: str, contract: Contract = DEFAULT_CONTRACT,
                       available_now: bool = True) -> StreamingQuery:
    """Keep Silver current: every micro-batch of valid deliveries is upserted.

    No watermark: late deliveries take the same path; the enqueue-time rule
    decides, so an older version arriving later never replaces a newer one.
    """
    w = (valid_stream.writeStream
         .foreachBatch(lambda df, bid: merge_batch(df, bid, silver_path, rejects_path, contract))
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now).start()
