"""Streaming monitors of the event log: hourly delivery rates and consumer progress.

Both are stateful aggregations whose state lives in the query checkpoint, so
they resume after a restart.  Each micro-batch rewrites the small result
table with the complete current aggregate (hours x partitions, or one row per
partition), so readers always see a consistent snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def delivery_rates(log: DataFrame) -> DataFrame:
    """Deliveries and payload bytes per partition in tumbling UTC-hour windows of enqueue time."""
    return (log.groupBy(F.window("enqueued_time", "1 hour").alias("w"), "partition_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.sum(F.coalesce(F.octet_length("event_body"), F.lit(0))).cast("long").alias("body_bytes"))
            .select(F.col("w.start").alias("window_start"), "partition_id", "deliveries", "body_bytes"))


def partition_progress(log: DataFrame) -> DataFrame:
    """Per partition: deliveries read, offset range, offsets not seen, latest enqueue time."""
    return (log.groupBy("partition_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("event_offset").alias("min_offset"), F.max("event_offset").alias("max_offset"),
                 F.max("enqueued_time").alias("latest_enqueued"))
            .select("partition_id", "deliveries", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("deliveries")).alias("missing_offsets"),
                    "latest_enqueued"))


def start_snapshot(agg: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, replacing the table at ``path`` each batch."""
    w = (agg.writeStream.outputMode("complete")
         .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(path))
         .option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()
