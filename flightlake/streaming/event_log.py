"""Reading the event log as a stream.

In production the log is a Kafka-protocol topic; here (and in tests) it is a
folder of envelope Parquet files.  Both give the same envelope columns, so
the Bronze operators do not care which one feeds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.sources.tables import ENVELOPE_SCHEMA


def read_log_files(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file-backed log: ``path`` is one Parquet file, or a folder whose new files are new deliveries.

    A pattern stands for all folders that match it, also those that come later.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    # Spark takes a plain path for a folder; a pattern for this one name fits a file as well.
    return reader.parquet(path if set(path) & set("*?[{") else f"{path[:-1]}[{path[-1]}]")


def read_log_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                   options: dict | None = None) -> DataFrame:
    """A Kafka-protocol log mapped onto the envelope columns.

    Needs the Kafka connector on the classpath; the read position lives in
    the query's checkpoint, so no consumer group state is required.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("partition_id"), F.col("offset").alias("event_offset"),
        F.col("timestamp").alias("enqueued_time"), F.col("key").cast("string").alias("event_key"),
        F.col("value").cast("string").alias("event_body"))
