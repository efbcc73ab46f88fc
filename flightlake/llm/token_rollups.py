"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A new document adds its counts, a deleted one takes them off, and a revised one does both, so
totals never need the documents again.  A batch of changes is summed first and appended to the
rollup as one small file, which appears whole or not at all.  A batch that is committed twice
counts once: readers take one attempt of each batch.

From time to time all batches are folded into a snapshot, which holds their totals and their
names.  Readers then need only the latest snapshot and the batches after it, and a batch that the
snapshot names is not taken again.  One writer at a time.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.arrow_text import add_columns
from flightlake.llm.word_tokenizer import ID_BYTES, WordTokenizer
from flightlake.sources.silver_table import exists

DIMENSIONS = ("source", "lang", "tokenizer")
TOTALS = "batch_id string, attempt string, source string, lang string, tokenizer string, docs long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: str, version: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``tokens`` (0 for null and empty texts) and ``tokenizer``, the version's name."""
    cache: list[WordTokenizer] = []

    def compute(batch: pa.RecordBatch) -> list:
        if not cache:
            cache.append(WordTokenizer(vocabulary))
        texts = batch.column(text_column)
        return [pa.array([len(cache[0].encode(t.as_py())) // ID_BYTES for t in texts], pa.int64()),
                pa.array([version] * len(texts), pa.string())]

    return add_columns(docs, T.StructType([T.StructField("tokens", T.LongType()),
                                           T.StructField("tokenizer", T.StringType())]), compute)


def changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Signed changes from counted documents; a revised document is in both tables."""
    parts = [counted.select(*DIMENSIONS, F.lit(sign).cast("long").alias("docs"), (sign * F.col("tokens")).alias("tokens"))
             for counted, sign in ((added, 1), (removed, -1)) if counted is not None]
    if not parts:
        raise ValueError("a batch needs added or removed documents")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def latest_snapshot(spark: SparkSession, rollup: str) -> int:
    """The number of the last whole snapshot, 0 if there is none yet."""
    number = 0
    while exists(spark, os.path.join(rollup, f"snapshot{number + 1}", "batches", "_SUCCESS")):
        number += 1
    return number


def folded_batches(spark: SparkSession, rollup: str, number: int) -> DataFrame:
    """Names of the batches in a snapshot."""
    if not number:
        return spark.createDataFrame([], "batch_id string")
    return spark.read.schema("batch_id string").parquet(os.path.join(rollup, f"snapshot{number}", "batches"))


def commit_batch(rollup: str, batch_id: str, signed: DataFrame) -> None:
    """Adds a batch's summed changes to the rollup folder; safe to repeat after a failure, however much later."""
    spark = signed.sparkSession
    number = latest_snapshot(spark, rollup)
    if not folded_batches(spark, rollup, number).where(F.col("batch_id") == batch_id).isEmpty():
        return
    summed = signed.groupBy(*DIMENSIONS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    (summed.select(F.lit(batch_id).alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt"), *summed.columns)
     .repartition(1).write.mode("append").parquet(os.path.join(rollup, f"changes{number}")))


def changes_since(spark: SparkSession, rollup: str, number: int) -> DataFrame:
    """One attempt of each batch committed after a snapshot."""
    path = os.path.join(rollup, f"changes{number}")
    if not exists(spark, path):
        return spark.createDataFrame([], TOTALS)
    log = spark.read.schema(TOTALS).parquet(path)
    attempts = log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return log.join(attempts, ["batch_id", "attempt"])


def read_totals(spark: SparkSession, rollup: str) -> DataFrame:
    """``docs`` and ``tokens`` by source, language and tokenizer; groups without documents are gone.

    Null sources and languages are groups of their own.
    """
    number = latest_snapshot(spark, rollup)
    columns = [*DIMENSIONS, "docs", "tokens"]
    parts = changes_since(spark, rollup, number).select(columns)
    if number:
        parts = parts.unionByName(spark.read.schema(TOTALS).parquet(os.path.join(rollup, f"snapshot{number}", "totals")).select(columns))
    return (parts.groupBy(*DIMENSIONS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
            .where("docs <> 0 or tokens <> 0"))


def fold_batches(spark: SparkSession, rollup: str) -> None:
    """Writes a snapshot of all batches committed so far; it counts once its list of names is whole."""
    number = latest_snapshot(spark, rollup)
    names = changes_since(spark, rollup, number).select("batch_id").distinct().unionByName(folded_batches(spark, rollup, number))
    folder = os.path.join(rollup, f"snapshot{number + 1}")
    read_totals(spark, rollup).write.mode("overwrite").parquet(os.path.join(folder, "totals"))
    names.write.mode("overwrite").parquet(os.path.join(folder, "batches"))
