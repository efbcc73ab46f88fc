"""Turns raw documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes the session, the documents that its
predecessor kept and the data folder; all but the last return documents again.
``run`` applies them to the folder's ``documents``, writing each result as Parquet and
reading it back, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import mixing, packing, quality, secret_scan, simhash
from flightlake.llm.queries import LEAST_QUALITY, vocabulary_path
from flightlake.session import run_folder
from flightlake.sources.tables import read_table


def beside(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Only ``columns``, and each whole row as ``document``, so that no name that a stage adds meets one of the row's."""
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality model rejects; it learns from the folder's labels."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(beside(docs, "text"), model).where(F.col("score") >= LEAST_QUALITY).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps exactly one row of every group of near copies, the one with the smallest id.

    Documents are told apart by id and text, so a row delivered twice stays once.  Those without id
    are grouped like all others, and stay if no document of their group has an id; of several, one does.
    """
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text_hash"))
    known = beside(docs, row.alias("row_key"), "text")
    firsts = (simhash.near_duplicates(known.drop("document"), id_column="row_key").where("doc_id = component_id")
              .select(F.col("doc_id").alias("row_key")).distinct())
    return known.drop("text").dropDuplicates(["row_key"]).join(firsts, "row_key", "left_semi").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces every secret in the texts by a mask and brings ``n_chars`` up to date."""
    clean = secret_scan.mask_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*[F.col(f"`{c}`") for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that every source reaches its share of the words."""
    mixed = mixing.mix_sources(beside(docs, "doc_id", "source", "text"))
    return mixing.emit_copies(mixed, ["document"]).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the token ids of all documents in training sequences."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("keep_good_quality", keep_good_quality),
    ("keep_one_of_each_group", keep_one_of_each_group),
    ("mask_secrets", mask_secrets),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents in the folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
