"""The operators of this package applied to the tables of a data folder.

Every function takes a Spark session and the folder, reads whole tables and returns the
operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import (conversation_trie, language_id, manifest, mixing, neighbour_search, packing, quality, relative_parse, repeated_text,
                            secret_scan, simhash, token_rollups, vector_dedup)
from flightlake.session import run_folder
from flightlake.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
LEAST_QUALITY = 0.3
#: Batches in which documents reach the token rollup.
BATCHES = 4


def vocabulary_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def fold(id_column: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in 4096-token training sequences, with a checksum of their ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                           (F.col("size") * F.col("copies")).alias("taken"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of secrets in every document, their spans, and a digest of the plain patterns' spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs)
    plain = ("assign", "access", "hex")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*plain))
    return found.select("doc_id", *map(count, plain), F.sha2(line(base), 256).alias("base_sha256"),
                        line(F.col("secrets")).alias("spans"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a new rollup.

    The documents are counted once and come in as several batches, with a snapshot on the way.
    """
    docs = read_table(spark, data_dir, "documents").select("source", "lang", "text", fold("doc_id", BATCHES).alias("batch"))
    folder = run_folder(spark, "token-rollup")
    rollup = os.path.join(folder, "rollup")
    token_rollups.count_tokens(docs, vocabulary_path(), VOCABULARY).drop("text").write.parquet(path := os.path.join(folder, "counted"))
    counted = spark.read.parquet(path)
    for batch in range(BATCHES):
        arrived = counted.where((F.col("batch") == batch) if batch else "batch = 0 or batch is null")
        token_rollups.commit_batch(rollup, f"documents-{batch}", token_rollups.changes(added=arrived))
        if batch == BATCHES // 2:
            token_rollups.fold_batches(spark, rollup)
    return token_rollups.read_totals(spark, rollup)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without one fold of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id in its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned without one fold of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(fold("doc_id", 3) != 1))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    table = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbour_search.nearest_neighbours(table, table.where("vec_id % 100 = 0"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near copies and the group that they form."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to earlier copies of its passages, and a digest of the rest."""
    left = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return left.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the dataset's manifest, and whether its proof notices lost line breaks.

    The texts of about half the documents, chosen by a checksum of their id, are read again
    without line breaks; those that had any no longer lead to the manifest's root.
    """
    docs = read_table(spark, data_dir, "documents")
    digest = lambda text: manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    changed = F.when(fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf_now"), digest(changed).alias("leaf_read"))
    proofs = manifest.prove_rows(rows, F.col("leaf_now"), run_folder(spark, "manifest"), keep=["leaf_read"])
    return (proofs.withColumn("folded_root", manifest.fold("leaf_read"))
            .select("doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def share_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of conversations that begin like the first one of their hundred.

    Each takes its first turns, up to five as a checksum of its id says, from the conversation whose id
    is the next lower multiple of 100, as happens where many conversations start from one template.
    """
    own = conversation_trie.gather_turns(read_table(spark, data_dir, "conversations"))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 6
    first = own.where("conv_id % 100 = 0").select(F.col("conv_id").alias("template"), F.slice("turns", 1, 5).alias("opening"))
    rest = F.slice("turns", taken.cast("int") + 1, F.greatest(F.size("turns"), F.lit(1)))
    opening = F.coalesce(F.slice("opening", F.lit(1), taken.cast("int")), F.slice("turns", 1, 0))
    rebuilt = (own.join(first, F.col("conv_id") - F.col("conv_id") % 100 == F.col("template"), "left")
               .select("conv_id", F.concat(opening, rest).alias("turns")))
    return conversation_trie.prefix_trie(rebuilt, run_folder(spark, "conversation-trie"))


def remove_copied_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to passages copied from earlier documents, and a digest of the rest."""
    left = relative_parse.remove_copies(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
