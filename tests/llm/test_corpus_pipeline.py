"""Every stage from documents to training sequences on rows without id and on repeated rows."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars long"
PROSE = "the ferry to {0} leaves at dawn and {0} people wait on pier {0} with bags full of {0} apples"


def documents(spark, rows):
    """Made-up documents from (id, text)."""
    return spark.createDataFrame([(i, t, "web", len(t)) for i, t in rows], COLUMNS).repartition(3)


def test_one_row_of_each_group_stays(spark):
    a, b, c, d, e = (" ".join(f"{word}{i}" for i in range(40)) for word in "abcde")
    rows = [(1, a), (1, a), (2, a), (None, a),  # copies with and without id
            (3, b), (3, b),  # delivered twice
            (None, c), (None, c),  # no copy has an id
            (None, d), (4, e)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "source", "n_chars"]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (3, b), (None, c), (None, d), (4, e)])


def test_quality_judges_every_row_by_its_text(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).dropDuplicates(["text"])
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    kept = corpus_pipeline.keep_good_quality(spark, docs.union(docs).union(nameless), folder)
    counts = kept.groupBy("text").agg(F.count("*").alias("n"), F.count("doc_id").alias("named")).collect()
    assert counts and all((r.n, r.named) == (3, 2) for r in counts)


def test_secrets_are_masked_in_every_row(spark):
    secret = "password = 'hT7kQ2mZx9Lw4RvB'"  # made up for the test
    rows = [(1, secret), (1, secret), (None, secret), (None, "plain")]
    found = corpus_pipeline.mask_secrets(spark, documents(spark, rows), "").collect()
    assert Counter(r.doc_id for r in found) == {1: 2, None: 2}
    assert all("hT7kQ2mZx9Lw4RvB" not in r.text and r.n_chars == len(r.text) for r in found)


def test_mix_takes_rows_of_one_id_alike(spark):
    rows = [(i, PROSE.format(i)) for i in range(20)]
    rows += rows[:5] + [(None, "no id at all")] * 3
    found = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix(spark, documents(spark, rows), "").collect())
    assert found == Counter(rows)  # a single source has its share already


def test_stages_leave_other_columns_alone(spark, data_root):
    """Columns named like those that the stages work with come out as they went in."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(30)), "web", 1) for i in range(6)]
    clashing = ("row_key", "secrets", "size", "source_size", "target", "copies", "score", "document", "Quality_of_text")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    docs = docs.select("*", *[F.concat(F.lit(f"{c}-"), "doc_id").alias(c) for c in clashing])
    folder = os.path.join(data_root, "sf0.001")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        assert all(r[c] == f"{c}-{r.doc_id}" for r in out.collect() for c in clashing), name


def test_pack_places_every_row(spark):
    rows = [(1, "one text"), (1, "one text"), (None, "another"), (None, "another")]
    pieces = corpus_pipeline.pack(spark, documents(spark, rows), "").collect()
    whole = {r.doc_id: r.doc_tokens for r in pieces}
    placed = Counter()
    for r in pieces:
        placed[r.doc_id] += r.length
    assert placed == {i: 2 * n for i, n in whole.items()}
