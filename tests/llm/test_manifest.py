"""The dataset manifest against a tree that is built whole from a list of rows."""

import os
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from flightlake.llm import manifest, queries


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def plain_tree(nodes):
    """The root, and for every leaf its siblings as (before, after) by level."""
    places, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            first = at // 3 * 3
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        nodes = [digest(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        places = [at // 3 for at in places]
    return nodes[0], paths


def plain_manifest(rows):
    """Digest columns by id, from rows of (doc_id, source, lang, n_chars, text)."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf_of(r) for r in groups[s]]) for s in names}
    root, tops = plain_tree([trees[s][0] for s in names])
    out = {}
    for s, top in zip(names, tops):
        for row, path in zip(groups[s], trees[s][1]):
            changed = row[4].replace("\n", "") if row[4] is not None and crc32(str(row[0]).encode()) % 2 == 0 else row[4]
            node = leaf_of((*row[:4], changed))
            for before, after in path + top:
                node = digest([before, node, after])
            out[row[0]] = (leaf_of(row), trees[s][0], root, digest(b + a for b, a in path + top), node, node == root)
    return out


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def check(spark, rows, folder):
    os.makedirs(folder)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    got = queries.prove_documents(spark, str(folder)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_manifest(rows) if rows else not got
    assert len(got) == len(rows)


def test_trees_of_all_shapes(spark, tmp_path):
    rows = [(i, s, "en", i % 7 or None, f"é{i}\n" * (i % 3) if i % 11 else None)
            for i, s in enumerate(s for s, n in (("big", 800), ("é", 4), ("z", 3), (None, 10), ("", 1), ("Z", 28)) for _ in range(n))]
    check(spark, rows, tmp_path / "many")
    check(spark, rows[:1], tmp_path / "one")
    check(spark, rows[:7], tmp_path / "one_source")
    check(spark, [], tmp_path / "none")


def test_trees_with_several_stored_levels(spark, tmp_path):
    n = manifest.SUBTREE ** 2 + 5
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    got = manifest.prove_rows(docs, manifest.row_digest(F.col("doc_id")), str(tmp_path / "deep"))
    root, paths = plain_tree([leaf_of([i]) for i in range(n)])
    found = {r.doc_id: (r.root, [tuple(s) for s in r.path]) for r in got.where("doc_id % 1000 = 0 or doc_id > 59040").collect()}
    assert len(found) > 60 and all(found[i] == (root, paths[i]) for i in found)


def test_repeated_and_nameless_rows(spark, tmp_path):
    rows = [(1, "a", None, 1, "x"), (1, "a", None, 1, "x"), (1, "a", None, 2, "y"), (None, "a", None, 3, "z"), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit("n")).withColumn("tree", F.lit("t"))
    proofs = manifest.prove_rows(docs, manifest.row_digest(F.col("text")), str(tmp_path / "m"), keep=["node", "tree"])
    got = proofs.withColumn("folded", manifest.fold("leaf")).collect()
    assert len(got) == 5 and all(r.folded == r.root and (r.node, r.tree) == ("n", "t") for r in got)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_sample_documents(spark, data_root, size):
    docs = spark.read.parquet(os.path.join(data_root, size, "documents.parquet"))
    want = plain_manifest([tuple(r) for r in docs.select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()])
    got = queries.prove_documents(spark, os.path.join(data_root, size)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
