"""Removal of copied words against a search through all windows."""

import os
import re
from hashlib import sha256

import numpy as np

from flightlake.llm import queries
from flightlake.llm.relative_parse import WINDOW, remove_copies


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_removal(rows):
    """(id, words, removed words, kept text) of each row, from the smallest id that has each window."""
    texts, first = [(doc_id, words_of(text)) for doc_id, text in rows], {}
    for doc_id, words in texts:
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            first[window] = min(doc_id, first.get(window, doc_id))
    out = []
    for doc_id, words in texts:
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - WINDOW + 1):
            if first[tuple(words[i:i + WINDOW])] < doc_id:
                gone[i:i + WINDOW] = True
        out.append((doc_id, len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out)


def found(docs, texts):
    rows = remove_copies(docs).collect()
    for r in rows:
        for f in r.factors:
            own = {tuple(words_of(t)[f.start:f.start + f.words]) for t in texts[r.doc_id]}
            there = {tuple(words_of(t)[f.source_start:f.source_start + f.words]) for t in texts[f.source]}
            assert f.source < r.doc_id and f.words >= WINDOW and own & there
    return sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in rows)


def made_up_rows():
    rng = np.random.default_rng(4)
    vocabulary = ["a", "bé", "ccc", "d.", "日本", "fffffffffff"]
    text = lambda n: "".join(str(rng.choice(vocabulary)) + str(rng.choice([" ", "\n", " \t "])) for _ in range(n))
    shared = [text(n) for n in (12, 13, 14, 20, 60, 400)]
    rows = [(500 - i, text(int(rng.integers(0, 30))) + str(rng.choice(shared)) + text(int(rng.integers(0, 20))) + str(rng.choice(shared)))
            for i in range(250)]
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "spam " * 3000), (904, "spam " * 12), (905, "spam " * 40 + "a"),
                   (-3, rows[7][1][9:]), (rows[9][0], rows[8][1]), (rows[9][0], rows[9][1]), (906, "x y z " * 20)]


def test_made_up_passages(spark):
    rows = made_up_rows()
    want, texts = plain_removal(rows), {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, []).append(text)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept string, start int")
    assert found(docs.repartition(7), texts) == want
    assert found(docs.coalesce(1), texts) == want
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert found(docs, texts) == want
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found(docs.limit(0), texts) == []


def test_rows_without_id_stay_whole(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (5, "a b " * 20)], "doc_id long, text string")
    assert [r.n_removed for r in remove_copies(docs).collect()] == [0, 0, 0]


def test_portions_of_long_texts(spark, monkeypatch):
    from flightlake.llm import relative_parse
    rows = made_up_rows()
    monkeypatch.setattr(relative_parse, "PORTION", 50)
    import pyarrow as pa
    small = relative_parse.phrases(relative_parse.Words(pa.array([t for _, t in rows])))
    monkeypatch.undo()
    whole = relative_parse.phrases(relative_parse.Words(pa.array([t for _, t in rows])))
    each = lambda s: sorted((int(a), int(t), int(f) + i) for a, _, t, f, n in zip(*s) for i in range(n))
    assert each(small) == each(whole)


def test_sample_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    got = sorted(tuple(r) for r in queries.remove_copied_words(spark, folder).collect())
    assert got == [(i, n, gone, sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain_removal([tuple(r) for r in docs])]
