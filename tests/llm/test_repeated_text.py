"""Removal of repeated text against a search through all windows."""

import os

import numpy as np

from flightlake.llm.repeated_text import LENGTH, remove_repeats


def plain_removal(rows):
    """Removed runs and kept bytes per id, from the first place of every window."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - LENGTH + 1):
            window = body[i:i + LENGTH]
            if window in seen:
                gone[i:i + LENGTH] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0, append=0)).reshape(-1, 2)
        out[doc_id] = [tuple(e) for e in edges.tolist()], bytes(b for b, g in zip(body, gone) if not g)
    return out


def found(docs):
    rows = remove_repeats(docs).collect()
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed) for r in rows)
    return {r.doc_id: ([tuple(s) for s in r.removed], bytes(r.kept)) for r in rows}


def test_made_up_passages(spark):
    rng = np.random.default_rng(6)
    text = lambda n: "".join(rng.choice(list("abcdé "), n))
    shared = [text(n) for n in (60, 98, 99, 100, 101, 130, 170, 400, 3000)]
    rows = [(1000 - i, text(int(rng.integers(0, 300))) + str(rng.choice(shared)) + text(int(rng.integers(0, 200)))
             + str(rng.choice(shared))) for i in range(300)]
    rows += [(2000, None), (2001, ""), (2002, "a" * 5000), (2003, "ab" * 60), (2004, "a" * 150), (2005, "x" * 99),
             (2006, rows[5][1]), (-7, rows[5][1][20:])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    want = plain_removal(rows)
    assert found(docs.repartition(7)) == want
    assert found(docs.coalesce(1)) == want
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    assert found(docs) == want
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found(docs.limit(0)) == {}
    extra = docs.selectExpr("cast(null as long) doc_id", "text").where("length(text) > 2000").limit(2)
    assert [r.removed for r in remove_repeats(extra).collect()] == [[], []]


def test_copies_of_a_row_count_as_one_document(spark):
    rng = np.random.default_rng(8)
    text = lambda n: "".join(rng.choice(list("abcdé "), n))
    shared = text(400)
    # Made up: passages cut at different places share anchors, so windows must be compared too.
    rows = [(i, text(150) + shared[int(rng.integers(0, 200)):int(rng.integers(210, 400))] + text(150)) for i in range(60)]
    rows += [(100, text(500)), (101, "ab" * 200)]
    want = plain_removal(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    twice = docs.union(docs)
    for dealt in (twice.coalesce(1), twice.repartition(5), twice.repartition(3, "doc_id")):
        got = remove_repeats(dealt).collect()
        assert len(got) == 2 * len(rows)
        assert all(([tuple(s) for s in r.removed], bytes(r.kept)) == want[r.doc_id] for r in got)
    assert want[100][1] == rows[60][1].encode()


def test_texts_longer_than_a_portion_can_number(monkeypatch):
    """Parts of a long text find the same places as the whole text."""
    from flightlake.llm import repeated_text
    rng = np.random.default_rng(2)
    body = rng.integers(97, 123, 5000).astype(np.uint8)
    offsets = np.array([0, 50, 4000, 5000])
    windows = lambda found: {(int(a), int(t), int(s) + i) for a, _, t, s, n, _ in zip(*found) for i in range(n)}
    # the lowest bits of an anchor's rank hold its place, so the whole is hashed with as many bits
    monkeypatch.setattr(repeated_text, "PLACE_BITS", 13)
    whole = {w[1:] for w in windows(repeated_text.phrases(body, offsets))}
    monkeypatch.setattr(repeated_text, "PLACE_BITS", 9)
    monkeypatch.setattr(repeated_text, "PORTION", 256)
    parts = {w[1:] for w in windows(repeated_text.phrases(body, offsets))}
    assert parts == whole == {(t, i) for t, n in enumerate((50, 3950, 1000)) for i in range(n - LENGTH + 1)}


def test_sample_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    assert found(docs) == plain_removal([(r.doc_id, r.text) for r in docs.collect()])
