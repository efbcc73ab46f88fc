"""The queries over a data folder against plain versions of their digests, counts and folds."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from flightlake.llm import queries
from tests.llm.test_repeated_text import plain_removal


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


@pytest.fixture(scope="module")
def ids(docs):
    """Token ids of each document."""
    tok = Tokenizer.from_file(queries.vocabulary_path())
    return {r.doc_id: tok.encode(r.text or "", add_special_tokens=False).ids for r in docs}


def test_packed_pieces_hold_all_ids(spark, folder, ids):
    pieces = defaultdict(list)
    for r in queries.pack_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
    assert set(pieces) == set(ids)
    for doc_id, parts in pieces.items():
        whole = np.array([*ids[doc_id], 2], "<u4")
        at = 0
        for r in sorted(parts, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(whole) and r.ids_crc32 == crc32(whole[at:at + r.length].tobytes())
            at += r.length
        assert at == len(whole)


def test_token_totals(spark, folder, docs, ids):
    want, count = Counter(), Counter()
    for r in docs:
        want[r.source, r.lang] += len(ids[r.doc_id])
        count[r.source, r.lang] += 1
    got = queries.token_totals(spark, folder).collect()
    assert {(r.source, r.lang): (r.docs, r.tokens) for r in got} == {k: (count[k], want[k]) for k in want}
    assert {r.tokenizer for r in got} == {queries.VOCABULARY}


def test_mixed_words_come_near_their_targets(spark, folder, docs):
    got = queries.mix_documents(spark, folder).collect()
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs}
    source = {r.doc_id: r.source for r in docs}
    whole, taken, target = Counter(), Counter(), {}
    for r in got:
        whole[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.size == size[r.doc_id] and (r.taken % r.size == 0 if r.size else r.taken == 0) and r.taken <= 3 * r.size
    assert len(got) == len(docs) and all(whole[source[r.doc_id]] == r.source_size for r in got)
    assert abs(sum(taken.values()) - sum(target.values())) < 0.2 * sum(target.values())


def test_secret_digests(spark, folder, docs):
    patterns = {"assign": r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
                "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 8, "access": 16, "hex": 32}
    got = {r.doc_id: r for r in queries.find_secrets(spark, folder).collect()}
    for r in docs:
        spans = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(patterns.items())
                 for m in re.finditer(p, r.text or "") if len(m[1]) >= least[kind]]
        line = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert got[r.doc_id].base_sha256 == sha256(line.encode()).hexdigest()
        assert got[r.doc_id].n_hex == sum(s[2] == "hex" for s in spans)


def test_repeated_text_digests(spark, folder, docs):
    want = plain_removal([(r.doc_id, r.text) for r in docs])
    for r in queries.remove_repeated_text(spark, folder).collect():
        removed, kept = want[r.doc_id]
        assert (r.n_removed, r.n_spans, r.kept_sha256) == (sum(b - a for a, b in removed), len(removed), sha256(kept).hexdigest())


def test_folds_of_learned_queries(spark, folder, docs):
    scored = queries.score_documents(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in scored} == {d.doc_id: crc32(str(d.doc_id).encode()) % 5 == 0 for d in docs}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    named = queries.predict_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in named} == {d.doc_id: crc32(str(d.doc_id).encode()) % 3 == 1 for d in docs}


def test_vector_queries_match_all_pairs(spark, folder):
    rows = [(r.vec_id, np.array(r.embedding, float)) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
    ids, vectors = np.array([i for i, _ in rows]), np.stack([v for _, v in rows])
    found = defaultdict(list)
    for r in queries.nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    for i in ids[ids % 100 == 0]:
        far = np.sqrt(((vectors - vectors[ids == i]) ** 2).sum(axis=1))
        assert found[i] == [int(ids[j]) for j in np.lexsort((ids, far)) if ids[j] != i][:10]
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = dict(zip(ids.tolist(), ((units @ units.T >= 0.9).sum(axis=1) - 1).tolist()))
    got = {r.vec_id: r.n_links for r in queries.near_duplicate_embeddings(spark, folder).collect()}
    assert {i: got[i] for i in links} == links
