"""The prefix trie against one that is built from dictionaries of whole prefixes."""

import os
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from flightlake.llm import conversation_trie, queries


def plain_trie(conversations):
    """Rows of the trie from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children, below = {}, {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        under = [below[c] for c in children.get(node, [])]
        below[node] = (sum(u[0] for u in under) or 1, own + sum(u[1] for u in under))
    ends = {node: sorted(c for c in ids if len(conversations[c]) == len(node)) for node, ids in members.items()}
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children.get(node, [])), *below[node],
                   sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, ids in members.items())


def rows_of(found):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found.collect())


def table(spark, conversations):
    # Made up for the test: chat turns of a few letters.
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_made_up_conversations(spark, tmp_path, batch):
    rng = np.random.default_rng(batch)
    talk = lambda: [("ab"[i % 2], "xyé"[int(rng.integers(0, 3))] * int(rng.integers(1, 3))) for i in range(int(rng.integers(1, 7)))]
    conversations = {int(c): talk() for c in rng.permutation(400) - 50}
    conversations |= {1000 + i: [("a", "x"), ("b", "y")] for i in range(200)} | {2000: [("a", "x")] * 300, 2001: [("a", "x")] * 299}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = conversation_trie.gather_turns(table(spark, conversations).repartition(5))
        assert rows_of(conversation_trie.prefix_trie(turns, str(tmp_path / "trie"))) == plain_trie(conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark, tmp_path):
    rows = [(1, None, None, "x"), (1, 3, "a", None), (2, 1, "", "x"), (None, 1, "a", "x"), (3, 1, "a", "x"), (3, 1, "a", "x")]
    odd = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'k' as key", "1 as shard")
    found = conversation_trie.prefix_trie(conversation_trie.gather_turns(odd), str(tmp_path / "odd"))
    assert rows_of(found) == plain_trie({1: [("", "x"), ("a", "")], 2: [("", "x")], 3: [("a", "x"), ("a", "x")]})
    nothing = conversation_trie.gather_turns(odd.limit(0))
    assert rows_of(conversation_trie.prefix_trie(nothing, str(tmp_path / "none"))) == []


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_sample_conversations(spark, data_root, size):
    own = {}
    for r in spark.read.parquet(os.path.join(data_root, size, "conversations.parquet")).orderBy("conv_id", "turn").collect():
        own.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    taken = {c: crc32(str(c).encode()) % 6 for c in own}
    rebuilt = {c: own.get(c - c % 100, [])[:taken[c]] + turns[taken[c]:] for c, turns in own.items()}
    assert rows_of(queries.share_beginnings(spark, os.path.join(data_root, size))) == plain_trie(rebuilt)
