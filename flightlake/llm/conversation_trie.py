"""The trie of all conversation prefixes: who shares a beginning, and how many characters sharing saves.

Conversations are sorted by the digests of their turns, so that those with a common beginning
stand together, and every batch of the sorted rows is a shard.  A shard's trie is held as
balanced parentheses: a node opens where its first conversation begins to need it and closes
where the last has ended.  The closing parenthesis is found through blocks of minima of the
running excess.  It delimits the subtree, in which counts of ``()`` pairs give the leaves and
running sums the savings.

Only nodes on a shard's first or last path can continue in another shard.  These spines are
short; they are merged by the digest of their prefix, and what several shards have counted of
one node is set right along the path on which the shards meet.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGEST = 16
#: Places whose lowest excess is kept together.
BLOCK = 16
NOBODY = sha256(b"").hexdigest()

NODES = ("shard long, key binary, parent_key binary, meets boolean, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, chars long, childless long, ends string")


def gather_turns(conversations: DataFrame, *, id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text") -> DataFrame:
    """``conv_id`` and ``turns``, the (digest, chars) of its turns in order, null first.

    Null roles and texts are empty.  Turns with one number are ordered by their digest.  Rows
    without conversation are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)), 1, DIGEST)
    turn = F.struct(F.col(turn_column).alias("turn"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    found = (conversations.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["chars"].alias("chars"))).alias("turns"))


def shared_lengths(digests: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each conversation, how many turns it begins with that the one before begins with too."""
    sizes = np.diff(firsts)
    both = np.minimum(sizes, np.append(0, sizes[:-1]))
    each = np.repeat(np.arange(len(sizes)), both)
    at = np.arange(len(each)) - np.repeat(np.cumsum(both) - both, both)
    same = (digests[firsts[each] + at] == digests[firsts[each - 1] + at]).all(axis=1)
    out = both.copy()
    np.minimum.at(out, each[~same], at[~same])
    return out


def next_at_most(levels: list[np.ndarray], after: np.ndarray, most: np.ndarray, height: int = 0) -> np.ndarray:
    """For each place, the next one whose excess is at most ``most``.

    It is looked for in the same block, and else in the next block whose minimum is low enough,
    which is found in the same way one level up.
    """
    blocks = levels[height].reshape(-1, BLOCK)
    own = after // BLOCK
    fits = (blocks[own] <= most[:, None]) & (np.arange(BLOCK) > (after % BLOCK)[:, None])
    place = own * BLOCK + fits.argmax(axis=1)
    if len(far := np.flatnonzero(~fits.any(axis=1))):
        later = next_at_most(levels, own[far], most[far], height + 1)
        place[far] = later * BLOCK + (blocks[later] <= most[far, None]).argmax(axis=1)
    return place


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The closing parenthesis of each opening one."""
    levels, low = [], excess
    while True:
        levels.append(np.append(low, np.full(-len(low) % BLOCK, np.iinfo(low.dtype).max, low.dtype)))
        if len(levels[-1]) == BLOCK:
            return next_at_most(levels, opens, excess[opens] - 1)
        low = levels[-1].reshape(-1, BLOCK).min(axis=1)


def prefix_keys(turns: np.ndarray) -> list[bytes]:
    """A digest of every prefix of a path, from the empty one on."""
    running = blake2b(digest_size=DIGEST)
    keys = [running.digest()]
    for turn in turns:
        running.update(turn.tobytes())
        keys.append(running.digest())
    return keys


def encode_shard(shard: int, ids: np.ndarray, digests: np.ndarray, chars: np.ndarray, firsts: np.ndarray) -> pa.RecordBatch:
    """The trie nodes of sorted conversations, whose turns begin at ``firsts``."""
    n, sizes = len(ids), np.diff(firsts)
    shared = shared_lengths(digests, firsts)
    opened, closed = sizes - shared, np.append(0, sizes[:-1]) - shared
    opened[0] += 1  # the root
    counts = np.append(np.column_stack([closed, opened]).ravel(), sizes[-1] + 1)
    signs = np.where(np.arange(len(counts)) % 2, 1, -1)
    steps, conv_at = np.repeat(signs, counts), np.repeat(np.arange(len(counts)) // 2, counts)
    excess = np.cumsum(steps)
    opens = np.flatnonzero(steps > 0)
    closes = find_close(excess, opens)

    depth, first, last = excess[opens] - 1, conv_at[opens], conv_at[closes]
    members = last - first
    length = np.where(depth > 0, np.append(chars, 0)[firsts[first] + depth - 1], 0)
    pairs = np.append(0, np.cumsum((steps > 0) & (np.append(steps[1:], 1) < 0)))
    leaves = pairs[closes] - pairs[opens]
    savings = np.zeros(len(steps) + 1, np.int64)
    savings[opens + 1] = (members - 1) * length
    savings = np.cumsum(savings)
    saved = savings[closes] - savings[opens]
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.column_stack([first, last]).ravel())[::2]

    number = np.arange(len(opens))
    by_depth = np.lexsort((number, depth))
    places = depth[by_depth] * len(opens) + by_depth
    latest = lambda level, upto: by_depth[np.searchsorted(places, level * len(opens) + upto, "right") - 1]
    parent = latest(np.maximum(depth - 1, 0), number)
    children = np.bincount(parent[1:], minlength=len(opens))
    ending = latest(sizes, np.cumsum(opened) - 1)

    keys: list[bytes | None] = [None] * len(opens)
    meets = first == 0
    for on_path, conv in ((meets, 0), (last == n, n - 1)):
        path = prefix_keys(digests[firsts[conv]:firsts[conv + 1]])
        for node in np.flatnonzero(on_path):
            keys[node] = path[depth[node]]
    ends: list[str | None] = [None if key else NOBODY for key in keys]
    turn = np.flatnonzero(np.append(True, ending[1:] != ending[:-1]))
    for a, b in zip(turn, np.append(turn[1:], n)):
        text = ",".join(map(str, ids[a:b].tolist()))
        ends[ending[a]] = text if keys[ending[a]] else sha256(text.encode()).hexdigest()
    above = [keys[p] if d else None for p, d in zip(parent.tolist(), depth.tolist())]
    columns = [np.full(len(opens), shard), pa.array(keys, pa.binary()), pa.array(above, pa.binary()), meets, depth, smallest,
               pa.array(smallest[parent], mask=depth == 0), members, children, leaves, saved, length, (children == 0).astype(np.int64), ends]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                      names=[c.split()[0] for c in NODES.split(", ")])


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            turns = batch.column("digests")
            digests = np.frombuffer(b"".join(turns.flatten().to_pylist()), np.uint64).reshape(-1, DIGEST // 8)
            yield encode_shard(batch.column("row")[0].as_py(), batch.column("conv_id").to_numpy(), digests,
                               batch.column("chars").flatten().to_numpy(), np.append(0, np.cumsum(turns.value_lengths().to_numpy())))


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's lists of ids, which come in order; no list is held longer than its row."""
    key, running = None, None
    for batch in batches:
        found = []
        for new, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if new != key:
                if running:
                    found.append((key, running.hexdigest()))
                key, running = new, sha256(text.encode())
            else:
                running.update(f",{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())],
                                         names=["key", "ends_sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([running.hexdigest()])], names=["key", "ends_sha256"])


def merge_spines(spine: DataFrame) -> DataFrame:
    """One row per node on the shards' first and last paths, with the sums of all shards set right.

    Of a node in k shards, k - 1 shards count its text as needed once too often, and a shard in
    which it has no children takes it for a leaf.  These errors are also in the sums of the nodes above
    it.  All of them lie on the first path of the last shard that has the node, so the corrections
    are summed up along that path.
    """
    total = lambda c: F.sum(c).alias(c)
    merged = spine.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.count(F.lit(1)).alias("shards"), F.max("shard").alias("last_shard"), F.min("depth").alias("depth"),
        F.min("parent_key").alias("parent_key"), F.min("chars").alias("chars"),
        (F.min("childless") - F.sum("childless")).alias("leaf_error"))
    errors = merged.select("key", "last_shard", "leaf_error", ((F.col("shards") - 1) * F.col("chars")).alias("saved_error"))
    below = Window.partitionBy("shard").orderBy(F.desc("depth"))
    here = lambda c: F.sum(F.when(F.col("shard") == F.col("last_shard"), F.col(c)).otherwise(0)).over(below).alias(c)
    errors = (spine.where("meets").select("key", "shard", "depth").join(errors, "key")
              .select("key", here("leaf_error"), here("saved_error"))
              .groupBy("key").agg(total("leaf_error"), total("saved_error")))
    repeated = (merged.where("shards > 1").groupBy(F.col("parent_key").alias("key")).agg(F.sum(F.col("shards") - 1).alias("repeated"))
                .where("key is not null"))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    ends = (spine.where("ends is not null").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
            .mapInArrow(digest_ends, "key binary, ends_sha256 string"))
    none = F.lit(0)
    return (merged.drop("leaf_error").join(errors, "key", "left").join(repeated, "key", "left").join(parents, "parent_key", "left")
            .join(ends, "key", "left")
            .select("key", "conv_id", "depth", "parent_conv_id", "n_convs",
                    (F.col("n_children") - F.coalesce("repeated", none)).alias("n_children"),
                    (F.col("n_leaves") + F.coalesce("leaf_error", none)).alias("n_leaves"),
                    (F.col("saved_tokens") + F.coalesce("saved_error", none)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256")))


def prefix_trie(gathered: DataFrame, folder: str) -> DataFrame:
    """One row per distinct prefix of the conversations in ``gathered`` (``conv_id``, ``turns``).

    ``conv_id`` is the smallest one that begins so, ``parent_conv_id`` that of the prefix one turn
    shorter; ``n_convs`` counts the conversations, ``n_children`` the prefixes one turn longer, ``n_leaves``
    those below that go no further, ``saved_tokens`` the characters that the subtree's nodes need not
    repeat, and ``ends_sha256`` digests the ids that end here.  The empty prefix is a node of its own.  Ids must be
    unique.  Tables are written to the new folder ``folder``.  No conversations give no rows.
    """
    spark = gathered.sparkSession
    order = ["digests", "conv_id"]
    dealt = (gathered.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.chars").alias("chars"))
             .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()))
    path = os.path.join(folder, "nodes")
    dealt.mapInArrow(encode, NODES).write.parquet(path)
    nodes = spark.read.schema(NODES).parquet(path)
    spine, inner = nodes.where("key is not null"), nodes.where("key is null")
    merge_spines(spine).write.parquet(merged_path := os.path.join(folder, "spines"))
    merged = spark.read.parquet(merged_path)

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = inner.withColumnRenamed("ends", "ends_sha256")
    # a shard's own copy of its spine names the parents there, so that the root's children don't meet in one task
    names = (spine.select("shard", "key").join(merged.select("key", F.col("conv_id").alias("name")), "key")
             .select("shard", F.col("key").alias("parent_key"), "name"))
    hanging = (inner.where("parent_key is not null").join(names, ["shard", "parent_key"])
               .withColumn("parent_conv_id", F.col("name")))
    return (merged.select(columns).unionByName(hanging.select(columns))
            .unionByName(inner.where("parent_key is null").select(columns)))
