"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of each group, in order, are the leaves of a tree in which up to ``ARITY`` neighbours
are hashed into their parent; the groups' roots are the leaves of one more tree.  Only every
few levels are stored.  To prove rows, each aligned subtree between two stored levels is grown
again from its stored lower end, gives every lower node the siblings on its way up, and is
dropped.  Subtrees are small and of one size however many rows a group has, so no task ever
holds a group, and proofs are put together from the top down, one stored level at a time.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.arrow_text import add_columns

ARITY = 3
#: Levels from one stored level to the next; a subtree between them has at most ARITY ** LEVELS nodes below.
LEVELS = 5
SUBTREE = ARITY ** LEVELS

STEPS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
ARROW_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value's length in bytes and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(nodes), ARITY)]


def grow(nodes: list[str], whole: bool) -> list[list[str]]:
    """The levels of a subtree from ``nodes`` up: to a single node if it is a ``whole`` tree, else ``LEVELS`` more."""
    tree = [nodes]
    while len(tree[-1]) > 1 if whole else len(tree) <= LEVELS:
        tree.append(parents(tree[-1]))
    return tree


def siblings(tree: list[list[str]]) -> list[list[dict]]:
    """For each of the lowest nodes, what stands before and after it and its ancestors in their runs."""
    paths: list[list[dict]] = [[] for _ in tree[0]]
    for height, level in enumerate(tree[:-1]):
        steps = []
        for at in range(len(level)):
            first = at - at % ARITY
            steps.append({"before": "".join(level[first:at]), "after": "".join(level[at + 1:first + ARITY])})
        for leaf, path in enumerate(paths):
            path.append(steps[leaf // ARITY ** height])
    return paths


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_order(nodes: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """``nodes`` with their ``position`` in their tree, from 0, and the tree's ``size``; written under ``path``.

    Rows are dealt out by ranges of (tree, order), so that a large tree spreads over many tasks;
    only the number of rows per tree and range is summed across them.
    """
    dealt = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
             .withColumn("row", F.monotonically_increasing_id()))
    dealt = _stored(dealt, os.path.join(path, "dealt")).withColumn("range", F.shiftright("row", 33))
    ranges = dealt.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("tree").alias("range_tree"), F.col("range").alias("range_number"), "first",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(tree).alias("size"))
    same = (F.col("range") == F.col("range_number")) & F.col("tree").eqNullSafe(F.col("range_tree"))
    placed = dealt.join(ranges, same).withColumn("position", F.col("row") - F.col("first") + F.col("start"))
    return _stored(placed.drop("row", "range", "range_tree", "range_number", "first", "start"), os.path.join(path, "level0"))


def _subtrees(level: DataFrame) -> DataFrame:
    """One row per aligned subtree above a stored level, with its members in order."""
    members = F.struct("position", *[c for c in level.columns if c not in ("tree", "size", "position")])
    return (level.groupBy("tree", "size", F.floor(F.col("position") / SUBTREE).alias("subtree"))
            .agg(F.sort_array(F.collect_list(members)).alias("members"))
            .withColumn("nodes", F.col("members.node")))


def _whole(batch: pa.RecordBatch) -> list[bool]:
    return [n <= SUBTREE for n in batch.column("size").to_pylist()]


def _tops(batch: pa.RecordBatch) -> list:
    return [pa.array([grow(nodes, whole)[-1][0] for nodes, whole in zip(batch.column("nodes").to_pylist(), _whole(batch))],
                     pa.string())]


def _paths(batch: pa.RecordBatch) -> list:
    return [pa.array([siblings(grow(nodes, whole)) for nodes, whole in zip(batch.column("nodes").to_pylist(), _whole(batch))],
                     pa.list_(ARROW_STEPS))]


@dataclass
class Forest:
    """The stored levels of one or more trees, lowest first, and the trees' roots."""
    levels: list[DataFrame]
    roots: DataFrame

    def proofs(self) -> DataFrame:
        """The leaves with ``path``, one step of (before, after) for each level up to their tree's root."""
        above = None
        for level in reversed(self.levels):
            rows = add_columns(_subtrees(level), T.StructType([T.StructField("paths", T.ArrayType(STEPS))]), _paths)
            if above is None:
                rows = rows.withColumn("rest", F.array().cast(STEPS))
            else:
                higher = above.select(F.col("tree").alias("higher_tree"), F.col("position").alias("higher"), F.col("path").alias("rest"))
                rows = rows.join(higher, (F.col("subtree") == F.col("higher"))
                                 & F.col("tree").eqNullSafe(F.col("higher_tree")), "left")
            each = F.explode(F.arrays_zip("members", "paths"))
            above = (rows.select("tree", F.coalesce("rest", F.array().cast(STEPS)).alias("rest"), each.alias("each"))
                     .select("tree", "each.members.*", F.concat("each.paths", "rest").alias("path")))
        return above


def build_forest(nodes: DataFrame, order: Sequence[str], path: str) -> Forest:
    """Builds the trees of ``nodes`` (``tree``, ``node`` and columns that stay with the leaves) under ``path``."""
    levels, roots = [in_order(nodes, order, path)], []
    while True:
        tops = add_columns(_subtrees(levels[-1]), T.StructType([T.StructField("node", T.StringType())]), _tops)
        tops = _stored(tops.select("tree", "node", F.col("size").alias("below"), F.col("subtree").alias("position")),
                       os.path.join(path, f"level{len(levels)}"))
        roots.append(tops.where(F.col("below") <= SUBTREE).select("tree", "node"))
        higher = (tops.where(F.col("below") > SUBTREE)
                  .select("tree", "node", F.ceil(F.col("below") / SUBTREE).alias("size"), "position"))
        if higher.isEmpty():
            break
        levels.append(higher)
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return Forest(levels, every)


def prove_rows(docs: DataFrame, leaf: Column, folder: str, *, id_column: str = "doc_id", group_column: str = "source",
               keep: Sequence[str] = ()) -> DataFrame:
    """Every row's ``leaf``, its group's ``subroot``, the ``root`` of all rows and the ``path`` between them.

    ``path`` has one step for each level from the leaf to the root, with the digests that stand
    before and after the node in its run, joined.  Rows are ordered by id, null first, and groups
    by name, null first; rows that share an id are ordered by their digest.  ``keep`` names
    columns to pass on.  The manifest's tables are written to the new folder ``folder``.  An
    empty table has no root and gives no rows.
    """
    kept = F.struct(F.lit(0).alias("nothing"), *[F.col(c) for c in keep]).alias("kept")
    leaves = docs.select(F.col(group_column).cast("string").alias("tree"), F.col(id_column).alias("id"), leaf.alias("node"), kept)
    leaves = _stored(leaves, os.path.join(folder, "leaves"))
    groups = build_forest(leaves, ["id", "node"], os.path.join(folder, "groups"))
    top = build_forest(groups.roots.select(F.lit("all").alias("tree"), F.col("tree").alias("group"), "node"), ["group"],
                       os.path.join(folder, "top"))
    above = top.proofs().select("group", F.col("node").alias("subroot"), F.col("path").alias("rest"),
                                top.roots.select("node").scalar().alias("root"))
    return (groups.proofs().join(above, F.col("tree").eqNullSafe(F.col("group")))
            .select(F.col("id").alias(id_column), F.col("node").alias("leaf"), "subroot", "root",
                    F.concat("path", "rest").alias("path"), *[F.col(f"kept.`{c}`") for c in keep]))


def proof_digest(path: str = "path") -> Column:
    """Digest of all siblings on a path, from the leaf's run to the root's children."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: str, path: str = "path") -> Column:
    """The root that a leaf and its path lead to; the row is as it was if that is the manifest's root."""
    return F.aggregate(path, F.col(leaf), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
