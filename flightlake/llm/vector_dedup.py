"""Groups of near-duplicate embeddings, by counting collisions of one-dimensional projections.

Equal vectors are merged first.  Each vector is then filed in several tables under the projections on
which it stands out most, among all axes of a few random rotations.  Close vectors mostly stand out on
the same ones; others rarely do, and more rotations are combined as the table grows, so that files stay
small.  The number of tables is set so that a pair at the threshold shares one with the wanted recall.
Within a file, two vectors collide on a projection if one lies in a window centred on the other.  Only
pairs with enough collisions are compared by cosine.  A pair that shares several tables is judged in the
first of them alone.  Files of any size are cut into blocks whose pairs go to separate tasks, and what
leaves a task is one row per vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, comb, erf, log, log1p, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.components import connected_components
from flightlake.llm.vectors import matrix, unit_rows, usable
from flightlake.session import shared_root

#: Vectors that a file should hold at most, if they point in all directions alike.
FILE = 1024
#: Made-up pairs from which the tables' recall is worked out.
PAIRS = 20_000
PROJECTIONS = 32
#: Steps of a projection per standard deviation; eight bits then hold five deviations either way.
STEPS = 20
RECALL = 0.9999
#: Vectors of one file that are compared in one task.
BLOCK = 2048
#: Rows of the list of oversize files up to which it is broadcast.
BROADCAST_FILES = 100_000


def collision_rule(cosine: float) -> tuple[int, int]:
    """Half the window in steps, and the fewest collisions at which a pair is compared.

    For unit vectors at the threshold, one projection differs by a normal deviate; the window
    reaches to one deviation, and the count keeps ``RECALL`` of such pairs.
    """
    hit = erf(1 / sqrt(2))
    chance = [comb(PROJECTIONS, k) * hit ** k * (1 - hit) ** (PROJECTIONS - k) for k in range(PROJECTIONS + 1)]
    least = max(k for k in range(PROJECTIONS + 1) if sum(chance[k:]) >= RECALL)
    return int(np.ceil(sqrt(2 - 2 * cosine) * STEPS)) + 1, least


def projections(units: np.ndarray, many: int, seed: int) -> np.ndarray:
    """Projections on fixed random directions, in standard deviations of random unit vectors."""
    size = units.shape[1]
    return units @ np.random.default_rng([seed, size]).normal(size=(size, many))


def most_outstanding(units: np.ndarray, table: int, rotation: int) -> np.ndarray:
    """The number of the axis, with its sign, on which each vector stands out most in a fixed random rotation."""
    size = units.shape[1]
    turned = units @ np.linalg.qr(np.random.default_rng([1, size, table, rotation]).normal(size=(size, size)))[0]
    axis = np.abs(turned).argmax(axis=1)
    return 2 * axis + (turned[np.arange(len(axis)), axis] > 0)


@lru_cache
def table_plan(size: int, cosine: float, rows: int) -> tuple[int, int]:
    """How many tables to file vectors of one length in, and how many rotations make up a key."""
    rotations = 1
    while rows / (2 * size) ** rotations > FILE:
        rotations += 1
    if size == 1 or cosine >= 1:
        return 1, rotations
    first, other = np.random.default_rng(5).normal(size=(2, PAIRS, size))
    first = unit_rows(first)
    aside = unit_rows(other - (other * first).sum(axis=1, keepdims=True) * first)
    second = cosine * first + sqrt(1 - cosine ** 2) * aside
    together = max(1, (most_outstanding(first, 0, 0) == most_outstanding(second, 0, 0)).sum()) / PAIRS
    return ceil(log(1 - RECALL) / log1p(-together ** rotations)) if together < 1 else 1, rotations


def file_keys(units: np.ndarray, tables: int, rotations: int) -> np.ndarray:
    """For each vector and table, a number for the axes on which it stands out."""
    keys = np.full((len(units), tables), units.shape[1], np.int64)
    for table in range(tables):
        for rotation in range(rotations):
            keys[:, table] = keys[:, table] * (2 * units.shape[1] + 1) + most_outstanding(units, table, rotation)
    return keys


def links_between(units: np.ndarray, table: int, rotations: int, left: np.ndarray, right: np.ndarray,
                  cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked pairs, one from ``left`` and a later one from ``right``, that no earlier table shares."""
    window, least = collision_rule(cosine)
    marks = np.round(projections(units, PROJECTIONS, 4) * STEPS).astype(np.int64).astype(np.uint8)
    counts = np.zeros((len(left), len(right)), np.uint8)
    for mark in marks.T:
        counts += (mark[left][:, None] + np.uint8(window) - mark[right]) <= np.uint8(2 * window)
    a, b = np.nonzero(counts >= least)
    a, b = left[a], right[b]
    keep = a < b
    a, b = a[keep], b[keep]
    for at in range(0, len(a), BLOCK * 8):
        part = slice(at, at + BLOCK * 8)
        keep[at:at + BLOCK * 8][:len(a[part])] = np.einsum("ij,ij->i", units[a[part]], units[b[part]]) >= cosine
    keep = keep[:len(a)]
    a, b = a[keep], b[keep]
    if len(a) and table:
        some, places = np.unique(np.append(a, b), return_inverse=True)
        keys = file_keys(units[some], table, rotations)
        new = np.ones(len(a), bool)
        for column in keys.T:
            new &= column[places[:len(a)]] != column[places[len(a):]]
        a, b = a[new], b[new]
    return a, b


def lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the lowest place that links reach."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == before).all():
            return low


def near_duplicate_vectors(table: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding",
                           cosine: float = 0.9) -> DataFrame:
    """Per vector its id, ``n_links`` (other vectors with at least this cosine), ``component_id``
    (the smallest id that links reach) and ``kept`` (whether that is its own).

    Null vectors, zero vectors and those with null or non-finite components link with nothing, nor
    do vectors of different lengths.  Repeated rows are vectors of their own.  Other columns are
    dropped; an empty table gives no rows.
    """
    shared_root(table.sparkSession)
    rows = table.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    id_type, vector_type = (rows.schema[c].dataType for c in rows.columns)
    size = rows.count()
    distinct = (rows.where(usable("vector")).groupBy("vector")
                .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("first_id is not null"))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            for length in np.unique(sizes):
                part = batch.filter(pa.array(sizes == length))
                keys = file_keys(unit_rows(matrix(part.column(0))), *table_plan(int(length), cosine, size))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                                                 names=["vector", "first_id", "copies", "keys"])

    filed = distinct.mapInArrow(file, T.StructType([
        T.StructField("vector", vector_type), T.StructField("first_id", id_type), T.StructField("copies", T.LongType()),
        T.StructField("keys", T.ArrayType(T.LongType()))])).checkpoint()
    large = (filed.select(F.posexplode("keys").alias("place", "key")).groupBy("place", "key").count()
             .where(F.col("count") > BLOCK).select("place", "key", F.ceil(F.col("count") / BLOCK).alias("blocks")).checkpoint())
    if large.count() <= BROADCAST_FILES:
        large = F.broadcast(large)
    own, other = F.pmod(F.xxhash64("first_id"), F.col("blocks")), F.col("other")
    files = (filed.select("*", F.posexplode("keys").alias("place", "key")).join(large, ["place", "key"], "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .groupBy("place", "key", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
             .agg(F.collect_list(F.struct("first_id", "copies", own.alias("block"), "vector")).alias("members"))
             .where(F.size("members") > 1).select("place", "low", "high", "members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                place, low, high = (batch.column(i)[at].as_py() for i in range(3))
                ids, copies, block, vector = batch.column(3)[at].values.flatten()
                units, block = unit_rows(matrix(vector)), block.to_numpy()
                order = np.argsort(block, kind="stable")
                first, second = (np.flatnonzero(block[order] == x) for x in (low, high))
                a, b = links_between(units[order], place, table_plan(units.shape[1], cosine, size)[1], first, second, cosine)
                if len(a):
                    weight = copies.to_numpy()[order]
                    n = len(order)
                    links = np.bincount(a, weight[b], n) + np.bincount(b, weight[a], n)
                    some = np.flatnonzero(links)
                    ids = ids.take(pa.array(order))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(some)), pa.array(links[some].astype(np.int64)),
                         ids.take(pa.array(lowest_reachable(n, a, b)[some]))], names=["first_id", "links", "near_id"])

    linked = files.mapInArrow(link, T.StructType([
        T.StructField("first_id", id_type), T.StructField("links", T.LongType()), T.StructField("near_id", id_type)])).checkpoint()
    groups = connected_components(linked.select("first_id", "near_id"))
    found = (filed.select("vector", "first_id", "copies")
             .join(linked.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left")
             .join(groups, F.col("first_id") == F.col("node"), "left")
             .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(found, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
