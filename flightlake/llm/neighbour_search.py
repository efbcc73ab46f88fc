"""Nearest neighbours of many query vectors, found along several Hilbert curves.

Vectors are projected to a few dimensions, differently for each curve, shifted, and numbered
along a Hilbert curve, which keeps close points close.  Each curve's numbers are cut into
windows of equal size.  A query looks through its own window and the neighbouring ones on
every curve; distances there are exact, and the best of all windows are merged.  Windows are
stored in blocks of bounded size, which are compared with blocks of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.vectors import matrix, usable
from flightlake.session import shared_root

CURVES, DIMENSIONS, BITS = 6, 6, 8
WINDOWS, REACH = 16, 3
#: A window holds at least about so many vectors, so that small tables are searched whole.
LEAST_WINDOW = 256
BLOCK = 4096


def hilbert_numbers(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of points with whole coordinates below 2 ** ``bits``.

    From the highest bit down, each coordinate's bit decides whether the lower bits of the
    first coordinate are mirrored or swapped with its own, which turns the curve's pieces so that
    they join.  A Gray code over the coordinates then gives the order.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            set_bit = x[i] >> level & 1 == 1
            swap = np.where(set_bit, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_bit, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turned
    number = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            number = number << 1 | row >> level & 1
    return number


def curve_numbers(vectors: np.ndarray, spread: float) -> np.ndarray:
    """Each vector's place on every curve; ``spread`` is the usual size of one component."""
    rng = np.random.default_rng([8, vectors.shape[1]])
    out = []
    for _ in range(CURVES):
        axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(DIMENSIONS, vectors.shape[1]))))[0]
        cells = (vectors @ axes / (spread or 1) + 4 + rng.uniform(0, 1, axes.shape[1])) / 9 * (1 << BITS)
        out.append(hilbert_numbers(np.clip(cells, 0, (1 << BITS) - 1), BITS))
    return np.column_stack(out)


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
            k: int) -> Iterator[tuple]:
    """For each query the ids and exact distances of its ``k`` nearest rows, ties to smaller ids."""
    rough = (rows ** 2).sum(axis=1) - 2 * queries @ rows.T
    slack = 1e-9 * (1 + np.abs(rough).max(initial=0))
    for query, query_id, near in zip(queries, query_ids, rough):
        near = np.where(ids == query_id, np.inf, near)
        border = np.partition(near, k - 1)[k - 1] if len(near) > k else np.inf
        some = np.flatnonzero((near <= border + slack) & (ids != query_id))
        distance = np.sqrt(((rows[some] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[some], distance))[:k]
        yield query_id, ids[some][order], distance[order]


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10, *, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``table`` found for each row of ``queries``, by Euclidean distance.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance in double
    precision.  Rows with a query's own id are not its neighbours; ids are whole numbers.  Rows
    without id or vector, zero vectors and vectors with null or non-finite components take no part,
    nor do vectors of another length than the query's.  Repeated rows count once.
    """
    shared_root(table.sparkSession)
    pick = lambda df: (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
                       .where(F.col("id").isNotNull() & usable("vector")))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = pick(table).agg(F.count(F.lit(1)).alias("n"), F.avg(square / F.size("vector")).alias("square")).first()
    spread, windows = float(np.sqrt(size.square or 0)), max(1, min(WINDOWS, size.n // LEAST_WINDOW))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for length in np.unique(sizes):
                part = batch.filter(pa.array(sizes == length))
                places = curve_numbers(matrix(part.column(1)), spread)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, places.T)], names=schema.names)

    vector = table.schema[vector_column].dataType
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("vector", vector)]
                          + [T.StructField(f"curve{i}", T.LongType()) for i in range(CURVES)])
    numbered = pick(table).mapInArrow(number, schema)
    curves = schema.names[2:]
    cuts = numbered.approxQuantile(curves, [i / windows for i in range(1, windows)], 0.002) if windows > 1 else [[]] * CURVES

    def filed(df: DataFrame) -> DataFrame:
        """One row per vector and curve with its window."""
        place = lambda c, own: sum((F.when(F.col(c) >= cut, 1).otherwise(0) for cut in own), F.lit(0))
        return df.select("id", "vector", F.size("vector").alias("length"),
                         F.posexplode(F.array(*map(place, curves, cuts))).alias("curve", "window"))

    blocks = max(1, -(-size.n // (windows * BLOCK)))
    keys = ["length", "curve", "window"]
    data = (filed(numbered).groupBy(*keys, F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
            .agg(F.collect_list("id").alias("ids"), F.collect_list("vector").alias("rows")).drop("block"))
    first = F.greatest(F.lit(0), F.least(F.col("window") - REACH, F.lit(windows - 2 * REACH - 1)))
    last = F.least(F.lit(windows - 1), first + 2 * REACH)
    asked = pick(queries)
    query_blocks = max(1, -(-asked.count() // BLOCK))
    asked = (filed(asked.mapInArrow(number, schema)).withColumn("window", F.explode(F.sequence(first, last)))
             .groupBy(*keys, F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("part"))
             .agg(F.collect_list("id").alias("query_ids"), F.collect_list("vector").alias("queries")).drop("part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                query_ids, queries, ids, rows = (c[at].values for c in batch.columns)
                for query_id, near, distance in nearest(matrix(queries), query_ids.to_numpy(), matrix(rows), ids.to_numpy(), k):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), query_id)), pa.array(near), pa.array(distance)],
                                                     names=["query_id", "vec_id", "score"])

    found = (asked.join(data, keys).select("query_ids", "queries", "ids", "rows")
             .mapInArrow(search, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
