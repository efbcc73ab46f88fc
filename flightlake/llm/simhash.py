"""Near-duplicate documents by SimHash fingerprints, compared through pivot distances.

Equal fingerprints are merged first.  Two fingerprints that differ in at most ``max_bits``
bits agree on all but ``max_bits`` of their eight bytes, so each fingerprint is filed once for
every choice of agreeing bytes; no linked pair is missed and, as fingerprints are distinct, a
file holds at most 2^16 of them.  Within a file, each fingerprint's Hamming distances to
fixed reference fingerprints are tabulated.  By the triangle inequality, a pair whose
distances to any reference differ by more than ``max_bits`` cannot link; only the pairs
left are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.arrow_text import add_columns, sum_by_text
from flightlake.llm.components import connected_components
from flightlake.session import shared_root

BYTES = 8
#: Eight counters, one for each bit of a byte, side by side in 64 bits.
COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
#: Additions before a counter of one byte could overflow.
RUN = 255
PIVOTS = np.random.default_rng(7).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2)
#: Pairs compared at once.
PAIRS = 1 << 20
#: Shingles counted at once, beyond those of a single text.
SHINGLES = 1 << 17


def shingle_hashes(text: bytes | None, shingle: int, seed: int) -> list[int]:
    """XXH64 of every run of ``shingle`` words, letters A to Z lower-cased, space-joined."""
    words = text.lower().split() if text else []
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= shingle:
        return [xxhash.xxh64_intdigest(joined, seed)]
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle].tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[s:e], seed) for s, e in zip(starts, (ends[shingle - 1:] - 1).tolist())]


def majority_bits(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each text, the 64-bit number whose bits are set in over half its hashes."""
    counts = np.diff(firsts)
    runs = [np.arange(a, b, RUN) for a, b in zip(firsts[:-1], firsts[1:]) if b > a]
    if not runs:
        return np.zeros(len(counts), np.uint64)
    spread = COUNTERS[hashes.view(np.uint8).reshape(-1, BYTES)]
    sums = np.add.reduceat(spread, np.concatenate(runs), axis=0).view(np.uint8).astype(np.int64)
    totals = sum_by_text(sums, np.concatenate([[0], np.cumsum(-(-counts // RUN))]))
    return np.packbits(2 * totals > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def add_fingerprints(docs: DataFrame, text_column: str, shingle: int, seed: int = 42) -> DataFrame:
    """``docs`` with ``fingerprint`` (a 64-bit pattern as long); zero for texts without words."""

    def compute(batch: pa.RecordBatch) -> list:
        marks, hashes, firsts = [], [], [0]

        def close() -> None:
            marks.append(majority_bits(np.array(hashes, np.uint64), np.array(firsts)))
            hashes.clear()
            firsts[:] = [0]

        for text in batch.column(text_column).cast(pa.binary()):
            hashes += shingle_hashes(text.as_py(), shingle, seed)
            firsts.append(len(hashes))
            if len(hashes) > SHINGLES:
                close()
        close()
        return [pa.array(np.concatenate(marks).view(np.int64))]

    return add_columns(docs, T.StructType([T.StructField("fingerprint", T.LongType())]), compute)


def pairs_within(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs within consecutive groups of the given lengths, in bounded portions."""
    place = np.concatenate([np.arange(n) for n in lengths]) if len(lengths) else np.empty(0, int)
    later = np.repeat(lengths, lengths) - place - 1  # partners after each member of its group
    done = np.concatenate([[0], np.cumsum(later)])
    at = 0
    while at < len(later):
        to = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS, "right")) - 1)
        left = np.repeat(np.arange(at, to), later[at:to])
        yield left, left + 1 + np.arange(len(left)) - np.repeat(done[at:to] - done[at], later[at:to])
        at = to


def linked_pairs(prints: np.ndarray, lengths: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs within groups that differ in at most ``max_bits`` bits."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    found = [(np.empty(0, int), np.empty(0, int))]
    for left, right in pairs_within(lengths):
        for pivot in table.T:
            near = np.abs(pivot[left] - pivot[right]) <= max_bits
            left, right = left[near], right[near]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        found.append((left[near], right[near]))
    return tuple(map(np.concatenate, zip(*found)))


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document its id, ``fingerprint`` (long) and ``component_id``, the smallest id that
    links of at most ``max_bits`` differing bits reach.

    Texts without words (null, empty or blank) have fingerprint zero and link with each other.
    Rows that repeat an id come back as often as they are there; a row without id gets its
    group's smallest id, or null.  Other columns are dropped; an empty table gives no rows.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError(f"max_bits must be from 0 to {BYTES - 1}")
    spark = docs.sparkSession
    shared_root(spark)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    prints = add_fingerprints(texts, "text", shingle).select("doc_id", "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()

    masks = [sum(0xFF << (8 * i) for i in kept) for kept in combinations(range(BYTES), BYTES - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    files = (distinct.where("first_id is not null")
             .select("*", F.explode(F.array(*[F.struct(F.lit(i).alias("file"), F.col("fingerprint").bitwiseAND(
                 F.lit(m).cast("long")).alias("key")) for i, m in enumerate(signed)])).alias("k"))
             .groupBy("k.file", "k.key").agg(F.collect_list("fingerprint").alias("prints"),
                                             F.collect_list("first_id").alias("ids"))
             .where(F.size("prints") > 1).select("prints", "ids"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, ids = batch.column(0), batch.column(1).flatten()
            lengths = groups.value_lengths().to_numpy()
            left, right = linked_pairs(groups.flatten().to_numpy().view(np.uint64), lengths, max_bits)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(left)), ids.take(pa.array(right))], names=["a", "b"])

    kind = prints.schema["doc_id"].dataType
    links = files.mapInArrow(link, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))
    components = connected_components(links)
    groups = (distinct.join(components, distinct.first_id == components.node, "left")
              .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
