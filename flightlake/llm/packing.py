"""Packs tokenized documents into fixed-length training sequences by minimum bin slack.

Every task packs the documents of its own partition, so no text is shuffled.  Documents
of at least a full sequence first give up full sequences.  For the rest, each sequence
starts from the remaining lengths as a multiset: subset sums kept as a bitset show which
totals can be reached, the largest total within the capacity wins, and walking back
through the bitsets gives how many pieces of each length it takes.  What slack is left is
filled by cutting one more piece.  The last tokens of a partition form sequences whose
lengths are powers of two, so that no sequence needs padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from flightlake.llm.word_tokenizer import ID_BYTES, WordTokenizer

#: Room for the sequences of one task within a sequence number.
SEQUENCES_PER_TASK = 1 << 36
PIECES_PER_BATCH = 5_000


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, without exceeding it."""
    reached, limit, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted(counts, reverse=True):
        left, part = min(counts[length], capacity // length), 1
        while left:  # parts of 1, 2, 4 ... copies reach every count
            part = min(part, left)
            steps.append((length, part, reached))
            reached |= (reached << (length * part)) & limit
            left -= part
            part *= 2
        if reached >> capacity & 1:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + part
            total -= length * part
    return taken


class Packer:
    """The pieces waiting for a sequence, by length, within one task."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.tokens = 0

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        """Takes a document; gives the pieces of its full sequences."""
        total, start = len(ids) // ID_BYTES, 0
        while total - start >= self.capacity:
            yield self._row(doc_id, start, ids[start * ID_BYTES:(start + self.capacity) * ID_BYTES], total, 0)
            self.sequence += 1
            start += self.capacity
        if start < total:
            self._wait(doc_id, start, ids[start * ID_BYTES:], total)

    def sequences(self, last: bool) -> Iterator[tuple]:
        """Pieces of all full sequences; after the ``last`` document, of all that is left."""
        counts = {n: len(p) for n, p in self.waiting.items()}
        while self.tokens >= self.capacity or last and self.tokens:
            size = min(self.capacity, 1 << (self.tokens.bit_length() - 1))
            offset = 0
            for length, n in best_fill(counts, size).items():
                for _ in range(n):
                    yield self._row(*self._take(counts, length), offset)
                    offset += length
            if offset < size:
                doc_id, start, ids, total = self._take(counts, max(counts))
                cut = (size - offset) * ID_BYTES
                yield self._row(doc_id, start, ids[:cut], total, offset)
                self._wait(doc_id, start + size - offset, ids[cut:], total)
                counts[(len(ids) - cut) // ID_BYTES] = len(self.waiting[(len(ids) - cut) // ID_BYTES])
            self.sequence += 1

    def _wait(self, doc_id, start: int, ids: bytes, total: int) -> None:
        self.waiting[len(ids) // ID_BYTES].append((doc_id, start, ids, total))
        self.tokens += len(ids) // ID_BYTES

    def _take(self, counts: dict[int, int], length: int) -> tuple:
        piece = self.waiting[length].pop()
        self.tokens -= length
        counts[length] -= 1
        if not counts[length]:
            del counts[length], self.waiting[length]
        return piece

    def _row(self, doc_id, start: int, ids: bytes, total: int, offset: int) -> tuple:
        return doc_id, start, len(ids) // ID_BYTES, ids, total, self.sequence, offset


def pack_documents(docs: DataFrame, vocabulary: str, *, id_column: str = "doc_id",
                   text_column: str = "text", capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document placed in a training sequence.

    ``vocabulary`` is the path of a word-level BPE file that every executor can open.
    Each document is its text's ids and ``end_id``; a null or empty text is ``end_id``
    alone, and repeated rows are packed each time.  Columns: the id, ``start`` (ids of
    the document before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).  Other columns
    of ``docs`` are dropped; an empty table gives no rows.  ``capacity`` must be a power
    of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    end = end_id.to_bytes(ID_BYTES, "little")
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[id_column].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    arrow = [to_arrow_type(f.dataType) for f in schema]

    def rows(batches: Iterator[pa.RecordBatch], packer: Packer) -> Iterator[tuple]:
        tokenizer = WordTokenizer(vocabulary)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                yield from packer.add(doc_id.as_py(), tokenizer.encode(text.as_py()) + end)
            yield from packer.sequences(last=False)
        yield from packer.sequences(last=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        pieces = rows(batches, packer)
        while some := list(islice(pieces, PIECES_PER_BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), arrow)], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)

