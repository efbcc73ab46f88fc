"""Text columns inside Arrow batches: added columns and texts as numpy bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def add_columns(df: DataFrame, new: T.StructType,
                compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``df`` with the columns that ``compute`` derives from each Arrow batch.

    A new column takes the place of an existing one of the same name, in any
    letter case, so a clash never yields two columns of one name.
    """
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + compute(batch),
                                             names=names + new.names)

    return df.mapInArrow(run, T.StructType(kept + list(new)))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins and the last ends.

    A null text is empty.
    """
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return body[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``body``, and for each text its first word's number.

    A word is a run of bytes without white space; it never crosses two texts.
    """
    inside = ~IS_SPACE[body]
    first = np.zeros(len(body) + 1, bool)
    first[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | first[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | first[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def sum_by_text(values: np.ndarray, firsts: np.ndarray, dtype: type | None = None) -> np.ndarray:
    """Sums of ``values`` for each text, whose values begin at ``firsts``; zeros for none."""
    counts = np.diff(firsts)
    out = np.zeros((len(counts),) + values.shape[1:], dtype or values.dtype)
    if (some := counts > 0).any():
        out[some] = np.add.reduceat(values[:firsts[-1]], firsts[:-1][some], axis=0, dtype=out.dtype)
    return out
