"""Predicts a text's language from n-gram filters that hold one bit per language.

Frequent four-byte n-grams of each language are entered into one Bloom filter whose cells
are bitmasks of languages.  Looking an n-gram up gives all languages that contain it at
once.  Per text and language the hits are counted, the share expected from false positives
is taken off, and the highest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.arrow_text import add_columns, sum_by_text, text_bytes

GRAM = 4
CELLS_LOG2 = 20
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77)
#: Languages whose bits share one number.
WORD = 64
#: Bytes looked at together.
PORTION = 1 << 21
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of several texts at a time, and where each text's begin.

    A text is lower-cased (A to Z) and stands between spaces, so that short texts have n-grams.
    """
    before, after, between = (pa.scalar(x, pa.large_string()) for x in (" ", "   ", ""))
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    body, offsets = text_bytes(pc.binary_join_element_wise(before, texts, after, between))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PORTION, "right")) - 1)
        part = LOWER[body[offsets[at]:offsets[to]]].astype(np.uint32)
        found = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
        # the last three n-grams of a text reach into the next one; its closing spaces make them harmless
        yield found, np.minimum(offsets[at:to + 1] - offsets[at], len(found))
        at = to


def cells(found: np.ndarray) -> Iterator[np.ndarray]:
    for m in MULTIPLIERS:
        yield (found * np.uint32(m)) >> np.uint32(32 - CELLS_LOG2)


@dataclass
class LanguageFilter:
    """``masks`` has a row for each ``WORD`` languages and a column for each cell."""
    languages: list[str]
    masks: np.ndarray

    def false_positives(self) -> np.ndarray:
        """Per language, the share of unseen n-grams that the filter would report."""
        full = [(self.masks[i // WORD] >> np.uint64(i % WORD) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(full) ** len(MULTIPLIERS)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Per text and language, the corrected share of n-grams that the language contains."""
        wrong, out = self.false_positives(), []
        for found, firsts in grams(texts):
            first, second = cells(found)
            hits = []
            for at, masks in enumerate(self.masks):
                mask = masks[first] & masks[second]
                hits += [sum_by_text((mask >> np.uint64(i)).astype(np.uint8) & 1, firsts, np.int64)
                         for i in range(min(WORD, len(self.languages) - at * WORD))]
            seen = np.stack(hits, axis=1) / np.maximum(np.diff(firsts), 1)[:, None]
            out.append((seen - wrong) / (1 - wrong))
        return np.clip(np.concatenate(out), 0, 1)


def fit_languages(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang", sample_docs: int = 5_000, least_share: float = 2e-5) -> LanguageFilter:
    """Learns the filter from about ``sample_docs`` documents of each language, chosen by a hash of the id.

    Languages with fewer give all they have.

    An n-gram belongs to a language if it makes up ``least_share`` of the language's n-grams or
    more, which bounds what reaches the Spark driver to 1 / ``least_share`` n-grams a language.
    Rows without language or text are left out.
    """
    known = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = known.groupBy(F.col(lang_column).alias("sized")).agg(F.count(F.lit(1)).alias("size"))
    place = F.pmod(F.xxhash64(id_column), F.lit(1_000_000_000)) / 1_000_000_000
    sample = (known.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"), place.alias("place"))
              .join(F.broadcast(sizes), F.col("lang") == F.col("sized"))  # one row per language
              .where(F.col("place") * F.col("size") < sample_docs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)):
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for found, _ in grams(texts):
                    values, n = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(values), pa.string()),
                                                      pa.array(values.astype(np.int64)), pa.array(n.astype(np.int64))],
                                                     names=["lang", "gram", "n"])

    counts = (sample.select(F.col("lang").cast("string"), "text").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.join(totals, "lang").where(F.col("n") >= least_share * F.col("total")).select("lang", "gram").toPandas()
    languages = sorted(frequent.lang.unique())
    masks = np.zeros((-(-len(languages) // WORD), 1 << CELLS_LOG2), np.uint64)
    for i, lang in enumerate(languages):
        for cell in cells(frequent.gram[frequent.lang == lang].to_numpy().astype(np.uint32)):
            masks[i // WORD, cell] |= np.uint64(1 << i % WORD)
    return LanguageFilter(languages, masks)


def identify_languages(docs: DataFrame, model: LanguageFilter, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the winner's share of the text's n-grams.

    Texts that are null or have no letter, and all texts if no language was learned, get
    ``und`` and score 0.  Ties go to the first language by name.  Existing columns with the
    two new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        texts, known = batch.column(text_column), shared.value
        if not known.languages or not len(texts):
            return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array([0.0] * len(texts), pa.float64())]
        shares = known.shares(texts)
        letters = np.array([bool(t.is_valid and LETTER.search(t.as_py())) for t in texts])
        names = np.array(known.languages, object)[shares.argmax(axis=1)]
        return [pa.array(np.where(letters, names, UNKNOWN), pa.string()), pa.array(np.where(letters, shares.max(axis=1), 0.0))]

    return add_columns(docs, T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]), compute)
