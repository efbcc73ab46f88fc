"""Writes each document as copies from earlier ones and words of its own, then drops the copies.

This is a relative Lempel-Ziv parse.  A factor is a stretch of words that stands in a document
with a smaller id.  It goes on as long as the next window of ``WINDOW`` words continues in that
document, and at its end the next window is looked up anew, so no copied window is missed at
the border of two factors.

Comparing every document with every block of reference documents would grow with the square of
the corpus, so the blocks are indexed by content.  Of the short grams in a window, the one with the
smallest hash is its anchor; neighbouring windows with one anchor form a phrase, and equal passages
are cut into equal phrases wherever they stand.  Equal phrases are found by their hashes.  Only where
different phrases share an anchor can a window be copied although its phrase is not; such phrases are
looked up window by window.  A task compares its own documents first and tells the others of each
phrase or window once, so that a passage that a third of all documents share never meets in one place.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.arrow_text import sum_by_text, text_bytes, word_spans
from flightlake.session import run_folder

WINDOW, GRAM = 13, 4
#: Bytes or words looked at together.
PORTION = 1 << 20
RANDOM = np.random.default_rng(13)
BYTES = RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
ODD = RANDOM.integers(1, 1 << 63, WINDOW, dtype=np.uint64) | np.uint64(1)

#: What is known of a phrase: nothing yet; that another phrase has its anchor; the same, said once for
#: the whole batch; that it is copied.
OPEN, MIXED, MARK, COPIED = range(4)


def mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ numbers >> np.uint64(32)) * ODD[0]
    return numbers ^ numbers >> np.uint64(29)


def word_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, from its bytes and their places in it."""
    out, at = [np.empty(0, np.uint64)], 0
    powers = np.multiply.accumulate(np.full(int((ends - starts).max(initial=0)) + 1, ODD[1]))
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + PORTION)))
        lengths = ends[at:to] - starts[at:to]
        firsts = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
        letters = BYTES[body[np.repeat(starts[at:to], lengths) + place]]
        out.append(mixed(np.add.reduceat(letters * powers[place], firsts)))
        at = to
    return np.concatenate(out)


class Words:
    """The words of all texts of a batch: their hashes, and each text's first word."""

    def __init__(self, texts: pa.Array):
        self.body, offsets = text_bytes(texts)
        self.starts, self.ends, self.firsts = word_spans(self.body, offsets)
        self.hashes = word_hashes(self.body, self.starts, self.ends)

    def text_keys(self) -> np.ndarray:
        """A number for each text's words, which tells apart texts that share an id."""
        place = (np.arange(len(self.hashes)) - np.repeat(self.firsts[:-1], np.diff(self.firsts))).astype(np.uint64)
        return (mixed(sum_by_text(mixed(self.hashes + place), self.firsts)) >> np.uint64(32)).astype(np.int64)


def phrases(words: Words) -> tuple[np.ndarray, ...]:
    """Anchor, hash, text number, first window and number of windows of every phrase."""
    parts = [(np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3]
    text_of = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))
    size = min(PORTION, len(words.hashes)) + WINDOW
    up, down = (np.multiply.accumulate(np.full(size, base, np.uint64)) for base in (ODD[1], np.uint64(pow(int(ODD[1]), -1, 1 << 64))))
    for at in range(0, len(words.hashes) - WINDOW + 1, PORTION):
        part = words.hashes[at:at + PORTION + WINDOW - 1]
        texts = text_of[at:at + len(part)]
        n = len(part) - GRAM + 1
        low = mixed(sum(part[i:i + n] * ODD[i + 2] for i in range(GRAM)))
        width, grams = 1, WINDOW - GRAM + 1
        while width < grams:
            step = min(width, grams - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        whole = texts[:len(low)] == texts[WINDOW - 1:]
        begins = np.flatnonzero(whole & np.append(True, (low[1:] != low[:-1]) | ~whole[:-1]))
        ends = np.flatnonzero(whole & np.append((low[1:] != low[:-1]) | ~whole[1:], True)) + 1
        sums = np.append(np.uint64(0), np.cumsum(part * up[:len(part)]))
        found = mixed((sums[ends + WINDOW - 1] - sums[begins]) * down[begins])
        parts.append((low[begins], found, texts[begins], begins + at - words.firsts[texts[begins]], ends - begins))
    return tuple(map(np.concatenate, zip(*parts)))


def own_keys(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Keys that spread rows which need no others evenly over all tasks."""
    return mixed(doc.astype(np.uint64) * ODD[6] + start.astype(np.uint64)).view(np.int64)


def starts_of_groups(*columns: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


PHRASES = ("doc_id long, text_key long, anchor long, phrase long, start long, windows long, state long, source long, "
           "source_start long")


def index_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors whose source is in the same batch, and all phrases that must be compared with those of others."""
    for batch in batches:
        words, ids = Words(batch.column(1)), batch.column(0).to_numpy()
        anchor, phrase, text, start, windows = phrases(words)
        doc = ids[text]
        order = np.lexsort((start, doc, phrase, anchor))
        anchor, phrase, text, doc, start, windows = (x[order] for x in (anchor, phrase, text, doc, start, windows))
        heads = starts_of_groups(anchor)
        new = starts_of_groups(anchor, phrase)
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        copied, group = doc != doc[first], np.cumsum(heads) - 1
        several = np.bincount(group, new) > 1
        state = np.where(several[group], np.where(heads, MARK, MIXED), OPEN)
        found = joined_factors(*(x[copied] for x in (text, start, windows, doc[first], start[first])))
        left, none = ~copied, np.zeros(len(found[0]), np.int64)
        alone = np.where(state == MIXED, own_keys(doc, start), anchor.view(np.int64))[left]
        nothing = np.zeros(len(alone), np.int64)
        text = np.append(text[left], found[0])
        columns = (ids[text], words.text_keys()[text], np.append(alone, own_keys(ids[found[0]], found[1])),
                   np.append(phrase[left].view(np.int64), none), np.append(start[left], found[1]), np.append(windows[left], found[2]),
                   np.append(state[left], none + COPIED), np.append(nothing, found[3]), np.append(nothing, found[4]))
        yield in_text_order(columns, PHRASES)


def in_text_order(columns: tuple[np.ndarray, ...], schema: str) -> pa.RecordBatch:
    """The columns sorted by document and start, as neighbours that are alike take less room in a shuffle."""
    names = [c.split()[0] for c in schema.split(", ")]
    order = np.lexsort((columns[names.index("start")], columns[names.index("doc_id")]))
    return pa.RecordBatch.from_arrays([pa.array(c[order]) for c in columns], names=names)


def joined_factors(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Copies that continue each other as one: columns are text, start, windows, source id and start there."""
    text, start, windows, source, source_start = (c[np.lexsort((columns[1], columns[0]))] for c in columns)
    goes_on = np.zeros(len(text), bool)
    goes_on[1:] = ((text[1:] == text[:-1]) & (source[1:] == source[:-1]) & (start[1:] == start[:-1] + windows[:-1])
                   & (source_start[1:] - source_start[:-1] == start[1:] - start[:-1]))
    at = np.flatnonzero(~goes_on)
    if len(at):
        windows = np.add.reduceat(windows, at)
    return text[at], start[at], windows, source[at], source_start[at]


WINDOWS = ("doc_id long, text_key long, key long, second int, start long, windows long, copied boolean, source long, "
           "source_start long")


def look_up_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors whose source is in the same batch, and for all others a row per window."""
    for batch in batches:
        if not len(batch):
            continue
        words, ids = Words(batch.column(1)), batch.column(0).to_numpy()
        runs = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
        start, windows = (batch.column(i).flatten().to_numpy() for i in (2, 3))
        text = np.repeat(runs, windows)
        start = np.repeat(start, windows) + np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        fits = start + WINDOW <= np.diff(words.firsts)[text]  # another text with this id may be longer
        text, start = text[fits], start[fits]
        at, key, second = words.firsts[text] + start, np.zeros(len(text), np.uint64), np.zeros(len(text), np.uint64)
        for i in range(WINDOW):
            word = words.hashes[at + i]
            key, second = mixed(key * ODD[7] + word), second + word * ODD[i]
        key, second, doc = key.view(np.int64), (second >> np.uint64(33)).astype(np.int32), ids[text]
        order = np.lexsort((start, doc, second, key))
        key, second, doc, text, start = (x[order] for x in (key, second, doc, text, start))
        new = starts_of_groups(key, second)
        first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(new) else np.empty(0, int)
        copied, keys = doc != doc[first], words.text_keys()
        found = joined_factors(*(x[copied] for x in (text, start, np.ones(len(text), np.int64), doc[first], start[first])))
        left = ~copied
        n, m = int(left.sum()), len(found[0])
        none = np.zeros(n, np.int64)
        text = np.append(text[left], found[0])
        columns = (ids[text], keys[text], np.append(key[left], own_keys(ids[found[0]], found[1])), np.append(second[left], np.zeros(m, np.int32)),
                   np.append(start[left], found[1]), np.append(none + 1, found[2]), np.arange(n + m) >= n,
                   np.append(none, found[3]), np.append(none, found[4]))
        yield in_text_order(columns, WINDOWS)


FACTOR = pa.struct([("start", pa.int64()), ("words", pa.int64()), ("source", pa.int64()), ("source_start", pa.int64())])


def cut_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that no factor covers, joined by spaces, and the factors themselves."""
    for batch in batches:
        words, found = Words(batch.column(1)), batch.column(2)
        text = np.repeat(np.arange(len(batch)), np.nan_to_num(found.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
        rows = [c.to_numpy() for c in found.flatten().flatten()]
        own = rows[0] == words.text_keys()[text]
        text, start, windows, source, source_start = joined_factors(text[own], *(r[own] for r in rows[1:]))
        counts = np.diff(words.firsts)
        cover = np.zeros(len(words.hashes) + 1, np.int32)
        np.add.at(cover, words.firsts[text] + start, 1)
        np.add.at(cover, words.firsts[text] + start + windows + WINDOW - 1, -1)
        kept = np.cumsum(cover[:-1]) == 0
        # a kept word brings the byte after it along as a space, but for the last one of its text
        number = np.repeat(np.arange(len(batch)), counts)[kept]
        starts, ends = words.starts[kept], words.ends[kept]
        followed = np.append(number[1:] == number[:-1], False)[:len(ends)]
        body = words.body.copy()
        body[ends[followed]] = ord(" ")
        ends = ends + followed
        edges = np.zeros(len(words.body) + 2, np.int8)
        np.add.at(edges, starts, 1)
        np.add.at(edges, ends, -1)
        inside = np.cumsum(edges[:len(words.body)], dtype=np.int8) > 0
        sizes = np.bincount(number, ends - starts, len(batch)).astype(np.int64)
        texts = pa.Array.from_buffers(pa.large_string(), len(batch), [None, pa.py_buffer(np.append(0, np.cumsum(sizes))),
                                                                      pa.py_buffer(body[inside])]).cast(pa.string())
        factors = pa.StructArray.from_arrays(list(map(pa.array, (start, windows + WINDOW - 1, source, source_start))), fields=list(FACTOR))
        offsets = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(counts - np.bincount(number, minlength=len(batch))),
                                          pa.ListArray.from_arrays(offsets, factors), texts],
                                         names=["doc_id", "n_words", "n_removed", "factors", "kept"])


def remove_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, ``n_words``, ``n_removed``, ``factors`` and ``kept``.

    ``factors`` lists the copies of ``WINDOW`` words or more as (start, words, source, source_start), counted in
    words, where ``source`` is an earlier document with the same words; ``kept`` joins the
    words that no factor covers by one space.  Documents are judged as they come in.  A passage repeated only
    within its document stays.  Null texts have no words.  Ids are whole numbers; rows that share an id are never
    copied from each other, and a row without id is neither compared nor shortened.  Other columns are dropped.
    """
    spark = docs.sparkSession
    texts = docs.select(id_column, text_column)
    if texts.dtypes != [("doc_id", "bigint"), ("text", "string")]:  # a needless alias would keep the joins from sharing a shuffle
        texts = texts.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    known = texts.where(F.col("doc_id").isNotNull())

    def first_of(*group: str) -> Column:
        """The first place of a phrase or window in all documents."""
        return F.min(F.struct("doc_id", "start")).over(Window.partitionBy(*group))

    def with_source(rows: DataFrame, copied: Column) -> DataFrame:
        """Whether each row is a copy, and of what: the task that made the row may know, else the ``first`` place tells."""
        pick = lambda own, other: F.when(copied, F.col(own)).otherwise(F.col(other)).alias(own)
        return rows.select("*", (copied | (F.col("doc_id") > F.col("first.doc_id"))).alias("again"),
                           F.struct("text_key", "start", "windows", pick("source", "first.doc_id"), pick("source_start", "first.start")).alias("factor"))

    def gathered(rows: DataFrame, value: str) -> DataFrame:
        """The rows of each document in one; a document has fewer than it has words."""
        return rows.groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_set(value).alias("found"))

    anchor = Window.partitionBy("anchor")
    mixed_up = (F.min("phrase").over(anchor) != F.max("phrase").over(anchor)) | (F.max("state").over(anchor) >= MIXED)
    path = os.path.join(run_folder(spark, "relative-parse"), "phrases")
    indexed = (known.mapInArrow(index_phrases, PHRASES).repartition("anchor")
               .withColumn("first", first_of("anchor", "phrase")).withColumn("mixed", mixed_up))
    with_source(indexed, F.col("state") == COPIED).where("again or mixed").select("doc_id", "again", "factor").write.parquet(path)
    indexed = spark.read.parquet(path)

    same = F.col("doc_id") == F.col("found_id")
    windows = (known.join(gathered(indexed.where("not again"), "factor"), same)
               .select("doc_id", "text", "found.start", "found.windows").mapInArrow(look_up_windows, WINDOWS))
    copies = with_source(windows.withColumn("first", first_of("key", "second")), F.col("copied")).where("again")
    found = gathered(indexed.where("again").select("doc_id", "factor").unionByName(copies.select("doc_id", "factor")), "factor")
    nameless = texts.where(F.col("doc_id").isNull()).select("*", F.lit(None).cast(found.schema["found"].dataType).alias("found"))
    return (known.join(found, same, "left").select("doc_id", "text", "found").unionByName(nameless)
            .mapInArrow(cut_copies, "doc_id long, n_words long, n_removed long, factors array<struct<start: long, words: long, "
                                    "source: long, source_start: long>>, kept string"))
