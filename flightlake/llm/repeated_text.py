"""Removes passages that stand earlier in the corpus, keeping their first occurrence.

A window of ``LENGTH`` bytes is repeated if the same bytes start earlier: in a document with a
smaller id, or before it in the same one.  Sorting every suffix of the corpus would move many
times its size, so windows are first gathered into phrases.  Among the short grams in a window
the one with the smallest hash is its anchor; neighbouring windows with one anchor form a
phrase, and equal passages are cut into equal phrases wherever they stand.  Phrases are settled
by their hashes alone, unless different phrases share an anchor: only there can a window repeat
although its phrase does not.  Windows of such a phrase at about the same distance from the anchor
have a core in common; those whose core repeats are sorted and compared with their neighbours.

Each task settles what it can within its own batch and sends on one row for equal phrases or
windows, so a passage that a third of all documents share never meets in one place.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.arrow_text import text_bytes
from flightlake.session import run_folder

LENGTH, GRAM, WORD = 100, 24, 8
ANCHORS = LENGTH - GRAM + 1
#: Windows whose distance to the anchor falls into one step have a core in common.
STEP = 16
CORE = LENGTH - STEP + 1
#: Bytes hashed together, and the bits that hold a place among them; longer texts are cut into overlapping parts.
PORTION, PLACE_BITS = 1 << 20, 28
ODD = np.random.default_rng(12).integers(1 << 62, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
BASE = ODD[15]
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

#: What is known of a phrase: nothing yet; that another phrase has its anchor; the same, said once
#: for the whole batch; that it is repeated.
OPEN, MIXED, MARK, REPEATED = range(4)


def raw_words(body: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    return np.ndarray(len(body), "<u8", np.concatenate([body, np.zeros(WORD, np.uint8)]), strides=(1,))


def stretch_words(raw: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """The bytes of the stretches of one length from each place on, eight to a column; the last columns may overlap."""
    return np.column_stack([raw[places + step] for step in (*range(0, length - WORD, WORD), length - WORD)])


def hash_words(words: np.ndarray) -> np.ndarray:
    found = np.zeros(len(words), np.uint64)
    for column in words.T:
        found = (found ^ column) * ODD[8]
        found ^= found >> np.uint64(29)
    return found


class Hashes:
    """Hashes of every word of eight bytes and, from running sums, of any longer stretch."""

    powers = np.ones((2, 1), np.uint64)

    def __init__(self, body: np.ndarray):
        self.words = raw_words(body) * ODD[0]
        self.words ^= self.words >> np.uint64(29)
        self.words *= ODD[1]
        self.words ^= self.words >> np.uint64(32)
        if self.powers.shape[1] <= len(body):
            size = max(len(body), PORTION * 2) + 1
            Hashes.powers = np.ones((2, size), np.uint64)
            for row, base in zip(Hashes.powers, (BASE, INVERSE)):
                row[1:] = base
                np.multiply.accumulate(row, out=row)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(self.words * self.powers[0, :len(body)])])

    def stretch(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of the bytes from each start to its end, at least eight."""
        found = (self.sums[ends - WORD + 1] - self.sums[starts]) * self.powers[1, starts]
        return found ^ found >> np.uint64(32)


def portions(offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Texts that together have about ``PORTION`` bytes: the first one's number, and where each begins and the last ends.

    Of a text too long for ``PLACE_BITS``, each portion is a part; parts overlap by all but one byte of a window.
    """
    at, most = 0, 1 << PLACE_BITS
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PORTION, "right")) - 1)
        if offsets[to] - offsets[at] <= most:
            yield at, offsets[at:to + 1]
        else:
            for start in range(offsets[at], offsets[to] - LENGTH + 1, most - LENGTH + 1):
                yield at, np.array([start, min(start + most, offsets[to])])
        at = to


def phrases(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, phrase hash, text number, start in the text, number of windows and distance from
    the start to the anchor of every phrase."""
    parts = [(np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 4]
    for at, places in portions(offsets):
        part, marks = body[places[0]:places[-1]], places - places[0]
        if len(part) < LENGTH:
            continue
        hashes = Hashes(part)
        n = len(part) - GRAM + 1
        gram = sum(hashes.words[i * WORD:i * WORD + n] * ODD[2 + i] for i in range(GRAM // WORD))
        gram ^= gram >> np.uint64(31)
        gram *= ODD[5]
        low = gram >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(n, dtype=np.uint64)
        width = 1
        while width < ANCHORS:
            step = min(width, ANCHORS - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        anchor = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        whole = np.zeros(len(part) + 1, np.int32)  # windows that end within their text
        np.add.at(whole, marks[:-1], 1)
        np.add.at(whole, np.maximum(marks[1:] - LENGTH + 1, marks[:-1]), -1)
        whole = np.cumsum(whole[:len(anchor)]) > 0
        turn = np.append(True, (anchor[1:] != anchor[:-1]) | ~whole[:-1])
        starts = np.flatnonzero(whole & turn)
        lasts = np.flatnonzero(whole & np.append(turn[1:] | ~whole[1:], True))
        text = np.searchsorted(marks, starts, "right") - 1
        parts.append((gram[anchor[starts]], hashes.stretch(starts, lasts + LENGTH), text + at, starts + places[0] - offsets[text + at],
                      lasts - starts + 1, anchor[starts] - starts))
    return tuple(map(np.concatenate, zip(*parts)))


def settle_phrases(ids: np.ndarray, body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(state, anchor, phrase, id, start, windows, distance to the anchor) of the phrases of one batch.

    Repeats within the batch become runs of windows.  If a batch has several phrases with one
    anchor, a single row tells the other batches.  Rows that need no others get a number of their own for anchor.
    """
    anchor, phrase, text, start, windows, lead = phrases(body, offsets)
    doc = ids[text]
    order = np.lexsort((start, doc, phrase, anchor))
    anchor, phrase, doc, start, windows, lead = (x[order] for x in (anchor, phrase, doc, start, windows, lead))
    same_anchor = np.append(False, anchor[1:] == anchor[:-1])[:len(anchor)]
    same = same_anchor & np.append(False, phrase[1:] == phrase[:-1])[:len(anchor)]
    first = np.flatnonzero(~same_anchor)
    several = np.add.reduceat((~same).astype(int), first) > 1 if len(first) else np.empty(0, bool)
    state = np.where(np.repeat(several, np.diff(np.append(first, len(anchor)))), MIXED, OPEN)
    state[first[several]] = MARK
    state[same] = REPEATED
    runs = joined_runs(doc[same], start[same], windows[same])
    own = state != REPEATED
    doc, start, windows = (np.concatenate([x[own], r]) for x, r in zip((doc, start, windows), runs))
    state = np.concatenate([state[own], np.full(len(runs[0]), REPEATED)])
    anchor, phrase, lead = (np.concatenate([x[own], np.zeros(len(runs[0]), x.dtype)]) for x in (anchor, phrase, lead))
    alone = (state == MIXED) | (state == REPEATED)
    anchor[alone] = own_numbers(doc[alone], start[alone])
    return state, anchor.view(np.int64), phrase.view(np.int64), doc, start, windows, lead


def one_row_per_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch without further copies of a document, which would pass for repeats of the first."""
    _, first = np.unique(batch.column(0).to_numpy(), return_index=True)
    return batch if len(first) == len(batch) else batch.take(pa.array(np.sort(first)))


def own_numbers(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A number for each place that spreads rows evenly and hardly ever meets another."""
    return (doc.astype(np.uint64) * ODD[6] + start.astype(np.uint64)) * ODD[7]


def settle_cores(ids: np.ndarray, body: np.ndarray, offsets: np.ndarray, text: np.ndarray, start: np.ndarray,
                 windows: np.ndarray, lead: np.ndarray) -> tuple[np.ndarray, ...]:
    """(state, core, id, start, windows) of the steps of mixed phrases in one batch.

    ``text``, ``start``, ``windows`` and ``lead`` describe the phrases.  A core that the batch has
    several times is told to the others by a single row.
    """
    low, high = (lead - windows + 1) // STEP, lead // STEP
    steps = high - low + 1
    each = np.repeat(np.arange(len(text)), steps)
    step = np.arange(len(each)) - np.repeat(np.cumsum(steps) - steps, steps) + low[each]
    anchor = (start + lead)[each]
    first = np.maximum(anchor - step * STEP - STEP + 1, start[each])
    last = np.minimum(anchor - step * STEP, (start + windows)[each] - 1)
    core = np.empty(len(each), np.uint64)
    raw, place = raw_words(body), offsets[text[each]] + anchor - step * STEP
    for at in range(0, len(each), PORTION):
        core[at:at + PORTION] = hash_words(stretch_words(raw, place[at:at + PORTION], CORE))
    order = np.argsort(core, kind="stable")
    new = np.append(True, core[order[1:]] != core[order[:-1]])[:len(order)]
    heads = np.flatnonzero(new)
    several = np.diff(np.append(heads, len(order))) > 1
    state = np.full(len(each), OPEN)
    state[order[np.repeat(several, np.diff(np.append(heads, len(order))))]] = MIXED
    state[order[heads[several]]] = MARK
    doc, alone = ids[text[each]], state == MIXED
    core[alone] = own_numbers(doc[alone], first[alone])
    return state, core.view(np.int64), doc, first, last - first + 1


def joined_runs(doc: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Adjoining runs of windows of one document as one."""
    order = np.lexsort((start, doc))
    doc, start, windows = doc[order], start[order], windows[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + windows[:-1]))[:len(doc)]
    at = np.flatnonzero(new)
    if not len(at):
        return doc, start, windows
    return doc[at], start[at], np.maximum.reduceat(start + windows, at) - start[at]


def window_repeats(words: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each window repeats an earlier one.

    ``words`` holds the bytes of each window as numbers; sorted by them, equal windows stand together in
    order of their places.
    """
    order = np.lexsort((start, doc, *words.T[::-1]))
    repeated = np.zeros(len(doc), bool)
    repeated[order[1:]] = (words[order[1:]] == words[order[:-1]]).all(axis=1)
    return repeated


def settle_windows(ids: np.ndarray, body: np.ndarray, offsets: np.ndarray, text: np.ndarray, start: np.ndarray,
                   windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """(repeated, hash, second hash, id, start, windows) of chosen windows in one batch.

    ``text``, ``start`` and ``windows`` describe runs of such windows.
    """
    number = np.repeat(text, windows)
    local = np.repeat(start, windows) + np.arange(len(number)) - np.repeat(np.cumsum(windows) - windows, windows)
    words, doc = stretch_words(raw_words(body), offsets[number] + local, LENGTH), ids[number]
    key = hash_words(words)
    repeated = window_repeats(words, doc, local)
    second = (words * ODD[:words.shape[1]]).sum(axis=1)
    second ^= second >> np.uint64(32)
    runs = joined_runs(doc[repeated], local[repeated], np.ones(repeated.sum(), np.int64))
    left, own = ~repeated, own_numbers(runs[0], runs[1])
    return (np.arange(left.sum() + len(own)) >= left.sum(), np.append(key[left], own).view(np.int64),
            np.append(second[left], own).view(np.int64), np.append(doc[left], runs[0]),
            np.append(local[left], runs[1]), np.append(np.ones(left.sum(), np.int64), runs[2]))


def remove_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, ``n_bytes``, ``removed`` and ``kept``.

    ``removed`` lists the maximal removed runs as (start, end) in bytes of UTF-8; ``kept`` holds the
    remaining bytes, which may begin or end within a character.  Every byte that a repeated window
    covers goes; windows are judged on the texts as they come in and never cross documents.  Null
    texts are empty.  Ids are whole numbers; rows that repeat an id should be copies, and count as
    one document.  A row without id is neither compared nor shortened.  Other columns are dropped.
    """
    texts = docs.select(id_column, text_column)
    if texts.dtypes != [("doc_id", "bigint"), ("text", "string")]:  # a needless alias would keep the joins from sharing a shuffle
        texts = texts.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(one_row_per_id, batches):
            found = settle_phrases(batch.column(0).to_numpy(), *text_bytes(batch.column(1)))
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found],
                                             names=["state", "anchor", "phrase", "doc_id", "start", "windows", "lead"])

    earlier = Window.partitionBy("anchor", "phrase").orderBy("doc_id", "start")
    group = Window.partitionBy("anchor")
    known = texts.where(F.col("doc_id").isNotNull())  # all joins share one shuffle of it
    cut_up = (known.mapInArrow(cut, "state long, anchor long, phrase long, doc_id long, start long, windows long, lead long")
              .repartition("anchor").withColumn("again", F.rank().over(earlier) > 1)
              .withColumn("mixed", (F.min("phrase").over(group) != F.max("phrase").over(group)) | (F.max("state").over(group) >= MIXED)))
    repeated = (F.col("state") == REPEATED) | F.col("again")
    found = os.path.join(run_folder(texts.sparkSession, "repeated-text"), "phrases")
    cut_up.where(repeated | F.col("mixed")).select("doc_id", "start", "windows", "lead", repeated.alias("repeated")).write.parquet(found)
    phrases_found = texts.sparkSession.read.parquet(found)

    def gathered(rows: DataFrame) -> DataFrame:
        """The runs of each document in one row, once each even if the document has several copies;
        a document has fewer than it has bytes."""
        names = [c for c in rows.columns if c != "doc_id"]
        return (rows.groupBy(F.col("doc_id").alias("marked_id")).agg(F.collect_set(F.struct(*names)).alias("runs"))
                .select("marked_id", *[F.col("runs")[c].alias(c) for c in names]))

    def settled(rows: DataFrame, settle: Callable, schema: str) -> DataFrame:
        """What ``settle`` finds from whole texts and their runs."""
        names = [part.split()[0] for part in schema.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in map(one_row_per_id, batches):
                if not len(batch):
                    continue
                text = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
                runs = [c.flatten().to_numpy() for c in batch.columns[2:]]
                found = settle(batch.column(0).to_numpy(), *text_bytes(batch.column(1)), text, *runs)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=names)

        marked = gathered(rows)
        return (known.join(marked, F.col("doc_id") == F.col("marked_id")).select("doc_id", "text", *marked.columns[1:])
                .mapInArrow(run, schema))

    mixed = phrases_found.where("not repeated").select("doc_id", "start", "windows", "lead")
    alike = Window.partitionBy("core")
    several_places = F.lit(False)
    for place in ("doc_id", "start"):
        several_places |= F.min(place).over(alike) != F.max(place).over(alike)
    cores = (settled(mixed, settle_cores, "state long, core long, doc_id long, start long, windows long")
             .withColumn("again", several_places | (F.col("state") != OPEN))
             .where("again").select("doc_id", "start", "windows"))
    windows = settled(cores, settle_windows, "repeated boolean, key long, second long, doc_id long, start long, windows long")
    firsts = Window.partitionBy("key", "second").orderBy("doc_id", "start")
    later = windows.withColumn("again", F.col("repeated") | (F.rank().over(firsts) > 1)).where("again")
    runs = (phrases_found.where("repeated").select("doc_id", "start", "windows")
            .unionByName(later.select("doc_id", "start", "windows")))

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            body, offsets = text_bytes(batch.column(1))
            starts, windows = batch.column(2), batch.column(3)
            kept, removed = [], []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                gone = np.zeros(b - a + 1, np.int32)
                if starts[i].is_valid:
                    at = starts[i].values.to_numpy()
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + windows[i].values.to_numpy() + LENGTH - 1, -1)
                gone = np.cumsum(gone[:-1]) > 0
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                kept.append(body[a:b][~gone].tobytes())
                removed.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.list_(span)),
                                              pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    nothing = F.lit(None).cast("array<long>")
    nameless = texts.where(F.col("doc_id").isNull()).select("*", nothing.alias("start"), nothing.alias("windows"))
    return (known.join(gathered(runs), F.col("doc_id") == F.col("marked_id"), "left")
            .select("doc_id", "text", "start", "windows").unionByName(nameless)
            .mapInArrow(remove, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"))
