"""Finds secrets in whole texts: keyword hits first, then patterns anchored at the hits.

An Aho-Corasick automaton passes over each text once and reports where a keyword stands.
Only there is the pattern of that keyword tried.  Formats that embed a checksum are kept
only if it holds.  Bare hexadecimal keys have no keyword; a pattern for long runs finds them.
"""

from __future__ import annotations

import re
import zlib
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.llm.arrow_text import add_columns

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGNED_CHARS, ACCESS_CHARS, HEX_CHARS = 8, 16, 32
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{%d,}" % HEX_CHARS)
#: A prefix, 30 random characters and their CRC-32 in 6 base-62 digits.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKED_PREFIXES = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
                    "npm_": "npm"}

SPANS = T.StructType([T.StructField("secrets", T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType())])))])
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def keyword_automaton() -> ahocorasick.Automaton:
    """All keywords; those of assignments in every mix of letter cases."""
    found = ahocorasick.Automaton()
    for word in ASSIGN_WORDS:
        for letters in product(*({c, c.upper()} for c in word)):
            found.add_word("".join(letters), ("assign", len(word)))
    found.add_word("AKIA", ("access", 4))
    for prefix, kind in CHECKED_PREFIXES.items():
        found.add_word(prefix, (kind, len(prefix)))
    found.make_automaton()
    return found


def checksum_holds(random_part: str, digits: str) -> bool:
    value = 0
    for c in digits:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(random_part.encode())


def find_secrets(text: str | None, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then kind.

    Spans of one kind never overlap: each search goes on where the kind's last match ended,
    also if that match was too short to count.
    """
    if not text:
        return []
    spans, ended = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in keywords.iter(text):
        start = last - length + 1
        if start < ended[kind]:
            continue
        pattern = {"assign": ASSIGN, "access": ACCESS}.get(kind, CHECKED)
        if not (match := pattern.match(text, start)):
            continue
        ended[kind] = match.end()
        if (len(match[1]) >= ASSIGNED_CHARS if kind == "assign" else
                match.end() - start >= ACCESS_CHARS if kind == "access" else
                checksum_holds(match[1], match[2])):
            spans.append((kind, start, match.end()))
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end) that is empty for clean,
    empty and null texts.  An existing column of that name is replaced."""
    cache: list = []

    def compute(batch: pa.RecordBatch) -> list:
        if not cache:
            cache.append(keyword_automaton())
        texts = batch.column(text_column).to_pylist()
        return [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, cache[0])]
                          for t in texts], ARROW_SPANS)]

    return add_columns(docs, SPANS, compute)


def redact(text: str | None, spans: list[tuple[str, int, int]], mask: str) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by ``mask``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += text[at:start], mask
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def mask_secrets(docs: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its texts masked, in one pass over each text; null texts stay null."""
    cache: list = []

    def compute(batch: pa.RecordBatch) -> list:
        if not cache:
            cache.append(keyword_automaton())
        return [pa.array([redact(t, find_secrets(t, cache[0]), mask) for t in batch.column(text_column).to_pylist()], pa.string())]

    return add_columns(docs, T.StructType([T.StructField(text_column, T.StringType())]), compute).select(*[F.col(f"`{c}`") for c in docs.columns])
