"""Secrets in texts: found by keyword, matched in place, checked by checksum."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.tables import read

#: Kind, the keywords one of which begins a match, the pattern tried there, the
#: group (0: all) whose length counts, and its least length.
KEYWORD_KINDS = [
    (
        "assign",
        ["password", "passwd", "secret", "token", "apikey", "api_key"],
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        2,
        12,
    ),
    ("access", ["akia"], re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    (
        "checksummed",
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
        re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        0,
        40,
    ),
]
#: Runs of hexadecimal digits begin with no keyword; their pattern is its own filter.
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "checksummed"]
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = "array<struct<start:long,kind_order:int,kind:string,end:long>>"


def checksum_holds(token: str) -> bool:
    """Whether the last 6 of 36 characters behind the prefix are the CRC-32 of
    the first 30, written in base 62."""
    body, digits = token[4:34], token[34:]
    value = 0
    for c in digits:
        value = value * 62 + BASE62.index(c)
    return zlib.crc32(body.encode()) == value


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for k, (_, words, *_) in enumerate(KEYWORD_KINDS):
        for word in words:
            automaton.add_word(word, (k, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, str, int]]:
    """``(start, order of kind, kind, end)`` of every secret, in this order.

    Matches of one kind do not overlap: each starts at the first keyword behind
    the one before, whether or not that was long enough to count.
    """
    lower = text.lower()
    if len(lower) != len(text):  # a letter whose small form is two letters would shift what follows
        lower = "".join(c.lower() if c < "\x80" else c for c in text)
    found, free = [], [0] * len(KEYWORD_KINDS)
    for last, (k, size) in keywords.iter(lower):
        start = last - size + 1
        if start < free[k]:
            continue
        kind, _, pattern, group, least = KEYWORD_KINDS[k]
        match = pattern.match(text, start)
        if match is None:
            continue
        free[k] = match.end()
        if match.end(group) - match.start(group) < least or kind == "checksummed" and not checksum_holds(match[0]):
            continue
        found.append((start, KINDS.index(kind), kind, match.end()))
    order = KINDS.index("hex")
    found += [(m.start(), order, "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, secrets``, an array of ``start,
    kind_order, kind, end`` in characters, end exclusive.

    Kinds: ``assign`` (a keyword, ``:`` or ``=``, then 12 or more characters),
    ``access`` (cloud access keys), ``hex`` (16 or more digits), and
    ``checksummed`` (tokens that end in their own checksum, which must hold).

    Null and empty texts hold none.  Null ids and repeated rows are scanned like
    others; other columns are not read.
    """
    id_type = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = keyword_automaton()
        for batch in batches:
            found = [find_secrets(t, keywords) if t else [] for t in batch.column(1).to_pylist()]
            rows = [[{"start": s, "kind_order": o, "kind": k, "end": e} for s, o, k, e in x] for x in found]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("kind_order", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], [id_col, "secrets"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type.simpleString()}, secrets {SPANS}")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``[SECRET]``;
    overlapping ones together by one.  Texts without secrets stay as they are."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = keyword_automaton()
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [masked(t, find_secrets(t, keywords)) if t else t for t in batch.column(at).to_pylist()]
            columns = [pa.array(texts, batch.schema.field(at).type) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, docs.schema)


def masked(text: str, secrets: list[tuple[int, int, str, int]]) -> str:
    parts, done = [], 0
    for start, _, _, end in secrets:
        if start >= done:
            parts += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: how many of each kind that needs no checksum,
    a digest of those, and all spans as ``kind:start:end``."""
    found = scan(read(spark, base, "documents", "doc_id", "text"))
    spans = lambda xs: F.array_join(F.transform(xs, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("secrets", lambda s: s["kind"] != "checksummed")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans(plain), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans")
    )
