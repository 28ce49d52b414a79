"""Byte-pair encoding by an automaton over tokens, and decoding by its labels.

The automaton reads tokens and accepts exactly the sequences that byte-pair
encoding produces.  It starts with one state per symbol and an arc between any
two.  Every merge, in order of rank, adds one gadget: a state for the merged
token, which takes over the incoming arcs of the left token and the outgoing
arcs of the right one, after which the arc between those two goes.  Of all ways
to cut a word into tokens, just one is a path of the finished automaton.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from shroud.llm.tables import read

CACHED_WORDS = 100_000  # words and arcs that a task remembers, twice at most
LIBRARY_WORDS = 500_000  # the same when the tokenizers library encodes them
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to the tokenizer
SPACE = regex.compile("[\t-\r \x85\xa0  -     　]+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself where Latin-1 prints it, else
    the next one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeAutomaton:
    """The automaton of a vocabulary (token to id) and its merges in order.

    Its gadgets are kept, not the full table of arcs, which would grow with the
    square of the vocabulary.  An arc is looked up in a table that is filled when
    it is first needed, by following the gadgets that made or removed it.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        size = max(vocab.values()) + 1
        self.born, self.left, self.right = array("i", [-1] * size), array("i", [-1] * size), array("i", [-1] * size)
        self.merged: dict[tuple[int, int], int] = {}
        reached = {i for i in vocab.values()} - {vocab[a + b] for a, b in merges}
        for step, (a, b) in enumerate(merges):
            u, v, w = vocab[a], vocab[b], vocab[a + b]
            if self.born[w] >= 0:
                raise ValueError(f"two merges make the token {a + b!r}")
            if u in reached and v in reached and self._arc(u, v, step):
                reached.add(w)
            self.merged[u, v] = step
            self.born[w], self.left[w], self.right[w] = step, u, v
        self.inner = {t: i for t, i in vocab.items() if i in reached and not (word_end and t.endswith(word_end))}
        self.final = {t.removesuffix(word_end): i for t, i in vocab.items() if i in reached and t.endswith(word_end)}
        self.reach: dict[str, int] = {}  # length of the longest token with the same first three letters
        for token in [*self.inner, *self.final]:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 2))
        self.longest = max(self.reach.values())
        self.arcs = Remembered(lambda pair: self._arc(*pair, len(merges)), CACHED_WORDS)

    def _arc(self, s: int, t: int, step: int) -> bool:
        """Whether an arc led from ``s`` to ``t`` before merge number ``step``."""
        while True:
            removed = self.merged.get((s, t))
            if removed is not None and removed < step:
                return False
            if self.born[s] < 0 and self.born[t] < 0:
                return True
            if self.born[t] >= self.born[s]:
                step, t = self.born[t] + 1, self.left[t]
            else:
                step, s = self.born[s], self.right[s]

    def encode(self, word: str) -> list[int]:
        """Tokens of a word, given in the vocabulary's letters.

        From each state, the longest token that an arc allows comes next.  A place that
        leads nowhere is left for good, since a single path leads to it.
        """
        size, path, dead = len(word), [], set()
        begin, end, state = 0, min(len(word), self.reach.get(word[:3], 2)), -1
        while begin < size:
            while end > begin:
                token = self.final.get(word[begin:]) if end == size else None if end in dead else self.inner.get(word[begin:end])
                if token is not None and (state < 0 or self.arcs[state, token]):
                    break
                end -= 1
            if end > begin:
                path.append((token, begin))
                begin, end, state = end, min(size, end + self.reach.get(word[end : end + 3], 2)), token
            elif not path:
                raise ValueError(f"the vocabulary has no letters for {word!r}")
            else:
                dead.add(begin)
                end, begin = begin - 1, path.pop()[1]
                state = path[-1][0] if path else -1
        return [token for token, _ in path]


class Remembered(dict):
    """Values of a function by its argument.  When ``limit`` are held, those not
    asked for since the last time that happened are forgotten."""

    def __init__(self, function: Callable, limit: int = 200_000):
        self.function, self.limit, self.older = function, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        self[key] = value
        return value


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """A word-end byte-pair tokenizer, from the text of its JSON file: composes
    characters (NFC), lower-cases, drops white space, splits words by the file's
    pattern and encodes each by :class:`MergeAutomaton`, or by the tokenizers
    library, which gives the same ids in less time."""

    def __init__(self, definition: str, by_library: bool = False):
        spec = json.loads(definition)
        model = spec["model"]
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a lower-casing word-end BPE tokenizer")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*model["vocab"].values(), *self.special.values()]) + 1
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern)
        self.newer_split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.newer_case = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        if by_library:
            merges = Tokenizer.from_str(definition).model
            self.encode_word = lambda word: [token.id for token in merges.tokenize(word)]
        else:
            self.automaton = MergeAutomaton(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"] or "")
            self.encode_word = self.automaton.encode
        self.letters = byte_letters()
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        limit = LIBRARY_WORDS if by_library else CACHED_WORDS
        self.pieces = Remembered(self._piece, limit)
        self.chunks = Remembered(self._chunk, limit)

    def _piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return _as_bytes(self.encode_word(piece))

    def _chunk(self, chunk: str) -> bytes:
        if not chunk.isascii():
            if "Cn" in map(unicodedata.category, chunk):
                # characters newer than Python's tables: the library knows which are letters
                newer = self.newer_split.pre_tokenize_str(self.newer_case.normalize_str(chunk))
                return b"".join([self.pieces[piece] for piece, _ in newer])
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        chunk = chunk.lower()
        if chunk.isalpha():
            return self.pieces[chunk]
        return b"".join(map(self.pieces.__getitem__, self.split.findall(chunk)))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        if self.marks and "<|" in text:
            parts = self.marks.split(text)
            return b"".join(_as_bytes([self.special[p]]) if i % 2 else self._words(p) for i, p in enumerate(parts))
        return self._words(text)

    def _words(self, text: str) -> bytes:
        words = [w for w in SPACE.split(text) if w] if any(c in text for c in SEPARATORS) else text.split()
        return b"".join(map(self.chunks.__getitem__, words))


def definition_of(path: str) -> str:
    """A tokenizer's file, read once where the job is planned and sent to tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


_ready: dict[tuple[str, bool], WordTokenizer] = {}


def ready_tokenizer(definition: str, by_library: bool = False) -> WordTokenizer:
    """The tokenizer of a definition, built once in each worker process."""
    key = definition, by_library
    if key not in _ready:
        _ready.clear()
        _ready[key] = WordTokenizer(*key)
    return _ready[key]


_labels: dict[str, dict[int, str]] = {}


def labels_of(definition: str) -> dict[int, str]:
    """What each token of a definition stands for, read once in each worker process."""
    if definition not in _labels:
        spec = json.loads(definition)
        _labels.clear()
        _labels[definition] = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return _labels[definition]


def as_text(ids: list[int], labels: dict[int, str]) -> str:
    return " ".join([labels[i] for i in ids if i in labels])


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """One row per document: ``<id_col>, ids``, the tokens of its whole text, and what
    they decode to in a column ``decoded`` if asked for.

    ``tokenizer`` is the path of the tokenizer's file.  Null and empty texts have
    no tokens.  Null ids and repeated rows are encoded like others; other columns
    are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ready_tokenizer(shared.value)
        for batch in batches:
            coded = [tokens.encode(t.as_py() or "") for t in batch.column(1)]
            ends = np.cumsum([0, *[len(c) // 4 for c in coded]]).astype("i4")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            columns = {id_col: batch.column(0), "ids": ids}
            if decoded:
                labels = labels_of(shared.value)
                columns["decoded"] = pa.array([as_text(np.frombuffer(c, "<i4").tolist(), labels) for c in coded], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>" + ", decoded string" * decoded)


def decode(coded: DataFrame, tokenizer: str) -> DataFrame:
    """``coded`` with a column ``decoded`` behind its own (replacing one of that
    name): the labels of the tokens in ``ids``, joined by spaces.  Null ids give
    null; numbers outside the vocabulary have no label and are left out."""
    shared = coded.sparkSession.sparkContext.broadcast(definition_of(tokenizer))
    kept = coded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = labels_of(shared.value)
        for batch in batches:
            texts = [None if x is None else as_text(x, labels) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, decoded string")


def encode_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded and decoded: its number of tokens, and digests of
    its ids and of the decoded text."""
    coded = encode(read(spark, base, "documents", "doc_id", "text"), tokenizer or default_tokenizer(), decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
