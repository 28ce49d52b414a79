"""SentencePiece byte-pair encoding by merge rounds over flat arrays.

The letters of many words lie in one array.  In each round every word finds the best
rank among its neighbouring pieces and merges them wherever they occur, from the left;
then the array closes its gaps.  Words without a pair are done.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shroud.llm.tables import read

SPACE = "▁"  # stands for a space in pieces
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
NO_RANK = np.iinfo("i4").max
CHUNK_LETTERS = 1 << 20  # letters encoded at once, or one longer text
KNOWN_WORDS = 200_000  # words that a task remembers
LONGEST_KNOWN = 40


class PieceTokenizer:
    """A byte-pair model with byte fallback that keeps white space, from the bytes of
    its file.  Other kinds of model raise ValueError."""

    def __init__(self, definition: bytes):
        model = SentencePieceProcessor(model_proto=definition)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        plain = {names[i]: i for i in range(size) if not model.is_byte(i) and i not in special}
        spans = any(SPACE in p.lstrip(SPACE) or ("\n" in p and p != "\n") for p in plain)
        if spans or any(map(model.is_unused, range(size))) or model.normalize(" a  ﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError("not a byte-pair model that keeps texts as they are and words apart")
        self.size, self.end = size, model.eos_id()
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "i8")
        if not all(map(model.is_byte, self.bytes.tolist())):
            raise ValueError("not a model with byte fallback")
        byte_of = {int(i): bytes([b]) for b, i in enumerate(self.bytes)}
        self.labels = [b"" if i in special else byte_of.get(i) or names[i].replace(SPACE, " ").encode() for i in range(size)]

        letters = {ord(p): i for p, i in plain.items() if len(p) == 1}
        self.letters = np.arange(0x110000) + size  # letters without a piece
        self.letters[list(letters)] = list(letters.values())
        scores = {p: model.get_score(i) for p, i in plain.items() if len(p) > 1}
        order = {s: rank for rank, s in enumerate(sorted(set(scores.values()), reverse=True))}
        made = {}
        for piece, score in scores.items():
            for cut in range(1, len(piece)):
                sides = [self._part(part, plain) for part in (piece[:cut], piece[cut:])]
                if None not in sides:
                    made[sides[0] << 32 | sides[1]] = plain[piece], order[score]
        keys = sorted(made) or [-1]
        self.keys = np.array(keys, "i8")
        self.pieces, self.ranks = np.array([made.get(k, (0, NO_RANK)) for k in keys], "i8").T
        # pieces of the lowest rank are only parts of each other: runs of spaces
        self.last = max(order.values(), default=-1)
        lowest = {i for i, rank in made.values() if rank == self.last}
        self.tied = {k: i for k, (i, rank) in made.items() if rank == self.last}
        if any(rank != self.last and (k >> 32 in lowest or k & 0xFFFFFFFF in lowest) for k, (_, rank) in made.items()):
            self.last = -1
        self.known: dict[str, bytes] = {}

    def _part(self, part: str, plain: dict[str, int]) -> int | None:
        return plain.get(part, self.size + ord(part) if len(part) == 1 else None)

    def _pairs(self, symbols: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of pairs of symbols."""
        key = symbols << 32 | after
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.ranks[at], NO_RANK), self.pieces[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as little-endian 32-bit numbers."""
        symbols = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), "i8", len(words)))
        rank, piece = self._pairs(symbols, np.append(symbols[1:], -1))
        rank[np.flatnonzero(np.diff(word, append=-1))] = NO_RANK  # the last of a word has no pair
        done = []
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(rank, starts)
            for i in np.flatnonzero(best == self.last):
                run = slice(starts[i], starts[i] + sizes[i])
                merged = self._merge_tied(symbols[run].tolist())
                done.append((word[run][: len(merged)], np.array(merged)))
            finished = np.repeat((best == NO_RANK) | (best == self.last), sizes)
            if finished.any():
                over = np.repeat(best == NO_RANK, sizes)
                done.append((word[over], symbols[over]))
                symbols, word, rank, piece = (a[~finished] for a in (symbols, word, rank, piece))
                best, sizes = best[(best != NO_RANK) & (best != self.last)], sizes[(best != NO_RANK) & (best != self.last)]
            if len(word):
                merging = self._leftmost(np.flatnonzero(rank == np.repeat(best, sizes)), symbols, word, rank, piece)
                symbols[merging] = piece[merging]
                kept = np.ones(len(word), bool)
                kept[merging + 1] = False
                places = (np.cumsum(kept) - 1)[merging]
                symbols, word, rank, piece = (a[kept] for a in (symbols, word, rank, piece))
                touched = np.zeros(len(word), bool)
                touched[places] = touched[np.maximum(places - 1, 0)] = True
                changed = np.flatnonzero(touched)
                after = np.minimum(changed + 1, len(word) - 1)
                rank[changed], piece[changed] = self._pairs(symbols[changed], symbols[after])
                rank[changed[(word[changed] != word[after]) | (after == changed)]] = NO_RANK
        return self._as_bytes(done, len(words))

    def _leftmost(self, at: np.ndarray, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Those of the best pairs that merge in this round: of overlapping ones every
        other, and none behind a merge whose piece has a better pair at once."""
        place = np.arange(len(at))
        first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        at = at[(place - first) % 2 == 0]
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(word) - 1)
        joined = np.diff(at, prepend=-9) == 2  # the piece before has just merged as well
        left = np.where(joined, piece[np.maximum(at - 2, 0)], symbols[before])
        own = piece[at]
        left_rank = np.where((at > 0) & (word[before] == word[at]), self._pairs(left, own)[0], NO_RANK)
        right_rank = np.where((at + 2 < len(word)) & (word[after] == word[at]), self._pairs(own, symbols[after])[0], NO_RANK)
        better = np.minimum(left_rank, right_rank) <= rank[at]
        if better.any():
            passed = np.cumsum(better) - better
            starts = np.flatnonzero(np.diff(word[at], prepend=-1))
            at = at[passed == np.repeat(passed[starts], np.diff(starts, append=len(at)))]
        return at

    def _merge_tied(self, symbols: list[int]) -> list[int]:
        """Merges pairs of equal rank, always the leftmost there is."""
        merged = []
        for s in symbols:
            merged.append(s)
            while len(merged) > 1 and (made := self.tied.get(merged[-2] << 32 | merged[-1])) is not None:
                merged[-2:] = [made]
        return merged

    def _as_bytes(self, done: list[tuple[np.ndarray, np.ndarray]], count: int) -> list[bytes]:
        word, symbols = (np.concatenate(c) for c in zip(*done)) if done else (np.zeros(0, "i8"), np.zeros(0, "i8"))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        bare = symbols >= self.size
        if bare.any():
            letters = symbols[bare] - self.size
            lengths = np.ones(len(symbols), "i8")
            lengths[bare] = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
            word, symbols, bare = (np.repeat(a, lengths) for a in (word, symbols, bare))
            symbols[bare] = self.bytes[np.frombuffer(letters.astype("<u4").tobytes().decode("utf-32-le").encode(), "u1")]
        ends = (4 * np.searchsorted(word, np.arange(count + 1))).tolist()
        ids = symbols.astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of each text, without an end id."""
        chunk, letters = [], 0
        for text in texts:
            chunk.append(WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            letters += len(text or "")
            if letters >= CHUNK_LETTERS:
                yield from self._encode_chunk(chunk)
                chunk, letters = [], 0
        yield from self._encode_chunk(chunk)

    def _encode_chunk(self, chunk: list[list[str]]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = list(set().union(*chunk).difference(self.known))
        self.known.update(zip(words, self.encode_words(words)))
        coded = [b"".join(map(self.known.__getitem__, text)) for text in chunk]
        for w in words:
            if len(w) > LONGEST_KNOWN:
                del self.known[w]
        return coded

    def decode(self, ids: list[int]) -> str:
        """The text of tokens.  Control tokens have none, nor have numbers outside the
        vocabulary; bytes that are no UTF-8 become replacement characters."""
        text = b"".join([self.labels[i] for i in ids if 0 <= i < self.size])
        return text.removeprefix(b" ").decode("utf-8", "replace")


_ready: dict[bytes, PieceTokenizer] = {}


def ready_tokenizer(definition: bytes) -> PieceTokenizer:
    """The tokenizer of a definition, built once in each worker process."""
    if definition not in _ready:
        _ready.clear()
        _ready[definition] = PieceTokenizer(definition)
    return _ready[definition]


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's tokens and what they decode to: ``<id_col>, ids, decoded``.

    ``model`` is the path of the model's file.  The whole text is encoded and an end id
    follows; null and empty texts have that id only and decode to an empty text.  Null
    ids and repeated rows are encoded like others; other columns are not read.
    """
    with open(model, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ready_tokenizer(shared.value)
        end = np.array([tokenizer.end], "<u4").tobytes()
        for batch in batches:
            coded = [ids + end for ids in tokenizer.encode(batch.column(1).to_pylist())]
            ends = np.cumsum([0, *[len(c) // 4 for c in coded]]).astype("i4")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            texts = pa.array([tokenizer.decode(np.frombuffer(c, "<i4").tolist()) for c in coded], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, texts], [id_col, "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, decoded string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Every document encoded and decoded: its number of tokens, and digests of its ids
    and of the decoded text."""
    coded = encode(read(spark, base, "documents", "doc_id", "text"), model or default_model())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
