"""Piece encoding against the sentencepiece library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shroud.llm import pieces

LETTERS = "abcdeiknrst  \n▁éñßü-=._/0123\x00\t😀中文字"


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(pieces.default_model(), "rb") as f:
        return f.read()


def test_tokens_and_texts_equal_the_library(model):
    own, library = pieces.PieceTokenizer(model), SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    texts = ["", " ", "  a", " " * 1000, "a" + " " * 57 + "b\n   \n  c ", "kids" * 400, "ab" * 900, "-" * 77, "▁▁a ▁"]
    texts += ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(90))) for _ in range(3000)]
    names = [library.id_to_piece(i) for i in range(300, 32000)]
    texts += ["".join(rng.choice(names) for _ in range(rng.randrange(9))) * rng.randrange(1, 4) for _ in range(3000)]
    for text, coded in zip(texts, own.encode(texts)):
        ids = np.frombuffer(coded, "<u4").tolist()
        assert ids == library.encode(text), text
        assert own.decode(ids) == library.decode(ids), text


def test_small_chunks_and_forgotten_words_change_nothing(model, monkeypatch):
    texts = [f"some words {i} again and again" for i in range(50)]
    expected = list(pieces.PieceTokenizer(model).encode(texts))
    monkeypatch.setattr(pieces, "CHUNK_LETTERS", 40)
    monkeypatch.setattr(pieces, "KNOWN_WORDS", 3)
    assert list(pieces.PieceTokenizer(model).encode(texts)) == expected


def test_rows_of_any_kind_are_encoded(spark, model):
    rows = [(1, "a b", 1), (1, "a b", 1), (None, "c", 2), (2, None, 3), (3, "", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    library = SentencePieceProcessor(model_proto=model)
    found = sorted(pieces.encode(docs, pieces.default_model()).collect(), key=str)
    expected = [(i, library.encode(t or "", add_eos=True), t or "") for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert pieces.encode(docs.limit(0), pieces.default_model()).collect() == []
