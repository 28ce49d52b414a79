"""Encoding against the tokenizers library, and packing of what it encodes."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shroud.llm import bpe, packing

ODD_TEXTS = [
    None, "", "  \n\t ", "don't DON'T we'RE 're", "a<|endoftext|>b <|startoftext|>", "<|endoftext", "ΣΑΣ ΟΔΟΣ İstanbul ǅ ß",
    "a\x1cb\x1f c\x00d​é é́ ́x", "日本語テキスト １２３ ½ ²", "a" * 5000, "ab" * 999, "\u0085 a﻿b", "word " * 9000,
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@pytest.fixture(scope="module", params=[False, True])
def own(request):
    return bpe.WordTokenizer(bpe.definition_of(bpe.default_tokenizer()), by_library=request.param)


def test_odd_texts_encode_and_decode_as_the_library_does(spark, library):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)) + [(None, "no id")], "doc_id long, text string").withColumn("ids", bpe.F.lit("clash"))
    path = bpe.default_tokenizer()
    rows = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    assert len(rows) == len(ODD_TEXTS) + 1
    for i, text in [*enumerate(ODD_TEXTS), (None, "no id")]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["ids"] == ids
        assert rows[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60))
def test_any_text_encodes_as_the_library_does(library, own, text):
    assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_automaton_applies_merges_in_order():
    letters = ["a", "b", "c"]
    merges = [("a", "a"), ("a", "b"), ("aa", "b"), ("b", "c"), ("aa", "aa")]
    vocab = {t: i for i, t in enumerate([*letters, *(a + b for a, b in merges)])}
    automaton = bpe.MergeAutomaton(vocab, merges)

    def merged(word: str) -> list[int]:
        parts = list(word)
        for a, b in merges:
            at, out = 0, []
            while at < len(parts):
                two = parts[at : at + 2] == [a, b]
                out.append(a + b if two else parts[at])
                at += 2 if two else 1
            parts = out
        return [vocab[p] for p in parts]

    words = [""]
    for _ in range(7):
        words = [w + x for w in words for x in letters]
        for word in words:
            assert automaton.encode(word) == merged(word)


def test_pieces_hold_whole_documents_without_gaps(spark, library):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    rows = packing.pack(docs, bpe.default_tokenizer()).collect()
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        assert own == [(k, a, len(ids[a : a + 4096]), zlib.crc32(ids[a : a + 4096].tobytes())) for k, a in enumerate(range(0, len(ids), 4096))]
    check_sequences(rows, 4096)


def check_sequences(rows, capacity: int) -> None:
    end: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(e <= capacity for e in end.values())


def test_rows_of_common_lengths_share_no_place(spark):
    lengths = [7] * 3000 + [3] * 1500 + list(range(1, 11)) * 20
    cut = spark.createDataFrame([(i % 2000, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    rows = packing.place(cut, 10).collect()
    assert len(rows) == len(lengths)
    check_sequences(rows, 10)


def test_nothing_to_pack(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), bpe.default_tokenizer()).count() == 0


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """By trying every place for every piece."""
    best = len(lengths)

    def put(at: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(lengths):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + lengths[at] <= capacity:
                put(at + 1, [*bins[:k], bins[k] + lengths[at], *bins[k + 1 :]])
        put(at + 1, [*bins, lengths[at]])

    put(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(lengths=st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_few_pieces_are_packed_as_well_as_can_be(lengths):
    counts = {n: lengths.count(n) for n in lengths}
    fillings = packing.pack_lengths(counts, 20)
    placed = [n for f in fillings for n in f.lengths * f.repeats]
    assert sorted(placed) == sorted(lengths) and all(sum(f.lengths) <= 20 for f in fillings)
    assert sum(f.repeats for f in fillings) == fewest_bins(sorted(lengths, reverse=True), 20)


def test_longest_token_is_found_once():
    automaton = bpe.MergeAutomaton({"a": 0, "b": 1, "ab": 2, "abab": 3}, [("a", "b"), ("ab", "ab")])
    automaton.reach = None
    assert automaton.longest == 4
