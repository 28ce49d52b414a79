"""Probability of texts under a unigram model of words and subwords.

A token is written either as a whole word, as often as the training texts of a
language have it, or as a sequence of vocabulary pieces, with the chance that a
word is new.  Its probability is the sum over all these ways, and that of a text
is the sum over the languages it could be in.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.bpe import WordTokenizer, default_tokenizer, definition_of, ready_tokenizer
from shroud.llm.tables import read, written

HELD_PARTS = 10  # one part in so many of the documents is not learned from
COUNTED = 400_000  # distinct tokens that a task counts before it hands them on
FREQUENT = 200_000  # the most frequent tokens, which tasks look up by themselves
UNSEEN = 0.1  # added to every count
LN10 = log(10)


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words of a text in UTF-8, A-Z lower-cased, split at ASCII white space."""
    return text.lower().split() if text else []


def token_counts(docs: DataFrame, languages: int) -> DataFrame:
    """``token, n, n0, n1, ...``: each distinct token of ``text``, and how often the
    documents that are not ``held_out`` have it, in all and in each language.
    Tasks add up what they can before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: list[dict[bytes, int]] = [{} for _ in range(languages)]
        for batch in batches:
            texts = pc.cast(batch.column(0), pa.binary()).to_pylist()
            for text, held, language in zip(texts, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                add, known = (0, counts[0]) if held else (1, counts[language])
                for token in tokens_of(text):
                    known[token] = known.get(token, 0) + add
                if sum(map(len, counts)) > COUNTED:
                    yield from map(counted, range(languages), counts)
                    counts = [{} for _ in range(languages)]
        yield from map(counted, range(languages), counts)

    partial = docs.select("text", "held_out", "language").mapInArrow(run, "language int, token binary, n long")
    own = [F.sum(F.when(F.col("language") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(languages)]
    return partial.groupBy("token").agg(F.sum("n").alias("n"), *own)


def counted(language: int, counts: dict[bytes, int]) -> pa.RecordBatch:
    columns = [pa.array([language] * len(counts), pa.int32()), pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["language", "token", "n"])


def spelled(token: bytes, tokenizer: WordTokenizer) -> str:
    """A token in the vocabulary's letters."""
    text = token.decode("latin-1")
    return text if text.isascii() and text.isprintable() else text.translate(tokenizer.letters)


def piece_scores(tokens: DataFrame, definition: str) -> np.ndarray:
    """Natural logarithm of each vocabulary piece's probability, by its number: how
    often the training texts' distinct words are encoded with it."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ready_tokenizer(shared.value)
        total = np.zeros(tokenizer.size, "i8")
        for batch in batches:
            for token in batch.column(0).to_pylist():
                for piece in tokenizer.automaton.encode(spelled(token, tokenizer)):
                    total[piece] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    found = tokens.filter("n > 0").select("token").mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    tokenizer = ready_tokenizer(definition)
    pieces = [*tokenizer.automaton.inner.values(), *tokenizer.automaton.final.values()]
    scores = np.full(tokenizer.size, -np.inf)
    scores[pieces] = UNSEEN
    for piece, n in found.collect():  # no more rows than the vocabulary has pieces
        scores[piece] += n
    scores[pieces] = np.log(scores[pieces] / scores[pieces].sum())
    return scores


def marginal(word: str, inner: dict[str, float], final: dict[str, float], longest: int) -> float:
    """Natural logarithm of the probability of a word, summed over all ways to cut
    it into pieces, of which the last must end a word."""
    size = len(word)
    before = [0.0]
    for end in range(1, size + 1):
        scores = final if end == size else inner
        ways = []
        for begin in range(max(0, end - longest), end):
            score = scores.get(word[begin:end])
            if score is not None:
                ways.append(before[begin] + score)
        most = max(ways, default=-np.inf)
        before.append(most if len(ways) < 2 else most + log(sum([exp(w - most) for w in ways])))
    return before[size]


def token_scores(tokens: DataFrame, pieces: np.ndarray, definition: str, totals: np.ndarray, distinct: np.ndarray) -> DataFrame:
    """``token, n, base, s0, s1, ...``: log10 probabilities of each token, by its
    count alone and by the model of each language.  ``totals`` and ``distinct`` are
    the numbers of training tokens, in all and then for each language."""
    shared = tokens.sparkSession.sparkContext.broadcast((definition, pieces))
    base_total = totals[0] + UNSEEN * (distinct[0] + 1)
    mass = np.maximum(totals[1:] + distinct[1:], 1)
    new = np.log(np.maximum(distinct[1:], 1) / mass)  # chance of a word that is spelled out
    names = [f"s{k}" for k in range(len(mass))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, scores = shared.value
        tokenizer = ready_tokenizer(text)
        automaton = tokenizer.automaton
        inner = {t: scores[i].item() for t, i in automaton.inner.items()}
        final = {t: scores[i].item() for t, i in automaton.final.items()}
        for batch in batches:
            n, *own = [c.to_numpy() for c in batch.columns[1:]]
            spelling = np.array([marginal(spelled(t, tokenizer), inner, final, automaton.longest) for t in batch.column(0).to_pylist()])
            with np.errstate(divide="ignore"):
                score = [np.logaddexp(np.log(c / m), w + spelling) / LN10 for c, m, w in zip(own, mass, new)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.log10((n + UNSEEN) / base_total)), *map(pa.array, score)], ["token", "n", "base", *names])

    return tokens.mapInArrow(run, f"token binary, n long, base double, {', '.join(f'{c} double' for c in names)}")


def frequent(tokens: DataFrame, most: int) -> DataFrame:
    """The tokens with the highest counts, ``most`` at most: all above a count that
    a histogram of counts gives."""
    height = F.floor(F.log2(F.col("n") + 1) * 8)
    taken, least = 0, None
    for level, size in sorted(tokens.groupBy(height).count().collect(), reverse=True):
        taken += size
        if taken > most:
            break
        least = level
    return tokens.filter(height >= least) if least is not None else tokens.limit(0)


def score_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """One row per document: ``<id_col>, held_out, n_tokens, n_known, train_tokens,
    base_score, score``.

    ``score`` is the log10 probability of the whole text: of its words and an end.
    ``base_score`` is that of a model that only counts tokens.  Both learn from the
    documents that are not ``held_out``, which a checksum of the id decides.
    ``n_known`` counts the tokens that those have, of ``train_tokens`` in all.

    ``language_col`` is only learned from; there is a model for each of its values,
    so it should have few.  ``tokenizer`` is the path of the file whose vocabulary
    spells new words.

    Null and empty texts are just an end.  Documents without a language are a
    language of their own; those without an id are learned from; repeated rows
    count and are scored each; other columns are not read.
    """
    held = F.coalesce(F.crc32(F.col(id_col).cast("string")) % HELD_PARTS == 0, F.lit(False))
    language = F.coalesce(F.col(language_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held.alias("held_out"), language.alias("language"))
    ends = {r["language"]: r["count"] for r in texts.filter(~F.col("held_out")).groupBy("language").count().orderBy("language").collect()} or {"": 0}
    place = F.array_position(F.array(*map(F.lit, ends)), F.col("language")) - 1
    definition = definition_of(tokenizer)
    tokens = written(token_counts(texts.withColumn("language", place.cast("int")), len(ends)), "tokens")
    counts = ["n", *(f"n{k}" for k in range(len(ends)))]
    found = np.array(tokens.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in counts), *(F.count_if(F.col(c) > 0) for c in counts)).first(), "i8").reshape(2, -1)
    end_counts = np.array([sum(ends.values()), *ends.values()])
    totals, distinct = found[0] + end_counts, found[1] + (end_counts > 0)
    scored = written(token_scores(tokens, piece_scores(tokens, definition), definition, totals, distinct), "scores")

    # the end of a text is one more token; its language has the share of its documents
    sums = ["n_known", "base_score", *(f"s{k}" for k in range(len(ends)))]
    end_scores = np.log10(np.maximum(end_counts[1:], UNSEEN) / np.maximum(totals[1:] + distinct[1:], 1)) + np.log10(np.maximum(end_counts[1:], 1) / max(end_counts[0], 1))
    end = np.array([end_counts[0] > 0, log10((end_counts[0] + UNSEEN) / (totals[0] + UNSEEN * (distinct[0] + 1))), *end_scores])

    columns = [(F.col("n") > 0).cast("double").alias("n_known"), F.col("base").alias("base_score"), *sums[2:]]
    head = frequent(scored, FREQUENT).select("token", *columns).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((head["token"].map(bytes).tolist(), head[sums].to_numpy("f8")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known = shared.value
        known = np.vstack([known, np.zeros(len(sums))])  # the last is for tokens that are not frequent
        number = dict(zip(names, range(len(names)))).get
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            total, rare = np.zeros((len(batch), len(sums))), []
            size = np.ones(len(batch), "i8")
            for i, text in enumerate(pc.cast(batch.column(1), pa.binary()).to_pylist()):
                words = tokens_of(text)
                at = np.fromiter(map(number, words, repeat(-1)), "i8", len(words))
                total[i] = end + known[at].sum(0)
                size[i] += len(words)
                rare.append([words[k] for k in np.flatnonzero(at < 0)])
            rows = pa.array(np.arange(row, row + len(batch)))
            row += len(batch)
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column(0), batch.column(2), pa.array(size), *map(pa.array, total.T), pa.array(rare, pa.list_(pa.binary()))],
                ["row", "id", "held_out", "n_tokens", *sums, "rare"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    doubles = ", ".join(f"{c} double" for c in sums)
    parts = written(
        texts.select("id", "text", "held_out").mapInArrow(run, f"row long, id {kind}, held_out boolean, n_tokens long, {doubles}, rare array<binary>"), "parts"
    )
    rest = parts.select("row", F.explode("rare").alias("token")).join(scored, "token").select("row", *columns)
    more = rest.groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in sums))
    whole = parts.drop("rare").join(more, "row", "left").withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in sums})
    likeliest = F.array_max(F.array(*sums[2:]))
    score = likeliest + F.log10(sum((F.pow(F.lit(10.0), F.col(c) - likeliest) for c in sums[2:]), F.lit(0.0)))
    return whole.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", F.col("n_known").cast("long").alias("n_known"),
        F.lit(int(totals[0])).cast("long").alias("train_tokens"), "base_score", score.alias("score"),
    )


def score_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """The log probability of every document."""
    return score_texts(read(spark, base, "documents", "doc_id", "text", "lang"), tokenizer or default_tokenizer())
