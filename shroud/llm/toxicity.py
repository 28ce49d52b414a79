"""Toxicity of documents by a chain of linear models.

Each category has a logistic regression over the beginnings of a text's words and
the probabilities of the categories before it.  While learning, those come from
models that did not see the document, as they will when new texts are judged.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.bpe import Remembered
from shroud.llm.tables import read, written
from shroud.llm.vectors import sampled

CATEGORIES = ("quality", "toxic")  # in the order of the chain
SAMPLE = 10_000  # labelled documents to learn from
FOLDS = 3
MIN_TEXTS = 5  # sampled texts that must have a feature
TELLING = 200  # features of each category: those that tell most about it
RIDGE = 1.0
THRESHOLD = 0.5
RUNS = re.compile(r"\w+|[^\w\s]+")


def chunk_features(chunk: str) -> tuple[str, ...]:
    """The first 4 and 5 letters of each word in a lower-case chunk of text, which
    stand for all its endings, and the first 3 characters of other runs."""
    found = []
    for run in RUNS.findall(chunk):
        found += [run[:4], run[:5]] if run[0].isalnum() else [run[:3]]
    return tuple(dict.fromkeys(found))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the columns, then the constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = sigmoid(x @ weights)
        slope = x.T @ (p - y) + RIDGE * weights
        bend = (x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + RIDGE * np.eye(x.shape[1])
        weights -= np.linalg.solve(bend, slope)
    return weights


@dataclass
class Chain:
    """Features by number; for each category in order, their weights, those of the
    categories before, and the constant."""

    categories: Sequence[str]
    features: dict[str, int]
    weights: list[np.ndarray]

    @classmethod
    def learn(cls, categories: Sequence[str], names: list[str], x: np.ndarray, y: np.ndarray) -> Chain:
        """``x`` has a row for each text and a column of 0 and 1 for each feature,
        ``y`` a column for each category."""
        fold = np.arange(len(x)) % FOLDS
        weights, before = [], np.zeros((len(x), 0))
        for wanted in y.T:
            use = telling(x, wanted)
            seen = np.column_stack([x[:, use], before])
            fitted = logistic(seen, wanted)
            full = np.zeros(len(names) + before.shape[1] + 1)
            full[[*use, *range(len(names), len(full))]] = fitted
            weights.append(full)
            unseen = np.zeros(len(x))
            for k in range(FOLDS):
                part = logistic(seen[fold != k], wanted[fold != k])
                unseen[fold == k] = sigmoid(seen[fold == k] @ part[:-1] + part[-1])
            before = np.column_stack([before, unseen])
        return cls(categories, {n: i for i, n in enumerate(names)}, weights)

    def probabilities(self, rows: np.ndarray, features: np.ndarray, texts: int) -> np.ndarray:
        """A row for each text and a column for each category, given which
        feature occurs in which row."""
        known = np.zeros((texts, 0))
        for w in self.weights:
            own, rest = w[: len(self.features)], w[len(self.features) :]
            score = np.bincount(rows, own[features], texts) + known @ rest[:-1] + rest[-1]
            known = np.column_stack([known, sigmoid(score)])
        return known


def telling(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The features whose share among texts of the category stands out most."""
    share = x.sum(0) / max(len(x), 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * max(y.sum(), 1))
    return np.sort(np.argsort(-np.abs(x[y > 0].sum(0) - y.sum() * share) / spread, kind="stable")[:TELLING])


def learn(labelled: DataFrame, categories: Sequence[str] = CATEGORIES) -> Chain:
    """Learn a chain from ``id, text`` and a column of 0 and 1 for each category.

    The rows come to where the job is planned, as numbers of features that several
    texts have; so give a sample.  Without rows, every probability will be 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(chunk_features)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [list(set().union(*map(known.__getitem__, set((t or "").lower().split())))) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string())), *batch.columns[2:]], ["id", "features", *categories])

    labels = [F.col(c).cast("int").alias(c) for c in categories]
    rows = labelled.select(F.col("id").cast("string"), "text", *labels)
    texts = written(rows.mapInArrow(run, f"id string, features array<string>, {', '.join(f'{c} int' for c in categories)}"), "texts")
    positive = [F.sum(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in categories]
    size = texts.agg(F.count("*").alias("n"), *positive).first()
    # how far the number of a category's texts with a feature is from what its share would be
    lift = [F.abs(F.col(c) - (size[c] or 0) / max(size["n"], 1) * F.col("n")) / F.sqrt("n") for c in categories]
    common = (
        texts.select(*categories, F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("n"), *positive)
        .filter(F.col("n") >= MIN_TEXTS)
        .orderBy(F.desc(F.greatest(*lift, F.lit(0.0))), "feature")
    )
    names = sorted(r["feature"] for r in common.select("feature").limit(2 * TELLING * len(categories)).collect())
    number = {f: i for i, f in enumerate(names)}

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.zeros((len(batch), len(number)), bool)
            for i, found in enumerate(batch.column(1).to_pylist()):
                x[i, [number[f] for f in found if f in number]] = True
            bits = pa.array([row.tobytes() for row in np.packbits(x, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), bits, *batch.columns[2:]], ["id", "bits", *categories])

    sample = texts.mapInArrow(marked, f"id string, bits binary, {', '.join(f'{c} int' for c in categories)}").toPandas().sort_values("id")
    bits = np.frombuffer(b"".join(sample["bits"]), "u1").reshape(len(sample), -1) if names and len(sample) else np.zeros((len(sample), 0), "u1")
    return Chain.learn(categories, names, np.unpackbits(bits, axis=1, count=len(names)), sample[list(categories)].to_numpy("f8"))


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES, size: int = SAMPLE) -> DataFrame:
    """Texts and labels of about ``size`` documents with a label in every category;
    of repeated labels, 1 holds."""
    whole = labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id").agg(*(F.max(c).alias(c) for c in categories))
    chosen = sampled(whole, "doc_id", whole.count(), size)
    return docs.select("doc_id", "text").join(chosen, "doc_id").withColumnRenamed("doc_id", "id")


def judging(chain: Chain) -> Callable[[pa.Array], np.ndarray]:
    """A function that gives a row of probabilities for each text."""
    number = chain.features
    known = Remembered(lambda chunk: tuple(number[f] for f in chunk_features(chunk) if f in number))

    def told(texts: pa.Array) -> np.ndarray:
        found = [set().union(*map(known.__getitem__, (t or "").lower().split())) for t in texts.to_pylist()]
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        features = np.fromiter((i for f in found for i in f), "i8", len(rows))
        return chain.probabilities(rows, features, len(found))

    return told


def judge(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``<category>_probability`` for each
    category of the chain, and ``toxic``: whether the last one is over ``threshold``.

    Whole texts are read; null and empty ones have no features and get the chain's
    answer to that.  Null ids and repeated rows are judged like others; other
    columns are not read.
    """
    names = [f"{c}_probability" for c in chain.categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probabilities = judging(chain)
        for batch in batches:
            told = probabilities(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, told.T), pa.array(told[:, -1] > threshold)], ["doc_id", *names, "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {', '.join(f'{n} double' for n in names)}, toxic boolean")


def without_toxic(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, whole, that :func:`judge` does not find toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probabilities = judging(chain)
        for batch in batches:
            yield batch.filter(pa.array(probabilities(batch.column(at))[:, -1] <= threshold))

    at = docs.columns.index("text")
    return docs.mapInArrow(run, docs.schema)


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document judged by a chain learned from the labelled ones."""
    docs = read(spark, base, "documents", "doc_id", "text")
    return judge(docs, learn(labelled_sample(docs, read(spark, base, "labels", "doc_id", *CATEGORIES))))
