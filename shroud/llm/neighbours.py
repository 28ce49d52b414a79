"""Nearest vectors by multiprobe hashing.

A hash function projects a vector on a random direction and cuts the line into
cells; a few of them together name a bucket.  A query looks into its own bucket
and into neighbouring ones, in the order in which they are likely to hold a
vector at the distance of its neighbours, until enough of that likelihood is
covered in each table.  Queries whose neighbours turn out to be farther away than
most look again, into the buckets for that distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import erf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shroud.llm.blocks import block_pairs, in_blocks
from shroud.llm.tables import read, written
from shroud.llm.vectors import matrix, sampled, sizes, usable

NEIGHBOURS = 20
TABLES = 2
COVERED = 0.95  # likelihood that some table finds a neighbour at the typical distance
CELL = 2.0
BUCKET_ROWS = 1000  # vectors that are compared in the time that a visit to a bucket takes
FUNCTIONS = range(4, 16)  # of a table; cells are 4 bits of a bucket's number
MEASURED = 4000  # vectors that the share of buckets is measured with
WIDER = 2.0  # how much farther a query looks that found too few
FARTHEST = 2.0  # distance of opposite vectors
TRIED = 64  # queries that the typical distance is measured with
BLOCK_ROWS = 1024
HELD_ROWS = 1 << 18


@dataclass
class Hashing:
    """Directions and offsets of each table's functions; ``radius`` is the distance
    that neighbours typically have."""

    directions: np.ndarray  # table, function, component
    offsets: np.ndarray
    radius: float
    covered: float

    @classmethod
    def draw(cls, functions: int, size: int, radius: float) -> Hashing:
        rng = np.random.default_rng(5)
        directions = rng.standard_normal((TABLES, FUNCTIONS[-1], size))[:, :functions]
        return cls(directions, rng.random((TABLES, FUNCTIONS[-1]))[:, :functions], max(radius, 1e-6), 1 - (1 - COVERED) ** (1 / TABLES))

    @classmethod
    def fit(cls, points: np.ndarray, queries: np.ndarray, rows: int, radius: float) -> Hashing:
        """As many functions as make the search cheapest, as measured with some of the
        ``rows`` vectors and queries; none if one bucket can hold all.

        More functions pay as long as they spare comparisons.  Among vectors in groups
        they spare most; among random directions hardly any, so few functions are best.
        """
        best = cls.draw(0, points.shape[1], radius)
        if rows <= BUCKET_ROWS or not len(queries):
            return best
        least = np.inf
        for functions in FUNCTIONS:
            hashing = cls.draw(functions, points.shape[1], radius)
            cost = hashing.cost(points, queries, rows)
            if cost >= least:
                break
            best, least = hashing, cost
        return best

    def cost(self, points: np.ndarray, queries: np.ndarray, rows: int) -> float:
        """Vectors that a query is compared with, and as many for each bucket it visits."""
        total = 0.0
        for table in range(TABLES):
            held = self.buckets(points, table)
            for visited in self.probes(queries, np.full(len(queries), self.radius), table):
                total += rows * np.isin(held, visited).mean() + BUCKET_ROWS * len(visited)
        return total / len(queries)

    def places(self, points: np.ndarray, table: int) -> np.ndarray:
        return points @ self.directions[table].T / CELL + self.offsets[table]

    def buckets(self, points: np.ndarray, table: int) -> np.ndarray:
        return numbered(np.floor(self.places(points, table)).astype(int))

    def probes(self, points: np.ndarray, radius: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """The buckets that each point should look into for neighbours within its radius."""
        places = self.places(points, table)
        steps = np.arange(-4, 6)
        edges = np.floor(places)[..., None] + steps - places[..., None]
        below = 0.5 + 0.5 * np.vectorize(erf, otypes=[float])(edges * CELL / radius[:, None, None] / 2**0.5)
        chance = np.diff(below, axis=-1)
        order = np.argsort(-chance, axis=-1, kind="stable")
        chance = np.take_along_axis(chance, order, -1)
        cells = np.floor(places).astype(int)[..., None] + steps[order]
        for p, c in zip(chance.tolist(), cells):
            picks = np.array(list(likeliest(p, self.covered)), int)
            yield np.unique(numbered(c[np.arange(len(p)), picks]))


def numbered(cells: np.ndarray) -> np.ndarray:
    """Cells as one number; the outermost of 16 take in all beyond."""
    return (np.clip(cells + 8, 0, 15) << 4 * np.arange(cells.shape[-1])).sum(-1)


def likeliest(chances: list[list[float]], enough: float) -> Iterator[tuple[int, ...]]:
    """Choices of one cell per function, by falling product of their chances, until
    these add up to ``enough``.  Each function's chances are given falling."""
    first = 1.0
    for c in chances:
        first *= c[0]
    heap, total = [(-first, (0,) * len(chances), 0)], 0.0
    while heap and total < enough:
        chance, picks, moved = heapq.heappop(heap)
        total -= chance
        yield picks
        for i in range(moved, len(picks)):
            at = picks[i]
            if at + 1 < len(chances[i]) and chances[i][at + 1] > 0:
                heapq.heappush(heap, (chance / chances[i][at] * chances[i][at + 1], (*picks[:i], at + 1, *picks[i + 1 :]), i))


class Best:
    """The best matches of each query among those seen, and what a match must
    reach to be one of them."""

    def __init__(self, k: int):
        self.k, self.floor, self.held = k, {}, 0
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def see(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        least = np.array([self.floor.get(q, -np.inf) for q in queries.tolist()])
        most = self.k + 1  # one may be the query itself
        if scores.shape[1] > most:
            least = np.maximum(least, np.partition(scores, -most, axis=1)[:, -most])
        i, j = np.nonzero(scores >= least[:, None])
        own = queries[i] == ids[j]
        i, j = i[~own], j[~own]
        self.parts.append((queries[i], ids[j], scores[i, j]))
        self.held += len(i)
        if self.held > HELD_ROWS:
            frame = self.frame()
            last = frame.groupby("query_id")["score"].agg(["min", "size"])
            self.floor = last["min"][last["size"] == self.k].to_dict()
            self.parts, self.held = [tuple(frame[c].to_numpy() for c in frame)], 0

    def frame(self) -> pd.DataFrame:
        columns = [np.concatenate(c) for c in zip(*self.parts)] or [np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0)]
        q, v, s = columns
        order = np.lexsort((v, -s, q))
        q, v, s = q[order], v[order], s[order]
        new = np.ones(len(q), bool)
        new[1:] = (q[1:] != q[:-1]) | (v[1:] != v[:-1])  # another table may have found it, too
        frame = pd.DataFrame({"query_id": q[new], "vec_id": v[new], "score": s[new]})
        return frame[frame.groupby("query_id").cumcount() < self.k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors found with the largest inner product with each query:
    ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id.

    ``vectors`` and ``queries`` have ``id_col`` and ``vector_col``; a row with the
    query's own id is no answer to it.  Rows without an id and vectors that are null,
    zero or hold a null or infinite component take no part; repeated rows count once.
    Vectors of another size have no inner product with a query and are no answer to it.
    A few neighbours may be missed, those found are exact.  Other columns are not read.

    To look for inner products by distance, vectors get one more component that
    brings all to the same length.
    """
    plain = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(usable(F.col("vector")) & F.col("id").isNotNull())
    candidates, asked = plain(vectors), written(plain(queries).distinct(), "queries")
    same = lambda df, size: df.filter(F.size("vector") == size)
    return reduce(DataFrame.union, [nearest_of_size(same(candidates, size), same(asked, size), size, k) for size in sizes(asked, "vector") or [0]])


def nearest_of_size(candidates: DataFrame, asked: DataFrame, size: int, k: int) -> DataFrame:
    """The same for vectors of one size: columns ``id, vector``."""
    # of equal vectors, only those with the smallest ids can be among the first k
    copies = Window.partitionBy("vector").orderBy("id")
    index = written(candidates.distinct().withColumn("_n", F.row_number().over(copies)).filter(F.col("_n") <= k + 1).drop("_n"), "vectors")

    rows, longest = index.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") * x)))).first()
    longest = longest or 1.0
    tried = sampled(asked, "id", asked.count(), TRIED).limit(2 * TRIED).toPandas()
    some = sampled(index, "id", rows, MEASURED).limit(2 * MEASURED).toPandas()
    lifted = lambda points: np.column_stack([points, np.sqrt(np.maximum(0, 1 - (points**2).sum(1)))])
    looking_from = lambda points: np.column_stack([points / np.linalg.norm(points, axis=1, keepdims=True), np.zeros(len(points))])
    radius = typical_distance(index, tried, k, size, longest)
    hashing = Hashing.fit(lifted(matrix(some["vector"], size) / longest), looking_from(matrix(tried["vector"], size)), rows, radius)

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = lifted(matrix(frame["vector"], size) / longest)
            for table in range(TABLES):
                yield frame.assign(table=table, bucket=hashing.buckets(points, table))

    def probing(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = looking_from(matrix(frame["vector"], size))
            for table in range(TABLES):
                yield frame.drop(columns="radius").assign(table=table, bucket=list(hashing.probes(points, frame["radius"].to_numpy(), table)))

    kind = f"id long, vector {index.schema['vector'].dataType.simpleString()}, table int"
    keys = ["table", "bucket"]
    placed = written(index.mapInPandas(hashed, f"{kind}, bucket long"), "hashed")
    filled = in_blocks(placed, keys, "found", BLOCK_ROWS)

    def ranked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(k)
        for frame in frames:
            for r in frame.itertuples(index=False):
                best.see(np.asarray(r.query), np.asarray(r.id), matrix(r.query_vector, size) @ matrix(r.vector, size).T)
        frame = best.frame()
        queries, first = np.unique(frame["query_id"].to_numpy(), return_index=True)
        parts = {c: np.split(frame[c].to_numpy(), first[1:]) for c in ("score", "vec_id")}
        if len(queries):
            yield pd.DataFrame({"query_id": queries, "away": [-s for s in parts["score"]], "vec_id": parts["vec_id"]})

    # each table can find a vector once
    closest = F.slice(F.array_sort(F.flatten(F.collect_list(F.arrays_zip("away", "vec_id")))), 1, TABLES * k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def look(queries: DataFrame) -> DataFrame:
        probed = written(queries.mapInPandas(probing, f"{kind}, bucket array<long>"), "probes").withColumn("bucket", F.explode("bucket"))
        met = block_pairs(in_blocks(probed, keys, "asked", BLOCK_ROWS), filled, keys, "found", BLOCK_ROWS, placed).select(
            F.col("asked.id").alias("query"), F.col("asked.vector").alias("query_vector"), F.col("found.id").alias("id"), F.col("found.vector").alias("vector")
        )
        merged = met.mapInPandas(ranked, "query_id long, away array<double>, vec_id array<long>").groupBy("query_id").agg(closest.alias("closest"))
        return merged.select("query_id", F.inline("closest")).select("query_id", "vec_id", (-F.col("away")).alias("score"))

    def best(found: DataFrame) -> DataFrame:
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    looking = asked.withColumn("radius", F.lit(hashing.radius))
    found = written(best(look(looking)), "found")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda t, x: t + x.cast("double") * x))
    while hashing.directions.shape[1]:
        last = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("last"))
        away = F.when(F.col("last").isNotNull(), F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * F.col("last") / length / longest)))
        needed = F.coalesce(away, F.least(F.lit(FARTHEST), F.col("radius") * WIDER))
        farther = looking.join(last, "id", "left").withColumn("needed", needed).filter(F.col("needed") > F.col("radius") * (1 + 1e-9))
        looking = written(farther.select("id", "vector", F.col("needed").alias("radius")), "queries")
        if looking.isEmpty():
            break
        found = written(best(found.select("query_id", "vec_id", "score").union(look(looking))), "found")
    return found


def typical_distance(index: DataFrame, tried: pd.DataFrame, k: int, size: int, longest: float) -> float:
    """The distance, among all vectors, that the k-th neighbours of most of the
    tried queries keep within."""
    if tried.empty:
        return 1.0
    ids, points = tried["id"].to_numpy(), matrix(tried["vector"], size)
    lengths = np.linalg.norm(points, axis=1)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(k)
        for frame in frames:
            best.see(ids, frame["id"].to_numpy(), points @ matrix(frame["vector"], size).T)
        yield best.frame()

    order = Window.partitionBy("query_id").orderBy(F.desc("score"))
    found = index.mapInPandas(scan, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(order))
    last = found.filter(F.col("rank") <= k).groupBy("query_id").agg(F.min("score").alias("score")).toPandas().set_index("query_id")["score"]
    cosines = last.reindex(ids).to_numpy() / lengths / longest
    return float(np.sqrt(np.maximum(0, 2 - 2 * np.nanquantile(cosines, 0.1)))) if np.isfinite(cosines).any() else 1.0


def search_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    vectors = read(spark, base, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
