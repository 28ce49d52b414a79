"""Near-duplicate vectors by product quantisation.

Vectors are turned so that their first components say most, and cut into short
parts; each part is coded by the nearest of 256 centres.  The short codes, not the
vectors, are sent wherever two may meet.  They say which pairs may be close
enough, and only vectors with such a partner are compared exactly.  Both steps
allow for their own error, so no pair within the threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.blocks import in_pairs
from shroud.llm.tables import read, written
from shroud.llm.vectors import k_means, matrix, nearest_centre, sampled, sizes, usable
from shroud.operators.graph import connected_components, spanning_links

MIN_COSINE = 0.93
SAMPLE = 5000  # vectors that centres and codes are learned from
LIST_ROWS = 1000  # vectors a coarse list should hold, while lists are fewer than:
MAX_LISTS = 64
PART, CODES = 2, 256  # components that are coded together, and centres for them
LEADING = 16  # parts that are looked at first
BLOCK_ROWS = 65_536  # coded vectors that a task compares with as many others
EXACT_ROWS = 8192  # the same for whole vectors
PIECE_ROWS = 512  # vectors in one matrix product
ROUNDING = 1e-5  # of single precision


@dataclass
class Quantiser:
    """Directions to turn vectors to, centres of coarse lists, and codes of each part."""

    turn: np.ndarray
    centres: np.ndarray
    codes: list[np.ndarray]

    @classmethod
    def learn(cls, units: np.ndarray, lists: int) -> Quantiser:
        turn = np.linalg.eigh(units.T @ units)[1][:, ::-1]
        turned = units @ turn
        parts = np.array_split(turned, max(1, -(-turned.shape[1] // PART)), axis=1)
        return cls(turn, k_means(turned, lists), [k_means(part, CODES).astype("f4") for part in parts])

    @property
    def leading(self) -> int:
        return sum(c.shape[1] for c in self.codes[:LEADING])

    def coded(self, units: np.ndarray) -> dict[str, object]:
        """The list and codes of each vector, its distance from the list's centre, what
        its codes miss (in all and of the leading components), and the length of the
        components after those."""
        turned = units @ self.turn
        home = nearest_centre(turned, self.centres)
        parts = np.array_split(turned.astype("f4"), len(self.codes), axis=1)
        codes = np.stack([nearest_centre(p, c) for p, c in zip(parts, self.codes)], axis=1).astype("u1")
        missed, lead = turned - self.decoded(codes), self.leading
        length = lambda x: np.linalg.norm(x, axis=1).astype("f4")
        return {
            "home": home.astype("i4"), "codes": [c.tobytes() for c in codes], "spread": length(turned - self.centres[home]),
            "missed": length(missed), "missed_lead": length(missed[:, :lead]), "rest": length(turned[:, lead:]),
        }

    def decoded(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([c[k] for c, k in zip(self.codes, codes.T)], axis=1)

    def bounds(self, coded: pd.DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Factors whose products are no less than the cosine of two vectors, each for
        the one and the other vector: quick ones, by the leading components and the
        length of the others, and closer ones by all codes."""
        known = self.decoded(np.frombuffer(b"".join(coded["codes"]), "u1").reshape(len(coded), -1))
        lead = known[:, : self.leading]
        missed, missed_lead, rest = (coded[c].to_numpy() for c in ("missed", "missed_lead", "rest"))
        length = lambda x: np.linalg.norm(x, axis=1)
        quick = np.column_stack([lead, missed_lead, length(lead) + missed_lead, rest]), np.column_stack([lead, length(lead), missed_lead, rest])
        close = np.column_stack([known, missed, np.ones_like(missed)]), np.column_stack([known, length(known), missed])
        return quick, close


def pieces(key: np.ndarray, home: np.ndarray) -> np.ndarray:
    """Where pieces of sorted rows begin, and the end of the last: rows of a piece have
    one key and one list, and are not too many for a matrix product."""
    begins = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (home[1:] != home[:-1])][: len(key)])
    place = np.arange(len(key)) - np.repeat(begins, np.diff(np.r_[begins, len(key)]))
    return np.r_[np.flatnonzero(place % PIECE_ROWS == 0), len(key)]


def sides(frame: pd.DataFrame, keys: list[str]) -> tuple[pd.DataFrame, pd.DataFrame, bool]:
    """The two blocks that meet in a group, sorted by the number of their ``keys`` and
    by list, and whether they are the same block."""
    frame = frame.assign(key=frame.groupby(keys).ngroup()).sort_values(["key", "home"] if "home" in frame else ["key"])
    low, high = frame["low"].iloc[0], frame["high"].iloc[0]
    return frame[frame["block"] == low], frame[frame["block"] == high], bool(low == high)


def meetings(here: pd.DataFrame, there: pd.DataFrame, same: bool) -> Iterator[tuple[slice, slice]]:
    """Each piece of one block with each piece of the other that has the same key; of
    one block with itself, each two pieces once."""
    edges, keys = [], []
    for side in (here, there):
        key = side["key"].to_numpy()
        edges.append(pieces(key, side["home"].to_numpy() if "home" in side else key))
        keys.append(key[edges[-1][:-1]])
    first, last = (np.searchsorted(keys[1], keys[0], end) for end in ("left", "right"))
    for p in range(len(keys[0])):
        for q in range(max(p, first[p]) if same else first[p], last[p]):
            yield slice(edges[0][p], edges[0][p + 1]), slice(edges[1][q], edges[1][q + 1])


def near_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per vector: ``<id_col>, n_links, component_id, kept``.

    Two vectors of the same label are linked if their cosine, in double precision,
    is ``min_cosine`` or more.  ``n_links`` counts a vector's links,
    ``component_id`` is the smallest id that links lead to, its own included, and
    ``kept`` marks the vector with that id.

    Vectors without a label, without a direction (null, zero, or with a null or
    infinite component) have no links, nor have rows without an id.  Vectors of
    different size have no angle and are not linked.  Equal vectors are compared once
    and counted as often as they occur.  Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    fit = rows.filter(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    distinct = written(fit.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    known = reduce(DataFrame.union, [linked(distinct.filter(F.size("vector") == size), size, min_cosine) for size in sizes(distinct, "vector") or [0]])
    # an id may stand for several vectors
    known = known.groupBy("first").agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    # a vector without copies is known by its own id, so only the others are looked up
    repeated = written(distinct.filter("copies > 1"), "repeated")
    named = rows.withColumn("fit", usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()).join(repeated, ["label", "vector"], "left")
    named = named.select("id", F.when(F.col("fit"), F.coalesce("first", "id")).alias("first"), F.coalesce("copies", F.lit(1)).alias("copies"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return named.join(known, "first", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("first").isNull(), 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def linked(distinct: DataFrame, size: int, min_cosine: float) -> DataFrame:
    """Links to others and component of those distinct vectors of one size that have
    links: ``first, links, component``."""
    count = distinct.count()
    learned = matrix(sampled(distinct, "first", count, SAMPLE).select("vector").toPandas()["vector"], size)
    quantiser = Quantiser.learn(unit(learned), max(1, min(MAX_LISTS, count // LIST_ROWS)))
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + ROUNDING

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["label", "first"]].assign(**quantiser.coded(unit(matrix(frame["vector"], size))))

    def approach(frame: pd.DataFrame) -> pd.DataFrame:
        here, there, same = sides(frame, ["label"])
        (quick, _), (close, _) = quantiser.bounds(here)
        (_, other_quick), (_, other_close) = quantiser.bounds(there)
        other_quick = np.ascontiguousarray(other_quick.T)
        apart = np.linalg.norm(quantiser.centres[:, None] - quantiser.centres, axis=2)
        home, other_home, spread, other_spread = (side[c].to_numpy() for c in ("home", "spread") for side in (here, there))
        node, other = here["first"].to_numpy(), there["first"].to_numpy()
        found = [(node[:0], other[:0])]
        for p, q in meetings(here, there, same):
            if apart[home[p.start], other_home[q.start]] > spread[p].max() + other_spread[q].max() + reach:
                continue
            high = quick[p] @ other_quick[:, q] >= min_cosine - ROUNDING
            at = np.flatnonzero(high)
            if len(at) * 50 > high.size:  # many are near: one product is faster than one for each pair
                i, j = np.nonzero(close[p] @ other_close[q].T >= min_cosine - ROUNDING)
            else:
                i, j = np.divmod(at, high.shape[1])
                near = np.einsum("ij,ij->i", close[p][i], other_close[q][j]) >= min_cosine - ROUNDING
                i, j = i[near], j[near]
            if len(i):
                found.append(spanning_links(node[p][i], other[q][j]))
        node, other = spanning_links(*map(np.concatenate, zip(*found)))
        return pd.DataFrame({"node": node, "other": other})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        here, there, same = sides(frame, ["label", "component"])
        units, other_units = unit(matrix(here["vector"], size)), unit(matrix(there["vector"], size))
        node, other, copies, other_copies = (side[c].to_numpy() for c in ("first", "copies") for side in (here, there))
        links, other_links = np.zeros(len(here), "i8"), np.zeros(len(there), "i8")
        found = [(node[:0], other[:0])]
        for p, q in meetings(here, there, same):
            near = units[p] @ other_units[q].T >= min_cosine
            if same and p == q:
                near = np.triu(near, 1)
            links[p] += near @ other_copies[q]
            other_links[q] += copies[p] @ near
            i, j = np.nonzero(near)
            if len(i):
                found.append(spanning_links(node[p][i], other[q][j]))
        a, b = spanning_links(*map(np.concatenate, zip(*found)))
        return pd.DataFrame({"node": np.concatenate([node, other, a]), "other": np.concatenate([node, other, b]), "links": np.concatenate([links, other_links, 0 * a])})

    label = distinct.schema["label"].dataType.simpleString()
    coded = f"label {label}, first long, home int, codes binary, spread float, missed float, missed_lead float, rest float"
    indexed = written(distinct.select("label", "first", "vector").mapInPandas(index, coded), "indexed")
    met = in_pairs(indexed, ["label"], "first", count, BLOCK_ROWS).applyInPandas(approach, "node long, other long")
    groups = written(connected_components(written(met, "near")), "groups")
    members = written(distinct.join(groups.withColumnRenamed("node", "first"), "first"), "members")
    exact = in_pairs(members, ["label", "component"], "first", members.count(), EXACT_ROWS).applyInPandas(compare, "node long, other long, links long")
    found = written(exact, "found")
    roots = connected_components(found.filter("node <> other").select("node", "other")).withColumnRenamed("node", "first")
    return found.groupBy(F.col("node").alias("first")).agg(F.sum("links").alias("links")).join(roots, "first", "left")


def unit(vectors: np.ndarray) -> np.ndarray:
    # scaled first, so that squares of very large or small components stay finite
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0) if len(vectors) else vectors
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def group_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_vectors(read(spark, base, "embeddings", "vec_id", "embedding", "label"))
