"""What vector operators share: which vectors count, and k-means on a sample."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null, all components are finite
    numbers, and one is not zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def sizes(vectors: DataFrame, column: str) -> list[int]:
    """How many components vectors have: each number that occurs.  Only vectors of one
    size can be compared, so each size is searched apart."""
    return sorted(r[0] for r in vectors.select(F.size(column)).distinct().collect())


def matrix(vectors: pd.Series | np.ndarray, size: int) -> np.ndarray:
    """Vectors as the rows of a matrix in double precision."""
    return np.stack(list(vectors)).astype("f8") if len(vectors) else np.zeros((0, size))


def sampled(vectors: DataFrame, id_col: str, rows: int, size: int) -> DataFrame:
    """About ``size`` of ``rows`` rows (all, if fewer), chosen by a hash of their id."""
    parts = 1 << 30
    return vectors.filter(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(parts)) < int(parts * min(1.0, size / max(rows, 1))))


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``k`` clusters of the points; one at 0 if there are none."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centres = points[np.random.default_rng(11).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        owner = nearest_centre(points, centres)
        count = np.bincount(owner, minlength=len(centres))
        total = np.stack([np.bincount(owner, x, len(centres)) for x in points.T], axis=1)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres
