"""Embeddings whitened along their main directions, with exact arithmetic.

Components are rounded to whole numbers, so the scatter of all distinct vectors is
a matrix of integers.  Its characteristic polynomial is found modulo many primes, by
reduction to Hessenberg form, and put together by the Chinese remainder theorem.
All its roots are real, so sign changes count them, and halving an interval isolates
each to any precision.  Inverse iteration then gives the direction of each root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt, prod

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.tables import read

COMPONENTS = 4
STEPS_A_UNIT = 256  # vectors' entries are rounded down to 1/256
DIGIT = 20  # bits; sums over EXACT_ROWS products of two digits are exact in double precision
EXACT_ROWS = 1 << 14
FLUSHED = 1 << 8  # such sums that fit into 64 bits together
ROOT_BITS = 192  # binary places of a root
SOLVE_BITS = 384  # binary places while solving for a direction
HELD_ENTRIES = 4_000_000  # matrix entries that a task reduces at once


@dataclass
class Whitening:
    """What whitening needs of all vectors of one size."""

    count: int
    sums: list[int]
    directions: np.ndarray  # component, entry
    roots: list[float]  # of the scatter, which is the covariance times count squared
    explained: list[float | None]
    identity_error: float


def digits(x: np.ndarray) -> Iterator[np.ndarray]:
    """``x`` as digits from -half to half of 2**DIGIT, the lowest first."""
    half = 1 << DIGIT - 1
    while x.any():
        low = ((x + half) & (2 * half - 1)) - half
        yield low.astype("f8")
        x = (x - low) >> DIGIT


def by_size(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size of the lists: their rows, and the lists as a matrix."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        yield at, column.take(pa.array(at)).flatten().to_numpy().reshape(-1, size)


def scatter_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of a task's vectors, each led by a 1, by place of their digits."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    added = 0

    def flushed() -> Iterator[pa.RecordBatch]:
        for (size, place), total in sums.items():
            columns = [pa.array([size], pa.int32()), pa.array([place], pa.int32()), pa.array([total.ravel()], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["size", "place", "sums"])
        sums.clear()

    for batch in batches:
        for _, x in by_size(batch.column(0)):
            for start in range(0, len(x), EXACT_ROWS):
                part = x[start : start + EXACT_ROWS]
                places = list(digits(np.column_stack([np.ones(len(part), "i8"), part])))
                for i, a in enumerate(places):
                    for j, b in enumerate(places):
                        key = x.shape[1], i + j
                        sums[key] = sums.get(key, 0) + (a.T @ b).astype("i8")
                added += len(places)
                if added > FLUSHED:
                    yield from flushed()
                    added = 0
    yield from flushed()


def scatters(fitted: DataFrame) -> dict[int, np.ndarray]:
    """For each size, the exact sums of products of the vectors in column ``x``, each
    led by a 1: as many numbers as a matrix of that size has, however many vectors."""
    parts = fitted.select("x").mapInArrow(scatter_parts, "size int, place int, sums array<long>")
    total = parts.select("size", "place", F.posexplode("sums").alias("at", "part")).groupBy("size", "place", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    found: dict[int, np.ndarray] = {}
    for r in total.toLocalIterator():
        width = r["size"] + 1
        matrix = found.setdefault(r["size"], np.zeros((width, width), object))
        matrix[divmod(r["at"], width)] += int(r["total"]) << DIGIT * r["place"]
    return found


def is_prime(n: int) -> bool:
    """Whether an odd number below 3,215,031,751 is prime, by four strong tests."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all((x := pow(b, odd, n)) == 1 or any(pow(x, 1 << k, n) == n - 1 for k in range(twos)) for b in (2, 3, 5, 7))


def primes_beyond(bound: int) -> list[int]:
    """Primes just below 2**31 whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def inverses(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Inverses modulo primes; 0 stays 0."""
    return np.array([pow(int(a), -1, int(q)) if a else 0 for a, q in zip(x, p)], "i8")


def hessenberg(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Similar matrices without entries below the first subdiagonal, one for each prime."""
    each, size = np.arange(len(p)), a.shape[1]
    mod = p[:, None, None]
    for k in range(size - 2):
        pivot = k + 1 + np.argmax(a[:, k + 1 :, k] != 0, axis=1)
        a[each, pivot], a[:, k + 1] = a[:, k + 1].copy(), a[each, pivot]
        a[each, :, pivot], a[:, :, k + 1] = a[:, :, k + 1].copy(), a[each, :, pivot]
        factor = a[:, k + 2 :, k] * inverses(a[:, k + 1, k], p)[:, None] % p[:, None]
        a[:, k + 2 :] = (a[:, k + 2 :] - factor[:, :, None] * a[:, None, k + 1]) % mod
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2 :] * factor[:, None] % mod).sum(2)) % p[:, None]
    return a


def polynomials(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients, lowest first, of the characteristic polynomial modulo each prime."""
    p, size = np.array(primes, "i8"), len(matrix)
    h = hessenberg(np.stack([(matrix % q).astype("i8") for q in primes]), p)
    poly = np.zeros((size + 1, len(p), size + 1), "i8")  # of each leading square
    poly[0, :, 0] = 1
    for k in range(size):
        poly[k + 1, :, 1:] = poly[k, :, :-1]
        below = np.ones(len(p), "i8")
        for i in range(k, -1, -1):
            poly[k + 1] = (poly[k + 1] - (below * h[:, i, k] % p)[:, None] * poly[i]) % p[:, None]
            below = below * h[:, i, i - 1] % p
    return poly[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, for a symmetric integer matrix without
    negative roots.  The primes are dealt over tasks."""
    size, trace = len(matrix), int(matrix.trace())
    # the sizes of all coefficients add up to the product of 1 + root
    primes = primes_beyond(2 * (trace // size + 2) ** size)
    step = max(1, min(16, HELD_ENTRIES // size**2))
    blocks = [(i, primes[i : i + step]) for i in range(0, len(primes), step)]

    def reduced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame["primes"]:
                yield pd.DataFrame({"prime": block, "coefficients": list(polynomials(matrix, [int(q) for q in block]))})

    dealt = spark.createDataFrame(blocks, "block int, primes array<long>").repartition(len(blocks), "block")
    rests = {r["prime"]: r["coefficients"] for r in dealt.mapInPandas(reduced, "prime long, coefficients array<long>").collect()}
    product = prod(primes)
    units = {q: product // q * pow(product // q, -1, q) for q in primes}
    joined = [sum(units[q] * rests[q][k] for q in primes) % product for k in range(size + 1)]
    return [c - product if 2 * c > product else c for c in joined]


def roots_above(poly: list[int], at: int) -> int:
    """How many roots lie above ``at``, if all are real: the sign changes of the
    polynomial moved there."""
    moved = poly[::-1]
    for end in range(len(poly) - 1, 0, -1):
        for i in range(1, end + 1):
            moved[i] += moved[i - 1] * at
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], count: int, bound: int) -> list[int]:
    """The largest roots, falling and repeated as often as they occur, in units of
    2**-ROOT_BITS; none is negative or above ``bound``."""
    size = len(poly) - 1
    scaled = [c << ROOT_BITS * (size - k) for k, c in enumerate(poly)]

    def positive(at: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * at + c
        return value > 0

    found = []
    for place in range(1, count + 1):
        low, high = -1, (bound + 1) << ROOT_BITS
        above_low, above_high = size, 0
        while high - low > 1 and above_low - above_high > 1:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            if above >= place:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        upper = above_high % 2 == 0  # the sign above the only root left between
        while high - low > 1:
            middle = (low + high) // 2
            if positive(middle) == upper:
                high = middle
            else:
                low = middle
        found.append(high)
    return found


def direction(matrix: np.ndarray, root: int, others: list[np.ndarray], seed: int) -> np.ndarray:
    """A vector of length 2**SOLVE_BITS that the matrix stretches by ``root`` only,
    at right angles to ``others``."""
    size, one = len(matrix), 1 << SOLVE_BITS
    a = matrix * one
    a[np.diag_indices(size)] -= root << SOLVE_BITS - ROOT_BITS
    order, factors = np.arange(size), []
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        for f in factors:
            f[[k, pivot]] = f[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factor = np.zeros(size, object)
        factor[k + 1 :] = (a[k + 1 :, k] << SOLVE_BITS) // a[k, k]
        a[k + 1 :, k:] -= (factor[k + 1 :, None] * a[k, k:]) >> SOLVE_BITS
        factors.append(factor)

    v = np.array([int(x) for x in np.random.default_rng(seed).integers(1, 1 << 30, size)], object) * (one >> 30)
    for _ in range(3):
        v = v[order]
        for k, factor in enumerate(factors):
            v = v - ((factor * v[k]) >> SOLVE_BITS)
        for k in range(size - 1, -1, -1):
            v[k] = ((v[k] - (int(a[k, k + 1 :] @ v[k + 1 :]) >> SOLVE_BITS if k + 1 < size else 0)) << SOLVE_BITS) // a[k, k]
        for _ in range(2):
            v = v * one // isqrt(int(v @ v))
            for other in others:
                v = v - (other * int(v @ other) >> 2 * SOLVE_BITS)
        v = v * one // isqrt(int(v @ v))
    return v if v[int(np.argmax(np.abs(v)))] > 0 else -v


def fit(spark: SparkSession, products: np.ndarray, components: int) -> Whitening:
    """The whitening of vectors whose sums of products are given."""
    count, sums = int(products[0, 0]), products[0, 1:]
    scatter = count * products[1:, 1:] - np.outer(sums, sums)
    trace, size = int(scatter.trace()), len(scatter)
    components = min(components, size)
    roots = largest_roots(characteristic_polynomial(spark, scatter), components, trace)
    exact: list[np.ndarray] = []
    for i, root in enumerate(roots):
        exact.append(direction(scatter, root, exact, i))
    directions = np.array([[int(x) / (1 << SOLVE_BITS) for x in v] for v in exact])
    unit = 1 << ROOT_BITS

    # how far the directions, as rounded to double precision, are from whitening the scatter
    rounded = [np.array([int(x * 2.0**64) for x in v], object) for v in directions]
    spread = [i for i in range(components) if roots[i] > 1]
    error = 0.0
    for i in spread:
        for j in spread:
            length = isqrt(roots[i] * roots[j])
            error = max(error, abs(((int(rounded[i] @ scatter @ rounded[j]) * unit >> 128) - (length if i == j else 0)) / length))
    return Whitening(
        count, [int(s) for s in sums], directions, [r / unit if r > 1 else 0.0 for r in roots], [r / (trace * unit) if trace else None for r in roots], error
    )


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's place along the directions in which all vectors differ most, in
    standard deviations: ``<id_col>, component, n, deviation, whitened, explained,
    identity_error``, one row for each vector and component.

    Entries are rounded down to 1/256.  Directions come from the distinct rounded
    vectors, of which there are ``n``; ``deviation`` is a vector's squared distance
    from their mean, in units of 1/(256 n).  ``explained`` is a direction's share of
    all variance, ``identity_error`` how far the covariance of whitened vectors is
    from the identity.

    Null vectors and those with a null, infinite or huge entry (2**54 or more) give
    no rows; null ids and repeated rows are kept.  Vectors of different size are
    fitted apart, and empty ones have no components.  Along a direction without
    variance, ``whitened`` is null.  ``deviation`` is null where 64 bits can't hold
    it.  Other columns are not read.
    """
    spark = vectors.sparkSession
    rounded = F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS_A_UNIT))
    sound = F.coalesce(F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < 2.0**54)), F.lit(False))
    rows = vectors.filter(sound).select(F.col(id_col).alias("id"), rounded.alias("x"))
    models = {size: fit(spark, products, components) for size, products in scatters(rows.select("x").distinct()).items()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in by_size(batch.column("x")):
                model = models[x.shape[1]]
                found, sums = len(model.roots), np.array(model.sums, "f8")
                scaled = x * float(model.count) - sums
                with np.errstate(divide="ignore", invalid="ignore"):
                    white = scaled @ model.directions.T / np.sqrt(model.roots)
                whole = np.array([s % 2**64 for s in model.sums], "u8")  # exact wherever the result fits
                deviation = ((x.astype("u8") * np.uint64(model.count % 2**64) - whole) ** 2).sum(1).astype("i8")
                columns = [
                    batch.column("id").take(pa.array(np.repeat(at, found))),
                    pa.array(np.tile(np.arange(1, found + 1, dtype="i4"), len(at))),
                    pa.array(np.full(len(at) * found, model.count)),
                    pa.array(np.repeat(deviation, found), mask=np.repeat((scaled**2).sum(1) >= 2.0**63, found)),
                    pa.array(white.ravel(), mask=np.tile(np.array(model.roots) == 0, len(at))),
                    pa.array(model.explained * len(at), pa.float64()),
                    pa.array(np.full(len(at) * found, model.identity_error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(placed, schema).withColumnRenamed("id", id_col)


def whiten_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings along their four main directions."""
    return whiten(read(spark, base, "embeddings", "vec_id", "embedding"))
