"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm.blocks import in_blocks
from shroud.llm.tables import read, written
from shroud.operators.graph import connected_components, spanning_links

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK_ROWS = 1024
PAIRS_AT_ONCE = 1 << 20
#: Reference fingerprints whose distances tell far fingerprints apart.
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 24, "u8")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the shingles of a text in UTF-8, A-Z lower-cased, words split
    at ASCII white space.  A bit is 1 if more than half the shingles' hashes have
    it; a text without words gives 0, one with too few a single shingle."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends + 1).tolist()][: len(last)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(line[a:b], SEED) for a, b in zip(first, last)]), "u1").reshape(-1, 8)
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, bits``, its fingerprint as a signed long.
    Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.cast(batch.column(1), pa.binary()).to_pylist()
            bits = np.array([fingerprint(t or b"", shingle_words) for t in texts], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], [id_col, "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, bits long")


def near_links(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that join all fingerprints within ``max_bits`` of each other, directly
    or through others: ``node, other``.  ``bits`` holds distinct fingerprints.

    Cut into ``max_bits + 2`` bands, two near fingerprints agree in two bands at
    least.  So each is listed under every two of its bands, and only fingerprints
    that share a list are compared: first by their distances to the pivots, of
    which no two may differ by more than the pair itself, then bit by bit.  Long
    lists are compared in blocks, and each block reports one link for each
    fingerprint at most.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    bands = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    lists = F.array(*[F.struct(F.lit(k).alias("bands"), F.col("bits").bitwiseAND(F.lit(signed(a | b))).alias("shared")) for k, (a, b) in enumerate(combinations(bands, 2))])
    listed = bits.select("bits", F.inline(lists))
    keys = ["bands", "shared"]
    several = listed.groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n > 1").select(*keys)
    blocks = written(in_blocks(written(listed.join(several, keys), "lists"), keys, "near", BLOCK_ROWS), "blocks")
    others = blocks.select(*keys, F.col("near_block").alias("other_block"), F.col("near").alias("other"))
    pairs = blocks.join(others, keys).filter("near_block <= other_block").select(
        F.col("near.bits").alias("near"), F.col("other.bits").alias("other"), (F.col("near_block") == F.col("other_block")).alias("same")
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a, b in candidates(frame["near"], frame["other"], frame["same"]):
                node, other = spanning_links(*within(a, b, max_bits))
                yield pd.DataFrame({"node": node.view("i8"), "other": other.view("i8")})

    return pairs.mapInPandas(compare, "node long, other long")


def candidates(left: pd.Series, right: pd.Series, same: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of each two lists, of about ``PAIRS_AT_ONCE`` pairs together.  Of
    two that are the ``same`` list, each pair comes in one order only."""
    a, b, held = [], [], 0
    for x, y, own in zip(left, right, same):
        x, y = np.asarray(x, "i8").view("u8"), np.asarray(y, "i8").view("u8")
        if own:
            i, j = np.nonzero(x[:, None] < y)
            a.append(x[i])
            b.append(y[j])
        else:
            a.append(np.repeat(x, len(y)))
            b.append(np.tile(y, len(x)))
        held += len(a[-1])
        if held >= PAIRS_AT_ONCE:
            yield np.concatenate(a), np.concatenate(b)
            a, b, held = [], [], 0
    if held:
        yield np.concatenate(a), np.concatenate(b)


def within(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs ``a[i], b[i]`` that differ in 1 to ``max_bits`` bits."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    i, j = i[i != j], j[i != j]
    for pivot in PIVOTS:
        distance = np.bitwise_count(values ^ pivot).astype("i2")
        near = np.abs(distance[i] - distance[j]) <= max_bits
        i, j = i[near], j[near]
    same = np.bitwise_count(values[i] ^ values[j]) <= max_bits
    return values[i[same]], values[j[same]]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, fingerprint, component_id``.

    Documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest id that links lead to, the document's
    own included.  Texts without words have fingerprint 0 and are linked by it.

    Equal fingerprints are searched for once, however many documents share them.
    Null ids take part but are nobody's component id; repeated rows stay; other
    columns are not read.
    """
    marked = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min(id_col).alias("first"))
    roots = connected_components(near_links(distinct.select("bits"), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("component", "bits"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    found = grouped.join(smallest, "root").select("bits", "component_id")
    return marked.join(found, "bits").select(id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def group_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, base, "documents", "doc_id", "text"))
