"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, secrets are
masked, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.llm import packing, secret_scan, simhash, toxicity
from shroud.llm.bpe import default_tokenizer
from shroud.llm.tables import read, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model learned from the labelled ones doesn't find toxic.

    Each row is judged by its text alone: equal texts stay or go together, and null and
    empty ones count as texts without words.  Without labels nothing is toxic.
    """
    labels = read(spark, sf_dir, "labels", "doc_id", *toxicity.CATEGORIES)
    return toxicity.without_toxic(docs, toxicity.learn(toxicity.labelled_sample(docs, labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, a written table: the one with
    the smallest id.  Rows are told apart by their place in the table, so of rows with
    equal ids the first stays; a row without an id stays only if no other has one."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", place.alias("place")))
    groups = simhash.near_duplicates(rows, id_col="_row")
    others = groups.filter(F.col("_row.place") != F.col("component_id.place")).select(F.col("_row.place.*"))
    placed = docs.select("*", place.alias("_place"))
    return placed.join(others, (F.col("_place.file") == others["file"]) & (F.col("_place.row") == others["row"]), "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and ``n_chars`` counted anew;
    null and empty texts stay as they are."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens.  Null and
    empty texts are one end token each; an empty table has no pieces."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each kept document lies in the packed sequences."""
    docs = read(spark, sf_dir, "documents", "*")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
