"""Rows of equal key gathered into blocks of bounded size, to be compared block
against block inside tasks instead of row against row in a join."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, keys: list[str], name: str, size: int) -> DataFrame:
    """One row for each block: the keys, ``<name>_block`` and the array ``name``
    of the other columns' structs.

    A key with more than ``size`` rows is dealt by hash over as many blocks as it
    needs, so no block grows with the data, however common its key is.  ``rows``
    is read twice; give a written table.
    """
    others = [c for c in rows.columns if c not in keys]
    large = rows.groupBy(*keys).agg(F.count("*").alias("_n")).filter(F.col("_n") > size)
    dealt = rows.join(large, keys, "left").withColumn(
        f"{name}_block",
        F.coalesce(F.pmod(F.xxhash64(*others), F.ceil(F.col("_n") / size)), F.lit(0)),
    )
    return dealt.groupBy(*keys, f"{name}_block").agg(F.collect_list(F.struct(*others)).alias(name))


def block_pairs(left: DataFrame, right: DataFrame, keys: list[str], other: str, size: int, rows: DataFrame) -> DataFrame:
    """Each block of ``left`` beside each block ``other`` of ``right`` with the same
    keys.  ``right`` was gathered from ``rows`` in blocks of ``size``; pairs of blocks
    are dealt one by one, so those of a very common key spread over many tasks.
    """
    large = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("_blocks")).filter(F.col("_blocks") > 1)
    met = left.join(large, keys, "left").withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1)))
    return met.drop("_blocks").join(right, [*keys, f"{other}_block"])


def in_pairs(rows: DataFrame, keys: list[str], id_col: str, count: int, size: int) -> GroupedData:
    """``rows``, ``count`` in all, grouped so that any two with equal ``keys`` meet in a
    group: the blocks ``low`` and ``high``, of about ``size`` rows at most.  The column
    ``block`` says in which of them a row lies.

    Rare keys share a block, so groups are few; a common one is dealt over several by
    a hash of ``id_col``.  ``rows`` is read twice; give a written table.
    """
    tasks = count // 8192 + 1
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(tasks)))
    blocks = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / size).alias("_blocks"))
    dealt = dealt.join(F.broadcast(blocks), "bucket").withColumn("block", F.pmod(F.xxhash64(id_col), "_blocks"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    met = met.select("*", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high")).drop("_blocks", "_other")
    return met.repartition(tasks, "bucket", "low", "high").groupBy("bucket", "low", "high")
