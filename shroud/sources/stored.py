"""Tables written under the shared folder.

``materialize`` writes a result once (cutting its lineage) so that reports and their
follow-ups read a stable copy instead of recomputing it.

Results that arrive in batches are appended as one partition for each batch.  Writing a
batch again replaces its own partition, so a repeat changes nothing, and what holds now
is read by an aggregation over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shroud.session import fresh_path


def write_table(spark: SparkSession, df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet to a new folder; return the folder."""
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a DataFrame reading the written copy."""
    return spark.read.parquet(write_table(spark, df, name))


def read_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Write ``rows`` as partition ``batch`` of the table at ``path``, in place of what
    was written under that number before.  Later batches have larger numbers."""
    numbered = rows.withColumn("batch", F.lit(batch).cast("bigint"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches, with their number in column ``batch``."""
    return read_if_any(spark, path, f"{schema}, batch BIGINT")


def has_batch(spark: SparkSession, path: str, batch: int) -> bool:
    """Whether rows of a batch are stored; reads its partition only."""
    return not read_batches(spark, path, "_ INT").where(F.col("batch") == batch).isEmpty()


def latest(batches: DataFrame, key: str) -> DataFrame:
    """For each value of ``key``, its row from the last batch that has one."""
    columns = [c for c in batches.columns if c != "batch"]
    return batches.groupBy(key).agg(F.max_by(F.struct(*columns), "batch").alias("_row")).select("_row.*")
