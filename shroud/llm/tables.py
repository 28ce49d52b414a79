"""Tables that a job reads or writes on its way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shroud.session import fresh_path
from shroud.sources.tables import table_path


def read(spark: SparkSession, base: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name)).select(*columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder, so that what follows
    neither repeats its work nor depends on the executors that did it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
