"""Advertiser failure totals kept current while ad events arrive as files.

Each micro-batch is reduced like the batch report (events -> per-campaign failures ->
per-advertiser increments, joined with the static dimension tables) and stored under its
number; the totals are the sums of all increments.  A batch replayed after a failure or
restart replaces its own increments, so every event row counts exactly once.  Progress
lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shroud.operators import failures as ops
from shroud.sources.stored import read_batches, write_batch
from shroud.sources.tables import SCHEMAS, read_table

TOTALS_SCHEMA = "advertiser_id BIGINT, customer STRING, failures BIGINT"


def add_events(
    table_root: str, advertisers: DataFrame, campaigns: DataFrame, events: DataFrame, batch: int
) -> None:
    """Add one batch of events to the totals; the same batch again changes nothing."""
    write_batch(ops.advertiser_failure_counts(advertisers, campaigns, events), table_root, batch)


def read_totals(spark: SparkSession, table_root: str) -> DataFrame:
    """Failures of each advertiser in all batches, with the name that the last one had."""
    return read_batches(spark, table_root, TOTALS_SCHEMA).groupBy("advertiser_id").agg(
        F.max_by("customer", "batch").alias("customer"), F.sum("failures").alias("failures")
    )


def start_failure_totals(
    spark: SparkSession, base: str, events_dir: str, table_root: str, checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Process every event file now present under ``events_dir`` (oldest
    first) and stop; call again after more files arrive to resume."""
    advertisers = read_table(spark, base, "advertisers")
    campaigns = read_table(spark, base, "campaigns")
    events = (
        spark.readStream.schema(SCHEMAS["ad_events"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(events_dir)
    )

    def add(batch: DataFrame, number: int) -> None:
        add_events(table_root, advertisers, campaigns, batch, number)

    return (
        events.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
