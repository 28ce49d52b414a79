"""Campaign outages kept current while ad events arrive as files.

Events may arrive in any order and however late, so no watermark can close an outage: a
late success may split or withdraw one that was reported long ago.  What is kept of the
events is therefore their number per campaign and second.  Each micro-batch adds its own
counts, then finds the outages of the campaigns that it touched anew, from all counts so
far.  Both are stored under the batch's number, so a batch that is replayed after a restart
replaces itself and no event counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shroud.operators.failures import event_seconds, outages_of_seconds
from shroud.sources.stored import read_batches, write_batch
from shroud.sources.tables import SCHEMAS

SECONDS_SCHEMA = "campaign_id BIGINT, at TIMESTAMP_NTZ, n BIGINT, down BOOLEAN"
OUTAGES_SCHEMA = (
    "campaign_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, failures BIGINT, ongoing BOOLEAN"
)


def add_events(table_root: str, events: DataFrame, batch: int, threshold: int = 3) -> None:
    """Add one batch of events and correct the outages of its campaigns; the same batch
    again changes nothing.  A campaign left without outages gets a row without times,
    which withdraws its earlier ones."""
    spark = events.sparkSession
    write_batch(event_seconds(events), f"{table_root}/seconds", batch)
    stored = read_batches(spark, f"{table_root}/seconds", SECONDS_SCHEMA).where(F.col("batch") <= batch)
    touched = stored.where(F.col("batch") == batch).select(F.col("campaign_id").alias("touched")).distinct()
    seconds = (
        stored.join(touched, F.col("campaign_id").eqNullSafe(F.col("touched")), "left_semi")
        .groupBy("campaign_id", "at")
        .agg(F.sum("n").alias("n"), F.min("down").alias("down"))
    )
    latest = seconds.groupBy(F.col("campaign_id").alias("campaign")).agg(F.max("at").alias("last_at"))
    outages = outages_of_seconds(seconds, threshold)
    current = latest.join(outages, F.col("campaign").eqNullSafe(F.col("campaign_id")), "left").select(
        F.col("campaign").alias("campaign_id"), "started_at", "ended_at", "failures",
        (F.col("ended_at") == F.col("last_at")).alias("ongoing"),
    )
    write_batch(current, f"{table_root}/outages", batch)


def read_outages(spark: SparkSession, table_root: str) -> DataFrame:
    """Each campaign's outages as of now; ``ongoing`` if it had no event since."""
    stored = read_batches(spark, f"{table_root}/outages", OUTAGES_SCHEMA)
    latest = stored.groupBy(F.col("campaign_id").alias("campaign")).agg(F.max("batch").alias("latest"))
    newest = F.col("campaign_id").eqNullSafe(F.col("campaign")) & (F.col("batch") == F.col("latest"))
    return stored.where(F.col("started_at").isNotNull()).join(latest, newest, "left_semi").drop("batch")


def start_outages(
    spark: SparkSession, events_dir: str, table_root: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Process every event file now present under ``events_dir`` and stop; call again after
    more files arrive to resume."""
    events = (
        spark.readStream.schema(SCHEMAS["ad_events"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(events_dir)
    )

    def add(batch: DataFrame, number: int) -> None:
        add_events(table_root, batch, number)

    return (
        events.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
