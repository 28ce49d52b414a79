"""Masking and labelling of samples as they arrive as files.

Samples are delivered at least once, so the stream drops repeated sample_ids
with streaming state (kept in the checkpoint, so a copy arriving after a
restart is dropped too).  Each micro-batch is then masked, and optionally
labelled, with the batch operators and stored under its number; a replayed
micro-batch whose rows are stored is skipped before any model call.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shroud.operators import classification as cls
from shroud.plans.classification import SETTINGS, checked_replies, taxonomy
from shroud.plans.redaction import redacted_samples
from shroud.sources.stored import has_batch, materialize, read_batches, write_batch
from shroud.sources.tables import SCHEMAS

REDACTED_SCHEMA = "sample_id BIGINT, redacted STRING, redactions MAP<STRING, INT>"


def _stream(spark: SparkSession, samples_dir: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(SCHEMAS["samples"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(samples_dir)
        .dropDuplicates(["sample_id"])
    )


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_redaction(
    spark: SparkSession, samples_dir: str, table_root: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    def handle(batch: DataFrame, number: int) -> None:
        if not has_batch(spark, table_root, number):
            write_batch(redacted_samples(batch), table_root, number)

    return _start(_stream(spark, samples_dir, files_per_batch), handle, checkpoint)


def start_classification(
    spark: SparkSession, base: str, samples_dir: str, table_root: str, checkpoint: str,
    files_per_batch: int = 1, settings: cls.ClassifierSettings = SETTINGS,
) -> StreamingQuery:
    """Label arriving samples from the recorded replies of ``base``; the replies
    and taxonomy are static, and are checked and gathered per sample once before
    the stream starts."""
    tax = taxonomy(spark, base)
    replies = materialize(spark, cls.replies_by_sample(checked_replies(spark, base, tax)), "sample_replies")

    def handle(batch: DataFrame, number: int) -> None:
        if has_batch(spark, table_root, number):
            return
        masked = redacted_samples(batch.where(F.col("text").isNotNull()))
        due = replies.join(batch.select("sample_id"), "sample_id", "left_semi")
        results = cls.decide(masked.select("sample_id", "redactions"), due, tax, settings)
        write_batch(results, table_root, number)

    return _start(_stream(spark, samples_dir, files_per_batch), handle, checkpoint)


def read_redacted(spark: SparkSession, table_root: str) -> DataFrame:
    return read_batches(spark, table_root, REDACTED_SCHEMA).drop("batch")


def read_results(spark: SparkSession, table_root: str) -> DataFrame:
    return read_batches(spark, table_root, cls.RESULT_SCHEMA).drop("batch")
