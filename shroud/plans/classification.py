"""Classification and evaluation jobs over ``samples``, ``model_answers``,
``golden_labels`` and the taxonomy tables.

Recorded replies stand in for the model: the same decision logic runs on
replies produced live by ``operators.classification.ask_model``.  Replies are
validated once and written, results are written once (Parquet and JSON
Lines), and every report reads those tables.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.operators import classification as ops
from shroud.operators import evaluation as ev
from shroud.functions.replies import last_key_wins
from shroud.plans.redaction import distinct_samples, masked_or_new, redacted_table
from shroud.session import fresh_path
from shroud.sources.jsonl import read_jsonl, write_jsonl
from shroud.sources.stored import latest, materialize, read_batches, read_if_any, write_batch
from shroud.sources.tables import read_table

SETTINGS = ops.ClassifierSettings(model="recorded", confidence_threshold=0.55)


def taxonomy(spark: SparkSession, base: str) -> ops.Taxonomy:
    """The checked taxonomy, read to the driver (size-bounded)."""
    return ops.load_taxonomy(
        read_table(spark, base, "sensitivity_levels"), read_table(spark, base, "categories")
    )


def check_replies(spark: SparkSession, replies: DataFrame, tax: ops.Taxonomy) -> DataFrame:
    """Validate replies (one row per sample_id and attempt) and write them."""
    with last_key_wins(spark):
        checked = ops.validate_replies(replies, tax)
        arrived = F.col("call_error").isNull()
        checked = checked.withColumn("valid", F.when(arrived, F.col("valid"))).withColumn(
            "error", F.when(arrived, F.col("error"))
        )
        return materialize(spark, checked.drop("answered_at"), "checked_replies")


def recorded_replies(spark: SparkSession, base: str) -> DataFrame:
    """Recorded model replies, one row per sample and attempt."""
    return read_table(spark, base, "model_answers").dropDuplicates(["sample_id", "attempt"])


def checked_replies(spark: SparkSession, base: str, tax: ops.Taxonomy | None = None) -> DataFrame:
    """Recorded replies validated and written once."""
    return check_replies(spark, recorded_replies(spark, base), tax or taxonomy(spark, base))


def results_from(
    spark: SparkSession,
    redacted: DataFrame,
    checked: DataFrame,
    tax: ops.Taxonomy,
    settings: ops.ClassifierSettings = SETTINGS,
) -> DataFrame:
    """Labelling results for the masked samples of ``redacted`` from checked replies."""
    samples = redacted.where(F.col("redacted").isNotNull()).select("sample_id", "redactions")
    return ops.decide(samples, ops.replies_by_sample(checked), tax, settings)


def write_results(spark: SparkSession, results: DataFrame) -> DataFrame:
    """Write results once as Parquet, then as JSON Lines with every key present."""
    stored = materialize(spark, results.select(*ops.RESULT_COLUMNS), "results")
    stored.write.option("ignoreNullFields", "false").json(fresh_path(spark, "results-jsonl"))
    return stored


class Batch:
    """One classification batch: taxonomy, checked replies and written results.

    Labels come from the replies alone.  Reports that don't count masked values
    set ``masked=False``: no text is masked then, and ``redactions`` is null.  A
    table of masked samples as ``masked`` is used instead of masking them again.
    ``only`` (a frame of sample_ids) restricts the batch to those samples
    before any masking or reply checking; a sample's result depends only on
    its own text and replies, so the restricted results equal the full
    batch's rows for those ids.
    """

    def __init__(
        self, spark: SparkSession, base: str, settings: ops.ClassifierSettings = SETTINGS,
        only: DataFrame | None = None, masked: bool | DataFrame = True,
    ):
        self.spark, self.base, self.settings = spark, base, settings
        self.taxonomy = taxonomy(spark, base)
        samples = distinct_samples(spark, base)
        replies = recorded_replies(spark, base)
        if only is not None:
            ids = only.select("sample_id").distinct()
            samples = samples.join(ids, "sample_id", "left_semi")
            replies = replies.join(ids, "sample_id", "left_semi")
        self.samples = samples
        self.checked = check_replies(spark, replies, self.taxonomy)
        if masked is not False:
            redacted = redacted_table(spark, base, samples) if masked is True else masked
            if only is not None and masked is not True:
                redacted = redacted.join(ids, "sample_id", "left_semi")
            self.results = write_results(
                spark, results_from(spark, redacted, self.checked, self.taxonomy, settings)
            )
        else:
            with_text = read_table(spark, base, "samples").where(F.col("text").isNotNull())
            ids = with_text.select("sample_id").distinct()
            if only is not None:
                ids = ids.join(only.select("sample_id").distinct(), "sample_id", "left_semi")
            labelled = ops.decide(
                ids.withColumn("redactions", F.lit(None).cast("map<string,int>")),
                ops.replies_by_sample(self.checked), self.taxonomy, settings,
            )
            self.results = materialize(spark, labelled, "labels")

    def consumed(self) -> DataFrame:
        return ops.consumed_replies(self.checked, self.results)


def load_taxonomy(spark: SparkSession, base: str) -> DataFrame:
    """The checked taxonomy as rows, with the fail-closed level marked."""
    return ops.taxonomy_rows(
        read_table(spark, base, "sensitivity_levels"), read_table(spark, base, "categories")
    )


def build_prompts(spark: SparkSession, base: str, masked: DataFrame | None = None) -> DataFrame:
    """System and user prompts per sample, holding only masked text wrapped as data."""
    return ops.prompts(masked_or_new(spark, base, masked), taxonomy(spark, base))


def validate_answers(spark: SparkSession, base: str) -> DataFrame:
    """Every arrived reply checked against the answer schema and taxonomy."""
    checked = checked_replies(spark, base)
    return checked.where(F.col("call_error").isNull()).select(
        "sample_id", "attempt", "valid", "error",
        "sensitivity", "category", "risk_score", "confidence", "rationale",
    )


def off_taxonomy_answers(spark: SparkSession, base: str) -> DataFrame:
    """Levels and categories replies used outside the taxonomy, with counts."""
    return ops.off_taxonomy_answers(checked_replies(spark, base))


def repair_requests(spark: SparkSession, base: str) -> DataFrame:
    """Samples whose first reply failed validation, with the repair outcome."""
    return ops.repair_requests(checked_replies(spark, base))


def repair_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    """Per first-reply error: repair calls, answered and valid repairs, and the
    tokens the repair calls cost."""
    checked = checked_replies(spark, base)
    first = checked.where(
        (F.col("attempt") == 1) & F.col("call_error").isNull() & ~F.col("valid")
    ).select("sample_id", "error")
    second = checked.where(F.col("attempt") == 2).select(
        "sample_id", F.col("call_error").alias("_ce"), F.col("valid").alias("_ok"),
        F.col("total_tokens").alias("_tokens"),
    )
    return first.join(second, "sample_id", "left").groupBy("error").agg(
        F.count(F.lit(1)).alias("repairs"),
        F.count_if(F.col("_ok").isNotNull() & F.col("_ce").isNull()).alias("answered"),
        F.count_if(F.coalesce(F.col("_ok"), F.lit(False))).alias("valid"),
        F.sum(F.coalesce(F.col("_tokens"), F.lit(0))).cast("bigint").alias("tokens"),
    )


def answer_error_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Share of replies per validation outcome and attempt."""
    return ops.answer_error_breakdown(checked_replies(spark, base))


def risk_range_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Valid replies per level whose risk score lies outside the level's range."""
    return ops.risk_range_mismatches(
        checked_replies(spark, base), read_table(spark, base, "sensitivity_levels")
    )


def classify_samples(spark: SparkSession, base: str) -> DataFrame:
    """Label every distinct sample with text; results written as a table."""
    return Batch(spark, base).results


def review_queue(spark: SparkSession, base: str) -> DataFrame:
    """Samples a human must review (low confidence or failed closed), written as a table."""
    return materialize(spark, ops.review_queue(Batch(spark, base, masked=False).results), "review_queue")


def review_backlog_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Samples entering the review queue per received day and reason, to size
    human review."""
    b = Batch(spark, base, masked=False)
    queue = ops.review_queue(b.results).join(b.samples.select("sample_id", "received_at"), "sample_id")
    return queue.groupBy(F.to_date("received_at").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("samples")
    )


def failed_calls(spark: SparkSession, base: str) -> DataFrame:
    """Samples whose deciding model call failed or is missing."""
    b = Batch(spark, base, masked=False)
    return ops.failed_calls(b.results, ops.replies_by_sample(b.checked))


def token_usage(spark: SparkSession, base: str) -> DataFrame:
    """Calls and tokens per attempt (first calls and repair calls)."""
    return ops.token_usage(Batch(spark, base, masked=False).consumed())


def batch_summary(spark: SparkSession, base: str, masked: DataFrame | None = None) -> DataFrame:
    """Samples, masked values, review rows, failed calls and tokens of one batch."""
    b = Batch(spark, base, masked=True if masked is None else masked)
    return ops.batch_summary(b.results, b.consumed())


def level_spread(spark: SparkSession, base: str) -> DataFrame:
    """Labelled samples per level, every level present, in rank order."""
    return ops.level_spread(
        Batch(spark, base, masked=False).results, read_table(spark, base, "sensitivity_levels")
    )


def level_share_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Weekly share of each level among labelled samples."""
    b = Batch(spark, base, masked=False)
    received = b.samples.select("sample_id", "received_at")
    return ops.level_share_by_week(b.results, received, b.taxonomy)


def confidence_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate confidence quantiles per level (failed-closed rows excluded)."""
    return ops.confidence_quantiles(Batch(spark, base, masked=False).results)


def _lookup(spark: SparkSession, base: str) -> tuple[DataFrame, Batch]:
    """Gold rows joined to the labels of just the gold samples."""
    gold = read_table(spark, base, "golden_labels")
    b = Batch(spark, base, only=gold, masked=False)
    return ev.golden_lookup(gold, b.results), b


def golden_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each gold label with its sample's label and a status."""
    return _lookup(spark, base)[0]


def evaluate_golden(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of labelled levels against gold labels."""
    return ev.evaluate_golden(ev.require_complete(_lookup(spark, base)[0]))


def evaluate_per_class(spark: SparkSession, base: str) -> DataFrame:
    """Per-level true/false positives, false negatives, precision, recall, support."""
    return ev.evaluate_per_class(ev.require_complete(_lookup(spark, base)[0]))


def accuracy_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, precision and recall with the range in which they may lie, since only
    some samples have gold labels."""
    return ev.accuracy_intervals(_lookup(spark, base)[0])


def eval_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Counts of gold level against labelled level."""
    return ev.confusion_matrix(_lookup(spark, base)[0])


def abstention_tradeoff(spark: SparkSession, base: str) -> DataFrame:
    """Coverage and accuracy of accepted labels per review threshold."""
    lookup, b = _lookup(spark, base)
    return ev.abstention_tradeoff(lookup, b.results)


def review_threshold_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Coverage and accuracy of accepted labels per gold level and review threshold,
    to see whether one level needs a threshold of its own."""
    lookup, b = _lookup(spark, base)
    return ev.tradeoff_by_level(lookup, b.results)


def calibrated_confidence(spark: SparkSession, base: str) -> DataFrame:
    """How likely each sample's label is right, learned from the gold labels."""
    results = Batch(spark, base, masked=False).results
    return ev.calibrated_confidence(ev.golden_lookup(read_table(spark, base, "golden_labels"), results), results)


def audit_sample(spark: SparkSession, base: str, k: int = 200, masked: DataFrame | None = None) -> DataFrame:
    """Automatically accepted labels for people to check, texts with many masked values
    first of all, from which totals over all accepted labels can be estimated."""
    results = Batch(spark, base, masked=True if masked is None else masked).results
    accepted = results.where(F.col("call_error").isNull() & ~F.col("needs_review"))
    masks = F.aggregate(F.map_values("redactions"), F.lit(0).cast("bigint"), lambda a, n: a + n)
    weighed = accepted.select("sample_id", "sensitivity", (F.coalesce(masks, F.lit(0)) + 1).alias("weight"))
    return ev.priority_sample(weighed, "sample_id", "weight", k)


def export_results_jsonl(spark: SparkSession, base: str) -> DataFrame:
    """Write results as JSON Lines (every key present) and read them back."""
    path = fresh_path(spark, "results-export")
    write_jsonl(Batch(spark, base).results, path)
    return read_jsonl(spark, path, ops.RESULT_SCHEMA)


def merge_results(table_root: str, results: DataFrame, batch: int) -> None:
    """Merge a batch of results into the stored ones by sample_id (replace or insert,
    never delete); the same batch again changes nothing."""
    write_batch(results.select(*ops.RESULT_COLUMNS), table_root, batch)


def read_merged_results(spark: SparkSession, table_root: str) -> DataFrame:
    """The current result of each sample."""
    return latest(read_batches(spark, table_root, ops.RESULT_SCHEMA), "sample_id")


def classify_pending(
    spark: SparkSession, base: str, samples: DataFrame, table_root: str,
    settings: ops.ClassifierSettings = SETTINGS,
) -> DataFrame:
    """Label the samples of ``samples`` that the results table does not hold yet and
    append them; finished samples are never sent to the model again.  Returns the
    whole results table."""
    done = read_if_any(spark, table_root, ops.RESULT_SCHEMA).select("sample_id")
    pending = samples.join(done, "sample_id", "left_anti")
    tax = taxonomy(spark, base)
    masked = redacted_table(spark, base, pending)
    results = results_from(spark, masked, checked_replies(spark, base, tax), tax, settings)
    results.select(*ops.RESULT_COLUMNS).write.mode("append").parquet(table_root)
    return read_if_any(spark, table_root, ops.RESULT_SCHEMA)


def live_results(
    spark: SparkSession,
    base: str,
    client_factory: Callable[[ops.ClassifierSettings], object],
    settings: ops.ClassifierSettings,
    on_error: str = "record",
    context: DataFrame | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Every distinct sample labelled by a live model client on the executors (one
    client per task), with the requests, seconds of waiting and tokens that its calls
    took.  See ``operators.classification.classify_with_client``."""
    tax = taxonomy(spark, base)
    return ops.classify_with_client(
        redacted_table(spark, base), tax, client_factory, settings,
        check=lambda replies: check_replies(spark, replies, tax),
        on_error=on_error, context=context, sleep=sleep,
    )


def classify_live(
    spark: SparkSession,
    base: str,
    client_factory: Callable[[ops.ClassifierSettings], object],
    settings: ops.ClassifierSettings,
    on_error: str = "record",
) -> DataFrame:
    """Label every distinct sample by calling a live model client; results are
    written once."""
    return write_results(spark, live_results(spark, base, client_factory, settings, on_error))
