"""Scoring classified sensitivity against gold labels.

Only the sensitivity level is scored.  A gold sample without a usable
classification is an error of the batch, not a miss, so the scores refuse to
run on an incomplete join.  Ratios are rounded to 3 decimals half-to-even on
the exact quotient, computed in integers.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Review thresholds scanned by the abstention trade-off: 0.00, 0.05, ..., 1.00.
THRESHOLD_STEPS = 20


def ratio_3dp(num: Column, den: Column) -> Column:
    """num / den rounded to 3 decimals, ties to even; null when den = 0."""
    scaled = num.cast("bigint") * F.lit(1000)
    den = den.cast("bigint")
    q = F.floor(scaled / den).cast("bigint")
    twice_rem = (scaled - q * den) * 2
    rounded = (
        F.when(twice_rem > den, q + 1)
        .when(twice_rem < den, q)
        .otherwise(q + F.pmod(q, F.lit(2)))
    )
    return F.when(den != 0, rounded / F.lit(1000.0))


def golden_lookup(gold: DataFrame, classified: DataFrame) -> DataFrame:
    c = classified.select(
        "sample_id", F.col("sensitivity").alias("predicted"), "call_error",
        F.lit(True).alias("_found"),
    )
    status = (
        F.when(F.col("predicted").isNotNull(), F.lit("ok"))
        .when(F.col("_found") & F.col("call_error").isNotNull(), F.lit("call_failed"))
        .otherwise(F.lit("no_result"))
    )
    return gold.join(c, "sample_id", "left").select(
        "sample_id", F.col("sensitivity").alias("gold"), "predicted", status.alias("status")
    )


def require_complete(lookup: DataFrame) -> DataFrame:
    """Fail when any gold sample lacks a usable classification."""
    missing = lookup.where(F.col("status") != "ok").count()
    if missing:
        raise ValueError(f"{missing} gold sample ids have no usable classification")
    return lookup


def evaluate_golden(pairs: DataFrame) -> DataFrame:
    totals = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("gold") == F.col("predicted")).alias("correct"),
    )
    return totals.select("n", "correct", ratio_3dp(F.col("correct"), F.col("n")).alias("accuracy"))


def evaluate_per_class(pairs: DataFrame) -> DataFrame:
    """tp, fp, fn, precision, recall and support per label seen as gold or predicted.

    Pairs are counted per (gold, predicted) first; each count then adds to
    the gold label's and the predicted label's tallies.
    """
    counts = pairs.groupBy("gold", "predicted").agg(F.count(F.lit(1)).alias("k"))
    same = F.col("gold") == F.col("predicted")
    parts = counts.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("gold").alias("label"),
                    F.when(same, F.col("k")).otherwise(0).alias("tp"),
                    F.lit(0).cast("bigint").alias("fp"),
                    F.when(same, 0).otherwise(F.col("k")).alias("fn"),
                ),
                F.struct(
                    F.col("predicted").alias("label"),
                    F.lit(0).cast("bigint").alias("tp"),
                    F.when(same, 0).otherwise(F.col("k")).alias("fp"),
                    F.lit(0).cast("bigint").alias("fn"),
                ),
            )
        ).alias("p")
    ).select("p.*")
    per = parts.groupBy("label").agg(
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("fp").cast("bigint").alias("fp"),
        F.sum("fn").cast("bigint").alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return per.select(
        "label", "tp", "fp", "fn",
        F.coalesce(ratio_3dp(tp, tp + fp), F.lit(0.0)).alias("precision"),
        F.coalesce(ratio_3dp(tp, tp + fn), F.lit(0.0)).alias("recall"),
        (tp + fn).alias("support"),
    )


def confusion_matrix(lookup: DataFrame) -> DataFrame:
    return (
        lookup.where(F.col("status") == "ok")
        .groupBy("gold", "predicted")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def abstention_tradeoff(lookup: DataFrame, classified: DataFrame) -> DataFrame:
    """Accepted share and accuracy of accepted labels for each threshold.

    Each row is reduced to how many thresholds accept it; rows are counted
    per that number (at most 22 groups), and each group adds to the
    thresholds it passes.
    """
    spark = lookup.sparkSession
    thresholds = [round(k / THRESHOLD_STEPS, 2) for k in range(THRESHOLD_STEPS + 1)]
    rows = lookup.where(F.col("status") == "ok").join(
        classified.select("sample_id", "confidence", "error"), "sample_id"
    )
    t_array = F.array(*[F.lit(t) for t in thresholds])
    passes = F.when(
        F.col("error").isNull(),
        F.size(F.filter(t_array, lambda t: t <= F.col("confidence"))),
    ).otherwise(0)
    groups = rows.groupBy(passes.alias("passes")).agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(F.col("gold") == F.col("predicted")).alias("right"),
    )
    steps = F.sequence(F.lit(0), F.lit(THRESHOLD_STEPS))
    per = (
        groups.select(F.explode(steps).alias("i"), "passes", "k", "right")
        .groupBy("i")
        .agg(
            F.sum(F.when(F.col("i") < F.col("passes"), F.col("k")).otherwise(0)).alias("accepted"),
            F.sum(F.when(F.col("i") < F.col("passes"), F.col("right")).otherwise(0)).alias("right"),
            F.sum("k").alias("total"),
        )
    )
    grid = spark.createDataFrame(list(enumerate(thresholds)), "i INT, threshold DOUBLE")
    out = grid.join(per, "i", "left")
    accepted = F.coalesce(F.col("accepted"), F.lit(0)).cast("bigint")
    return out.select(
        "threshold",
        accepted.alias("accepted"),
        F.when(F.col("total") > 0, accepted / F.col("total")).alias("coverage"),
        F.when(accepted > 0, F.col("right") / accepted).alias("accuracy"),
    )


def tradeoff_by_level(lookup: DataFrame, classified: DataFrame) -> DataFrame:
    """``abstention_tradeoff`` for each gold level that occurs.

    Rows are counted per level and highest threshold passed (-1: none, always so
    for labels that failed closed), and each count adds to all thresholds up to it.
    """
    rows = lookup.where(F.col("status") == "ok").join(
        classified.select("sample_id", "confidence", "error"), "sample_id"
    )
    steps = F.sequence(F.lit(0), F.lit(THRESHOLD_STEPS))
    threshold = lambda i: F.round(i / F.lit(THRESHOLD_STEPS), 2)
    passed = F.size(F.filter(steps, lambda i: threshold(i) <= F.col("confidence"))) - 1
    counts = rows.groupBy("gold", F.when(F.col("error").isNull(), passed).otherwise(-1).alias("top")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("gold")).alias("right")
    )
    taken = F.col("i") <= F.col("top")
    sums = counts.select("*", F.explode(steps).alias("i")).groupBy("gold", "i").agg(
        F.sum("n").alias("gold_rows"),
        F.sum(F.when(taken, F.col("n")).otherwise(0)).alias("accepted"),
        F.sum(F.when(taken, F.col("right")).otherwise(0)).alias("right"),
    )
    return sums.select(
        "gold", threshold(F.col("i")).alias("threshold"), "gold_rows", "accepted",
        (F.col("accepted") / F.col("gold_rows")).alias("coverage"),
        F.when(F.col("accepted") > 0, F.col("right") / F.col("accepted")).alias("accuracy"),
    )


def calibrated_confidence(lookup: DataFrame, classified: DataFrame) -> DataFrame:
    """How likely each label is right: ``sample_id, confidence, probability``.

    The model's confidence is only its claim.  The curve from confidence to
    probability is the rising one that lies closest to the gold labels of ``lookup``;
    it is linear between neighbouring confidences seen there and constant beyond them.
    ``probability`` is null if no gold label can be compared.  Only labels from a
    valid reply are learned from and rated.
    """
    rated = classified.where(F.col("error").isNull() & F.col("call_error").isNull()).select("sample_id", "confidence")
    right = (F.col("gold") == F.col("predicted")).cast("double")
    known = lookup.where(F.col("status") == "ok").join(rated, "sample_id")
    learned = known.groupBy("confidence").agg(F.avg(right).alias("right"), F.count(F.lit(1)).cast("double").alias("labels"))
    if learned.isEmpty():
        return rated.withColumn("probability", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="confidence", labelCol="right", weightCol="labels", predictionCol="probability").fit(learned)
    return curve.transform(rated)


REDRAWS = 4000
INTERVAL = (0.025, 0.975)


def accuracy_intervals(lookup: DataFrame) -> DataFrame:
    """Scores and how far off they may be: ``score, label, value, low, high``.

    Rows are ``accuracy``, and ``precision`` and ``recall`` of each label.  ``low`` and
    ``high`` enclose 95% of the values that a score takes when every compared sample
    counts a random number of times, drawn from the Poisson distribution with mean 1.
    Such draws of n samples add up to one draw with mean n, so it is enough to draw for
    each pair of gold and given label, of which there are few.
    """
    pairs = confusion_matrix(lookup).collect()
    counts = {(r["gold"], r["predicted"]): r["n"] for r in pairs}
    labels = sorted({label for pair in counts for label in pair})
    table = np.array([[counts.get((g, p), 0) for p in labels] for g in labels]).reshape(len(labels), len(labels))
    drawn = np.random.default_rng(17).poisson(table, (REDRAWS, *table.shape))

    def scores(n: np.ndarray) -> np.ndarray:
        """Accuracy, then precision and recall of each label, for each table of counts."""
        right = np.diagonal(n, axis1=1, axis2=2)
        hits = np.concatenate([right.sum(1, keepdims=True), right, right], axis=1)
        of = np.concatenate([n.sum((1, 2))[:, None], n.sum(1), n.sum(2)], axis=1)
        return np.divide(hits, of, out=np.zeros(hits.shape), where=of > 0)

    names = [("accuracy", ""), *[("precision", x) for x in labels], *[("recall", x) for x in labels]]
    low, high = np.quantile(scores(drawn), INTERVAL, axis=0, method="inverted_cdf")
    rows = [(*name, *map(float, values)) for name, *values in zip(names, scores(table[None])[0], low, high)]
    return lookup.sparkSession.createDataFrame(rows if labels else [], "score string, label string, value double, low double, high double")


def priority_sample(rows: DataFrame, key: str, weight: str, k: int) -> DataFrame:
    """``k`` rows, heavier ones more likely, and how many rows each one ``stands_for``.

    The sum of ``stands_for * x`` over the sample estimates the total of any x over all
    rows without bias.  A row's priority is its weight divided by a random number that the
    SHA-256 of its ``key`` gives, so the sample depends on neither order nor partitions,
    and each task passes on its ``k + 1`` best rows only.  Ties go to the smaller key.  All
    rows, each standing for itself, if there are ``k`` or fewer.  Weights are positive.
    """
    # 13 hex digits are 52 bits, which a double holds exactly.
    drawn = F.conv(F.substring(F.sha2(F.col(key).cast("string"), 256), 1, 13), 16, 10).cast("double")
    priority = F.col(weight).cast("double") * F.lit(float(2**52)) / (drawn + 1)
    order = [F.col("_priority").desc(), F.col(key).asc()]
    best = rows.withColumn("_priority", priority).orderBy(*order).limit(k + 1)
    # At most k + 1 rows reach these unpartitioned windows.
    ranked = best.withColumn("_place", F.row_number().over(Window.orderBy(*order)))
    left_out = F.max(F.when(F.col("_place") > k, F.col("_priority"))).over(Window.partitionBy())
    stands_for = F.greatest(F.lit(1.0), F.coalesce(left_out, F.lit(0.0)) / F.col(weight))
    return ranked.withColumn("stands_for", stands_for).where(F.col("_place") <= k).drop("_priority", "_place")
