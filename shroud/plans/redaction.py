"""Masking jobs over the ``samples`` table.

Samples are delivered at least once and copies are identical rows, so every
job starts from one row per sample_id: the deduplication is a partial
aggregation that collapses repeated deliveries on the map side before any
shuffle (a sample delivered a million times never reaches one task as a
million rows).  That is the only time that text is shuffled, and adaptive execution
sizes the partitions.

Reports built on masked text read the written redacted table, so the pass
chain runs once and later filters or explodes never reach into it.  Give several
reports the same table as ``masked``, and the text is masked for none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shroud.operators import redaction as ops
from shroud.sources.stored import materialize
from shroud.sources.tables import read_table


def distinct_samples(spark: SparkSession, base: str) -> DataFrame:
    """One row per sample_id."""
    return read_table(spark, base, "samples").dropDuplicates(["sample_id"])


def redacted_samples(samples: DataFrame) -> DataFrame:
    """sample_id, redacted, redactions for distinct samples (no raw text)."""
    return ops.redact(samples.select("sample_id", "text")).select(
        "sample_id", "redacted", "redactions"
    )


def redacted_table(spark: SparkSession, base: str, samples: DataFrame | None = None) -> DataFrame:
    """Mask every distinct sample once and write the result as a table."""
    if samples is None:
        samples = distinct_samples(spark, base)
    return materialize(spark, redacted_samples(samples), "redacted")


def masked_or_new(spark: SparkSession, base: str, masked: DataFrame | None) -> DataFrame:
    """``masked``, a table that ``redacted_table`` wrote before, or a new one."""
    return redacted_table(spark, base) if masked is None else masked


def redact_samples(spark: SparkSession, base: str) -> DataFrame:
    """Masked text and per-label counts per sample, written as a table."""
    return redacted_table(spark, base)


def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    """NFKC form of each sample's text with zero-width characters removed."""
    return ops.normalized_texts(
        distinct_samples(spark, base).select("sample_id", "text")
    ).select("sample_id", "normalized", "changed")


def _single(spark: SparkSession, base: str, which: str) -> DataFrame:
    df, cols = ops.mask_only(distinct_samples(spark, base).select("sample_id", "text"), which)
    return df.select("sample_id", F.col(cols[0]).alias("matches"), "redacted")


def redact_private_keys(spark: SparkSession, base: str) -> DataFrame:
    """Samples where PEM private-key blocks were masked, with the masked text."""
    return _single(spark, base, "private_keys")


def redact_key_value_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Samples where keyword=value secrets were masked."""
    return _single(spark, base, "key_value_secrets")


def redact_jwts(spark: SparkSession, base: str) -> DataFrame:
    """Samples where JSON web tokens were masked."""
    return _single(spark, base, "jwts")


def redact_api_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Samples where vendor-prefixed API keys were masked."""
    return _single(spark, base, "api_tokens")


def redact_emails(spark: SparkSession, base: str) -> DataFrame:
    """Samples where e-mail addresses were masked."""
    return _single(spark, base, "emails")


def redact_ibans(spark: SparkSession, base: str) -> DataFrame:
    """Samples where IBAN-shaped account numbers were masked."""
    return _single(spark, base, "ibans")


def redact_generic_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Samples where long letter-and-digit strings were masked."""
    return _single(spark, base, "generic_secrets")


def redact_ip_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Samples where IPv4 addresses were masked."""
    return _single(spark, base, "ip_addresses")


def redact_phones(spark: SparkSession, base: str) -> DataFrame:
    """Samples where phone-like digit runs were masked."""
    return _single(spark, base, "phones")


def redact_card_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Samples where card-shaped runs were masked: Luhn-valid as cards, others as numbers."""
    df, (cards, numbers) = ops.mask_only(
        distinct_samples(spark, base).select("sample_id", "text"), "card_numbers"
    )
    return df.select(
        "sample_id", F.col(cards).alias("cards"), F.col(numbers).alias("numbers"), "redacted"
    )


def redact_national_ids(spark: SparkSession, base: str) -> DataFrame:
    """Samples where CUITs, DNIs and SSNs were masked, counted per kind."""
    df, (cuit, dni, ssn, ssn_bare) = ops.mask_only(
        distinct_samples(spark, base).select("sample_id", "text"), "national_ids"
    )
    return df.select(
        "sample_id",
        F.col(cuit).alias("cuit"),
        F.col(dni).alias("dni"),
        (F.col(ssn) + F.col(ssn_bare)).alias("ssn"),
        "redacted",
    )


def leaked_credentials(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct private key, web token and API key in the samples, by
    fingerprint, with where and when it appeared, so that it can be revoked."""
    found = ops.credentials(distinct_samples(spark, base).select("sample_id", "received_at", "text"))
    received = F.col("received_at")
    return found.groupBy("label", "fingerprint").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min(received).alias("first_received"),
        F.max(received).alias("last_received"),
        F.min(F.struct(received.isNull().alias("undated"), received, "sample_id"))["sample_id"].alias("first_sample"),
    )


def counts_of(redacted: DataFrame) -> DataFrame:
    """One row per sample and label that fired."""
    return redacted.select(
        "sample_id", F.explode("redactions").alias("label", "n")
    )


def redaction_counts(spark: SparkSession, base: str, masked: DataFrame | None = None) -> DataFrame:
    """Masked values per sample and label."""
    return counts_of(masked_or_new(spark, base, masked))


def totals_of(counts: DataFrame) -> DataFrame:
    """Per-label totals of per-sample counts."""
    return counts.groupBy("label").agg(
        F.sum("n").cast("bigint").alias("masked"),
        F.count(F.lit(1)).alias("samples"),
    )


def redaction_totals(spark: SparkSession, base: str, masked: DataFrame | None = None) -> DataFrame:
    """Masked values and samples per label over the batch."""
    return totals_of(redaction_counts(spark, base, masked))


def audit_of(redacted: DataFrame) -> DataFrame:
    """Counts and masked length per sample; no text."""
    return redacted.where(F.col("redacted").isNotNull()).select(
        "sample_id", "redactions", F.length("redacted").alias("redacted_chars")
    )


def redaction_audit(spark: SparkSession, base: str, masked: DataFrame | None = None) -> DataFrame:
    """Per-sample label counts and masked length; carries no text."""
    return audit_of(masked_or_new(spark, base, masked))


def masked_by_group(samples: DataFrame, redacted: DataFrame, group: str) -> DataFrame:
    """Masked values per ``group`` value (null is its own group) and label:
    masked, samples with the label, and texts, the group's samples with text."""
    texts = (
        redacted.where(F.col("redacted").isNotNull())
        .select("sample_id", "redactions")
        .join(samples.select("sample_id", group), "sample_id")
    )
    per_label = (
        texts.select(group, F.explode("redactions").alias("label", "n"))
        .groupBy(group, "label")
        .agg(
            F.sum("n").cast("bigint").alias("masked"),
            F.count(F.lit(1)).alias("samples"),
        )
    )
    per_group = texts.groupBy(group).agg(F.count(F.lit(1)).alias("texts"))
    return per_label.join(per_group, per_label[group].eqNullSafe(per_group[group])).select(
        per_label[group],
        "label",
        "masked",
        "samples",
        "texts",
    )


def _shares(spark: SparkSession, base: str, group: str, masked: DataFrame | None) -> DataFrame:
    found = masked_by_group(distinct_samples(spark, base), masked_or_new(spark, base, masked), group)
    return found.withColumn("share", F.col("samples") / F.col("texts")).drop("texts")


def redaction_by_source(spark: SparkSession, base: str, masked: DataFrame | None = None) -> DataFrame:
    """Masked values per sample source and label, with the share of that source's samples."""
    return _shares(spark, base, "source", masked)


def redaction_by_language(spark: SparkSession, base: str, masked: DataFrame | None = None) -> DataFrame:
    """Masked values per sample language and label, to compare how the
    detectors fire on English and Spanish text."""
    return _shares(spark, base, "lang", masked)


def masking_by_week(spark: SparkSession, base: str, masked: DataFrame | None = None) -> DataFrame:
    """Masked values per received week (Monday) and label, per thousand samples
    with text that week, to see new kinds of sensitive data arrive."""
    samples = distinct_samples(spark, base)
    week = F.to_date(F.date_trunc("week", F.col("received_at")))
    weekly = masked_by_group(
        samples.select("sample_id", week.alias("week")), masked_or_new(spark, base, masked), "week"
    )
    return weekly.where(F.col("week").isNotNull()).select(
        "week", "label", "masked", "samples",
        (F.col("masked") * 1000.0 / F.col("texts")).alias("per_thousand"),
    )


def redacted_length_quantiles(spark: SparkSession, base: str, masked: DataFrame | None = None) -> DataFrame:
    """Exact count and total, approximate p50/p90/p99 of masked length per source."""
    samples = distinct_samples(spark, base)
    audit = audit_of(masked_or_new(spark, base, masked)).join(
        samples.select("sample_id", "source"), "sample_id"
    )
    q = F.percentile_approx("redacted_chars", [0.5, 0.9, 0.99], 10000)
    return (
        audit.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("redacted_chars").cast("bigint").alias("total_chars"),
            q.alias("_q"),
        )
        .select(
            "source", "n", "total_chars",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )
