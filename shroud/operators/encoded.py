"""Masking of personal data and secrets that are written in Base64 or hex.

Ordinary masking reads a text as it stands, so an encoded password passes it.  Here each
long run of encoding characters is decoded, the decoded value goes through all masking
passes, and a run in which they find anything is replaced whole.  Most long runs are plain
words: they decode to bytes that are no text, and cost no pass.

All of this happens within a row.  Texts are not shuffled, and decoded values are never
written or returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shroud.functions.text import normalize_each
from shroud.operators.redaction import PASSES, label_counts, let, mask_state

PLACEHOLDER = "[REDACTED_ENCODED]"

_CHARS = "[A-Za-z0-9+/_-]"
# A whole stretch of encoding characters and up to two '=' after it, 12 or more in all.
RUN = (
    "(?<![A-Za-z0-9+/_-])"
    f"(?:{_CHARS}{{12,}}+={{0,2}}|{_CHARS}{{11}}+={{1,2}}|{_CHARS}{{10}}+==)"
)


def decoded(run: Column) -> Column:
    """The text that a run encodes, or null if it encodes none.

    An even number of hex digits is hex.  Anything else is Base64, in the standard or the
    URL-safe alphabet, with or without padding."""
    digits = F.translate(run, "-_=", "+/")
    whole = F.length(digits) % 4 != 1
    value = F.when(run.rlike("^(?:[0-9A-Fa-f]{2})+$"), F.unhex(run)).when(whole, F.unbase64(digits))
    return F.try_validate_utf8(value.cast("string"))


def mask_encoded(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per text with encoded values that masking would hide: the other columns,
    ``runs`` (how many), ``redactions`` (label -> masks inside them) and ``redacted``, the
    text with each such run replaced by ``[REDACTED_ENCODED]``.

    Values are decoded once only.  Null texts give no row.
    """
    others = [c for c in df.columns if c != text]
    runs = F.regexp_extract_all(F.col(text), F.lit(RUN), F.lit(0))
    read = df.select(*others, F.col(text).alias("_text"), runs.alias("_runs"))
    read = read.withColumn("_values", normalize_each(F.transform("_runs", decoded)))

    def hides(counts: Column) -> Column:
        return F.coalesce(F.exists(counts, lambda n: n > 0), F.lit(False))

    def report(counts: Column) -> Column:
        found = F.filter(counts, hides)
        none = F.array_repeat(F.lit(0), len(PASSES))
        total = F.aggregate(found, none, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
        kept = F.zip_with("_runs", counts, lambda run, n: F.when(hides(n), F.lit(PLACEHOLDER)).otherwise(run))
        between = F.split("_text", RUN, -1)
        rebuilt = F.zip_with(between, F.concat(kept, F.array(F.lit(""))), lambda a, b: F.concat(a, b))
        return F.struct(
            F.size(found).alias("runs"),
            let(total, lambda t: label_counts(PASSES, t)).alias("redactions"),
            F.array_join(rebuilt, "").alias("redacted"),
        )

    # A generator, unlike a filter, is never copied below: each value is masked once.
    counts = F.transform("_values", lambda value: mask_state(value, PASSES)["n"])
    reports = F.when(F.exists("_values", lambda v: v.isNotNull()), F.array(let(counts, report)))
    return read.select(*others, F.inline(F.filter(reports, lambda r: r["runs"] > 0)))
