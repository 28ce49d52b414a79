"""Corpus-wide masking of personal data and secrets.

Text is normalised, then fifteen ordered passes each replace every
non-overlapping match of one detector in the previous pass's output by
``[REDACTED_<LABEL>]`` and count the replacements.  Order decides the label a
value gets (a Luhn-valid card is a CARD before the phone detector can see
it), so the passes are a chain of projections, not one alternation.  Every
pass is a built-in JVM regex function; the only Python is the NFKC step.  Rows are independent: no
shuffle.

A pass first counts its matches and only rewrites rows that have any, so a
row costs one scan per detector that does not fire.  The passes thread a
``(text, counts)`` struct through lambda variables, so each pass reads its
input once and the plan stays linear in the number of passes.  Detectors with a cheap
necessary substring ('@' for e-mail, the BEGIN and END markers for key
blocks) skip rows without it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shroud.functions import patterns as P
from shroud.functions.regex import ASCII_VALUES, SPACE, UNICODE_DIGITS
from shroud.functions.text import normalize


@dataclass(frozen=True)
class MaskPass:
    label: str
    pattern: str
    # Substrings that every match contains; rows without them are skipped.
    needs: tuple[str, ...] = ()
    # Replace only candidates whose digits pass the Luhn mod-10 check.
    luhn: bool = False
    # Every match holds a decimal digit, so texts without one skip the pass.
    digits: bool = False
    # What the pattern captured and the placeholder must not replace.
    kept: str = ""
    # Matches lie within what this pattern finds from the start of the text.
    within: str = ""

    @property
    def placeholder(self) -> str:
        return f"{self.kept}[REDACTED_{self.label}]"


# The masking passes in the order they run.
PASSES: tuple[MaskPass, ...] = (
    MaskPass("PRIVATE_KEY", P.PRIVATE_KEY, needs=("-----BEGIN", "-----END"), within=P.UP_TO_KEY_END),
    MaskPass("SECRET", P.KEY_VALUE_SECRET),
    MaskPass("JWT", P.JWT, needs=("eyJ",), kept="$1"),
    MaskPass("TOKEN", P.API_TOKEN),
    MaskPass("EMAIL", P.EMAIL, needs=("@",)),
    MaskPass("IBAN", P.IBAN, digits=True),
    MaskPass("SECRET", P.GENERIC_SECRET, digits=True),
    MaskPass("CARD", P.CARD_CANDIDATE, luhn=True, digits=True),
    MaskPass("NUMBER", P.CARD_CANDIDATE, digits=True),
    MaskPass("CUIT", P.CUIT, needs=("-",), digits=True),
    MaskPass("DNI", P.DNI, digits=True),
    MaskPass("SSN", P.SSN, needs=("-",), digits=True),
    MaskPass("SSN", P.SSN_BARE, digits=True),
    MaskPass("IP", P.IPV4, needs=(".",), digits=True),
    MaskPass("PHONE", P.PHONE, digits=True),
)

# Labels of the redaction counts, in pass order (SECRET and SSN fire twice).
LABELS: tuple[str, ...] = tuple(dict.fromkeys(p.label for p in PASSES))

PASS_BY_NAME = {
    "private_keys": (PASSES[0],),
    "key_value_secrets": (PASSES[1],),
    "jwts": (PASSES[2],),
    "api_tokens": (PASSES[3],),
    "emails": (PASSES[4],),
    "ibans": (PASSES[5],),
    "generic_secrets": (PASSES[6],),
    "card_numbers": (PASSES[7], PASSES[8]),
    "national_ids": (PASSES[9], PASSES[10], PASSES[11], PASSES[12]),
    "ip_addresses": (PASSES[13],),
    "phones": (PASSES[14],),
}


def _gate(text: Column, needs: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for n in needs:
        cond = cond & text.contains(n)
    return cond


def _luhn_ok(candidate: Column) -> Column:
    """Luhn check of a candidate's digits, read as numbers in any script."""
    digits = F.translate(F.regexp_replace(candidate, "[ -]", ""), UNICODE_DIGITS, ASCII_VALUES)
    return F.call_function("luhn_check", digits)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Binding through a lambda keeps every pass's input referenced once in the
    plan, so the chain's size grows linearly with the number of passes even
    when the optimizer inlines it into a filter above.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _searched(text: Column, mp: MaskPass) -> Column:
    """The part of ``text`` that can hold matches of a pass."""
    return F.regexp_extract(text, mp.within, 0) if mp.within else text


def _step(state: Column, mp: MaskPass) -> Column:
    """One pass over ``state`` = struct(t: text, n: array of pass counts,
    d: whether the input text held a decimal digit)."""

    def plain(s: Column) -> Column:
        t = s["t"]
        gate = _gate(t, mp.needs) & (s["d"] if mp.digits else F.lit(True))
        part = _searched(t, mp)
        count = F.when(gate, F.regexp_count(part, F.lit(mp.pattern))).otherwise(F.lit(0)).cast("int")
        masked = F.regexp_replace(part, F.lit(mp.pattern), mp.placeholder)
        if mp.within:
            masked = F.concat(masked, F.substring(t, F.length(part) + 1, F.length(t)))
        return let(count, lambda n: F.struct(
            F.when(n > 0, masked)
            .otherwise(t)
            .alias("t"),
            F.concat(s["n"], F.array(n)).alias("n"),
            s["d"].alias("d"),
        ))

    def luhn(s: Column) -> Column:
        # Conditional replacement: split the text around all candidates,
        # then rejoin, replacing only the Luhn-valid ones.
        t = s["t"]

        def with_found(m: Column) -> Column:
            n = F.size(F.filter(m, _luhn_ok)).cast("int")
            masked = F.transform(
                m, lambda x: F.when(_luhn_ok(x), F.lit(mp.placeholder)).otherwise(x)
            )
            rebuilt = F.array_join(
                F.zip_with(
                    F.split(t, mp.pattern, -1),
                    F.concat(masked, F.array(F.lit(""))),
                    lambda a, b: F.concat(a, b),
                ),
                "",
            )
            return F.struct(
                F.when(n > 0, rebuilt).otherwise(t).alias("t"),
                F.concat(s["n"], F.array(n)).alias("n"),
                s["d"].alias("d"),
            )

        found = F.when(s["d"], F.regexp_extract_all(t, F.lit(mp.pattern), F.lit(0))).otherwise(
            F.array().cast("array<string>")
        )
        return let(found, with_found)

    return let(state, luhn if mp.luhn else plain)


def mask_state(text: Column, passes: tuple[MaskPass, ...]) -> Column:
    """Run ``passes`` in order over ``text``: struct(t, n, d) with the final
    text and the per-pass counts; null when ``text`` is null.  ``d`` records
    whether the input held a decimal digit; masking never adds digits, so
    passes whose matches need one are skipped for texts without."""
    state = F.struct(
        text.alias("t"),
        F.array().cast("array<int>").alias("n"),
        text.rlike(r"\p{Nd}").alias("d"),
    )
    for mp in passes:
        state = _step(state, mp)
    return F.when(text.isNotNull(), state)


def label_counts(passes: tuple[MaskPass, ...], counts: Column) -> Column:
    """label -> count for the labels that fired (passes sharing a label add up)."""
    totals: dict[str, Column] = {}
    for i, mp in enumerate(passes):
        c = counts[i]
        totals[mp.label] = totals[mp.label] + c if mp.label in totals else c
    labels = list(dict.fromkeys(mp.label for mp in passes))
    return F.map_filter(
        F.map_from_arrays(
            F.array(*[F.lit(lbl) for lbl in labels]),
            F.array(*[totals[lbl] for lbl in labels]),
        ),
        lambda k, v: v > 0,
    )


def redact(
    df: DataFrame,
    text: str = "text",
    out_text: str = "redacted",
    out_counts: str = "redactions",
) -> DataFrame:
    """Normalise and mask ``text``; add ``out_text`` and ``out_counts``
    (label -> count for labels that fired).  Null text gives nulls.  The raw
    text column is replaced by the masked one."""
    state = "_state"
    normal = df.withColumn(text, normalize(F.col(text)))
    staged = normal.withColumn(state, mask_state(F.col(text), PASSES)).drop(text)
    return staged.select(
        *[c for c in staged.columns if c != state],
        F.col(f"{state}.t").alias(out_text),
        F.when(F.col(state).isNotNull(), label_counts(PASSES, F.col(f"{state}.n"))).alias(out_counts),
    )


def normalized_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``normalized`` and ``changed`` (null for null text)."""
    return df.withColumn("normalized", normalize(F.col(text))).withColumn(
        "changed", F.col("normalized") != F.col(text)
    )


def credentials(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per text and distinct private key, web token or API key in it: the
    other columns, ``label`` and ``fingerprint``, the SHA-256 of the value without
    white space.  No part of the text is returned."""
    t = F.col(text)

    def values(mp: MaskPass) -> Column:
        part = _searched(t, mp)
        found = F.regexp_extract_all(part, F.lit(mp.pattern), F.lit(0))
        if mp.kept:
            kept = F.regexp_extract_all(part, F.lit(mp.pattern), F.lit(1))
            found = F.zip_with(found, kept, lambda m, k: F.substring(m, F.length(k) + 1, F.length(m)))
        digests = F.transform(found, lambda m: F.sha2(F.regexp_replace(m, SPACE, ""), 256))
        named = F.transform(F.array_distinct(digests), lambda d: F.struct(
            F.lit(mp.label).alias("label"), d.alias("fingerprint")))
        return F.when(_gate(t, mp.needs), named).otherwise(F.array().cast(
            "array<struct<label:string,fingerprint:string>>"))

    normal = df.where(t.isNotNull()).withColumn(text, normalize(t))
    kinds = [PASS_BY_NAME[k][0] for k in ("private_keys", "jwts", "api_tokens")]
    others = [c for c in df.columns if c != text]
    return normal.select(*others, F.inline(F.concat(*[values(mp) for mp in kinds])))


def mask_only(df: DataFrame, which: str, text: str = "text") -> tuple[DataFrame, list[str]]:
    """Normalise ``text`` and run only the passes named ``which`` (a key of
    ``PASS_BY_NAME``), keeping rows where any pass replaced something.

    Rows are pre-filtered on the normalised text matching any of the passes'
    patterns: when the first pattern that matches is pass k, the passes before
    it left the text unchanged and pass k replaces at least one match, so the
    filter is exact (Luhn-gated cards fall through to the NUMBER pass).
    Returns the frame (with ``redacted``) and the per-pass count columns.
    """
    passes = PASS_BY_NAME[which]
    staged = df.where(F.col(text).isNotNull()).withColumn("_norm", normalize(F.col(text)))
    t = F.col("_norm")
    hit = F.lit(False)
    for mp in passes:
        hit = hit | (_gate(t, mp.needs) & _searched(t, mp).rlike(mp.pattern))
    staged = staged.where(hit).withColumn("_state", mask_state(t, passes)).drop(text, "_norm")
    names = [f"_n{i}" for i in range(len(passes))]
    out = staged.select(
        *[c for c in staged.columns if c != "_state"],
        F.col("_state.t").alias("redacted"),
        *[F.col("_state.n")[i].alias(n) for i, n in enumerate(names)],
    )
    return out, names
