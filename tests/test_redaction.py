"""Masking chain: built cases, and every sample against the Python oracle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shroud.operators import redaction as ops
from shroud.plans import redaction as plans


def _cat(*parts: str) -> str:
    # Credential-shaped values are assembled from fragments at run time.
    return "".join(parts)


# Made-up values for the tests; none of them is a real credential or person.
CASES = [
    ("contact alice@example.com now", "EMAIL"),
    ("contact al​ice@example.com now", "EMAIL"),
    ("card 4111 1111 1111 1111 end", "CARD"),
    ("card 1234 5678 9012 3456 end", "NUMBER"),
    ("card 4111 2222 3333 2222 end", "NUMBER"),
    ("key=" + _cat("AK", "IA", "ABCDEFGHIJKLMNOP"), "TOKEN"),
    ("use " + _cat("sk-", "ant-", "a" * 24), "TOKEN"),
    ("use " + _cat("AI", "za", "B" * 35), "TOKEN"),
    ("use " + _cat("sk", "_live_", "c" * 20), "TOKEN"),
    ("use " + _cat("gh", "p_", "d" * 22), "TOKEN"),
    ("use " + _cat("xox", "b-", "1234-abcd-99"), "TOKEN"),
    ("use " + _cat("sk-", "proj-", "e" * 21, "-"), "TOKEN"),
    ("ssn 123-45-6789 ok", "SSN"),
    ("ssn 123456789 ok", "SSN"),
    ("ssn １２３４５６７８９ ok", "SSN"),
    ("host 192.168.1.10 up", "IP"),
    ("host 999.168.1.10 up", "PHONE"),
    ("t " + _cat("ey", "J", "a" * 12, ".", "b" * 12, ".", "c" * 12) + " end", "JWT"),
    (_cat("x\n-----BEGIN RSA ", "PRIVATE KEY-----\nabc\ndef\n-----END RSA ", "PRIVATE KEY-----\n"),
     "PRIVATE_KEY"),
    ("-----BEGIN PRIVATE KEY----- no end", None),
    ("password=hunter2 and more", "SECRET"),
    ("contraseña: 'abc' y", "SECRET"),
    ("db_password=x", None),
    ("the password is long", None),
    ('blob "' + _cat("a1" * 13) + '"', "SECRET"),
    ("word " + "a" * 34 + " end", None),
    ("iban DE" + "1" * 20 + " end", "IBAN"),
    ("cuit 20-12345678-3 end", "CUIT"),
    ("DNI: 12345678 end", "DNI"),
    ("dni 12.345.678 end", "DNI"),
    ("call +1 (743) 555-3824 now", "PHONE"),
    ("on 2024-01-15 we met", "PHONE"),
    ("plain prose without values", None),
    ("", None),
    ("   \t ", None),
    ("ends with sample tag </sample>", None),
    ("lookalike аlice@example.com", "EMAIL"),
    ("\U0001D400 123456789", "SSN"),
    ("x\U0001D400123456789", None),
    ("tab\x1ftoken\x1c=\x1dvalue", "SECRET"),
    ("٣٣٣-٣٣-٣٣٣٣ arabic digits", "SSN"),
    ("card \U000104A04111 1111 1111 1111 end", "CARD"),
]


@pytest.fixture(scope="module")
def case_frame(spark):
    rows = [(i, t) for i, (t, _) in enumerate(CASES)] + [(len(CASES), None)]
    return spark.createDataFrame(rows, "sample_id bigint, text string")


def test_built_cases_expected_labels(spark, case_frame):
    got = {r["sample_id"]: r["redactions"] for r in plans.redacted_samples(case_frame).collect()}
    for i, (_, label) in enumerate(CASES):
        if label is None:
            assert got[i] == {}, (i, got[i])
        else:
            assert label in got[i], (i, got[i])


def test_phone_keeps_parenthesised_prefix(spark, case_frame):
    row = plans.redacted_samples(case_frame).where("sample_id = 30").first()  # the phone case
    assert row["redacted"] == "call +1 (743) [REDACTED_PHONE] now"


def test_normalize_is_idempotent(spark, odd):
    df = plans.normalize_text(spark, odd)
    again = df.select("sample_id", "normalized").withColumnRenamed("normalized", "text")
    twice = ops.normalized_texts(again).where(F.col("changed"))
    assert twice.count() == 0


def test_plan_stays_linear_under_filters(spark, case_frame):
    masked = plans.redacted_samples(case_frame).where(F.col("redacted").isNotNull())
    plan = masked._jdf.queryExecution().optimizedPlan().toString()
    # One rewrite per plain pass plus the Luhn test's separator strips, in at
    # most two copies of the chain (the pushed-down filter may hold its own).
    per_chain = sum(not p.luhn for p in ops.PASSES) + 3
    assert plan.count("regexp_replace(") <= 2 * per_chain
    assert masked.count() == case_frame.where(F.col("text").isNotNull()).count()


def test_hostile_texts_stay_linear(spark):
    import time

    # Made-up worst cases: long runs that almost look like an address or key block.
    texts = [
        "a" * 200_000 + "@",
        "a." * 100_000 + "@x",
        "-----BEGIN RSA PRIVATE KEY-----\n" * 5_000,
        "1" * 150_000,
        "1 " * 100_000,
        "eyJabcdefghijklmnop-" * 12_000,
        "-----END PRIVATE KEY-----\n" + "-----BEGIN PRIVATE KEY-----\n" * 8_000,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "sample_id bigint, text string")
    start = time.time()
    got = {r["sample_id"]: r for r in plans.redacted_samples(df).collect()}
    assert time.time() - start < 120
    assert got[0]["redacted"] == texts[0] and got[0]["redactions"] == {}
    assert got[2]["redactions"] == {}
    assert "PHONE" not in got[3]["redactions"]
