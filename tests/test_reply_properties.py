"""Property test: reply checks agree with the plain-Python oracle on
generated replies."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shroud.operators import classification as cls
from shroud.plans import classification as plans

import reply_oracle as oracle

LEVELS = ("PUBLIC", "INTERNAL", "CONFIDENTIAL", "RESTRICTED")
CATEGORIES = ("PII", "CREDENTIALS", "OTHER")
TAX = cls.Taxonomy(LEVELS, CATEGORIES)
KEYS = ["sensitivity", "category", "risk_score", "confidence", "rationale", "extra"]

values = st.one_of(
    st.sampled_from(LEVELS + CATEGORIES + ("restricted", "TOP_SECRET", "")),
    st.integers(-5, 150),
    st.sampled_from([0.0, 0.55, 1.0, 90.0, 90.5, 1e2, -0.0, 0.999, 1.0000001]),
    st.sampled_from(["90", " 7 ", "0.5", "1e-1", "abc", "100.0"]),
    st.booleans(),
    st.none(),
    st.just([1]),
)


GOOD = {"sensitivity": st.sampled_from(LEVELS + ("restricted",)),
        "category": st.sampled_from(CATEGORIES + ("pii",)),
        "risk_score": st.one_of(st.integers(0, 100), values),
        "confidence": st.one_of(st.floats(0, 1), values),
        "rationale": st.one_of(st.text(max_size=5), values)}


def _reply(draw):
    keys = draw(st.permutations(KEYS[:5]))
    change = draw(st.sampled_from(["none", "none", "none", "drop", "extra", "repeat"]))
    if change == "drop":
        keys = keys[1:]
    elif change == "extra":
        keys = keys + ["extra"]
    elif change == "repeat":
        keys = keys + [keys[0]]
    parts = [f"{json.dumps(k)}: {json.dumps(draw(GOOD.get(k, values)))}" for k in keys]
    body = "{" + ", ".join(parts) + "}"
    pad = draw(st.sampled_from(["", " ", "\n", "\t \r\n"]))
    tail = draw(st.sampled_from(["", "", "", " x", "}", ",", "\n```"]))
    return pad + body + pad + tail


replies = st.lists(st.composite(lambda draw: _reply(draw))(), min_size=40, max_size=60)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(batch=replies)
def test_checks_match_oracle(spark, batch):
    rows = [(i, 1, r, 1, None) for i, r in enumerate(batch)]
    got = {r["sample_id"]: r for r in plans.check_replies(
        spark, spark.createDataFrame(rows, cls.REPLY_SCHEMA), TAX).collect()}
    for i, reply in enumerate(batch):
        err, ans = oracle.check(reply, LEVELS, CATEGORIES)
        assert got[i]["error"] == err, (reply, got[i]["error"], err)
        if ans is not None:
            assert got[i]["risk_score"] == ans.risk_score, reply
            assert abs(got[i]["confidence"] - ans.confidence) < 1e-12, reply
