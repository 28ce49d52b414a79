"""Readers, writers, merge tables and the live-model call path."""

from __future__ import annotations

import json
import sys
import threading

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from shroud.operators import classification as cls
from shroud.plans import classification as plans
from shroud.session import fresh_path
from shroud.sources.jsonl import MalformedJsonLines, load_strict, read_jsonl, write_jsonl
from shroud.sources.stored import has_batch, latest, read_batches, write_batch
from shroud.sources.text_lines import read_lines


def _write_text(spark, lines: list[str]) -> str:
    path = fresh_path(spark, "text")
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    return path


def test_line_scan_breaks_and_strips(spark):
    # A made-up multi-line sample with every kind of line break.
    text = "  first \r\nsecond\rthird\x0bfourth\x1c\x1dfifth  \t sixth\x85\n\nlast\x1f"
    path = fresh_path(spark, "lines")
    spark.createDataFrame([(text,)], "value string").write.text(path)
    got = [(r["line_no"], r["line"]) for r in read_lines(spark, path).orderBy("line_no").collect()]
    want = [(i + 1, x.strip()) for i, x in enumerate(y for y in text.splitlines() if y.strip())]
    assert got == want


def test_strict_jsonl(spark):
    good = [json.dumps({"id": "1", "text": "a", "sensitivity": "PUBLIC", "category": "PII"}), "   ",
            json.dumps({"id": "2", "text": None, "sensitivity": "RESTRICTED", "category": "OTHER"})]
    df = load_strict(spark, _write_text(spark, good), ["id", "text", "sensitivity", "category"])
    assert sorted(tuple(r) for r in df.collect()) == [
        ("1", "a", "PUBLIC", "PII"), ("2", None, "RESTRICTED", "OTHER")]
    for bad in ['{"id": "3"} trailing', "[1, 2]", '{"id": 4']:
        with pytest.raises(MalformedJsonLines):
            load_strict(spark, _write_text(spark, good + [bad]), ["id"])


def test_results_jsonl_round_trip(spark):
    results = spark.createDataFrame(
        [(1, "PUBLIC", "PII", 5, 0.5, "r", False, {"EMAIL": 2}, "m", None, None),
         (2, None, None, None, None, None, None, {}, "m", None, "timeout")],
        cls.RESULT_SCHEMA,
    )
    path = fresh_path(spark, "jsonl")
    write_jsonl(results, path)
    back = read_jsonl(spark, path, cls.RESULT_SCHEMA)
    assert {r["n_keys"] for r in back.collect()} == {11}
    assert sorted(map(tuple, back.drop("n_keys").collect()), key=str) == sorted(
        map(tuple, results.collect()), key=str)


def test_batches_replace_rows_and_repeats_change_nothing(spark):
    schema, path = "k BIGINT, v MAP<STRING, INT>", fresh_path(spark, "batches")
    assert latest(read_batches(spark, path, schema), "k").collect() == [] and not has_batch(spark, path, 2)
    for batch, rows in ((2, [(1, 1), (2, 2)]), (10, [(2, 10), (3, 3)]), (10, [(2, 10), (3, 3)]), (2, [(1, 1), (2, 2)]), (11, [])):
        write_batch(spark.createDataFrame([(k, {"n": v}) for k, v in rows], schema), path, batch)
    assert sorted((r["k"], r["v"]["n"]) for r in latest(read_batches(spark, path, schema), "k").collect()) == [(1, 1), (2, 10), (3, 3)]
    assert read_batches(spark, path, schema).count() == 4
    assert has_batch(spark, path, 2) and not has_batch(spark, path, 11)


# The fake client below runs on executors, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeClient:
    """A scripted stand-in for a model client (made up for the test)."""

    def __init__(self, settings):
        self.calls = {}

    def complete_json(self, system, user):
        n = self.calls[user] = self.calls.get(user, 0) + 1
        if "flaky" in user and n == 1:
            raise cls.ModelCallError("rate_limited")
        if "broke" in user:
            raise cls.ModelCallError("insufficient_credits")
        return json.dumps({"sensitivity": "PUBLIC", "category": "OTHER", "risk_score": 1,
                           "confidence": 0.9, "rationale": "r"}), 7


def test_retries_and_errors():
    waits = []
    state = {"n": 0}

    def call():
        state["n"] += 1
        if state["n"] < 3:
            raise cls.ModelCallError("server_error")
        return "{}", 1

    assert cls.call_with_retries(call, 4, sleep=waits.append) == ("{}", 1, None)
    assert waits == [1.0, 2.0]

    def fatal():
        raise cls.ModelCallError("insufficient_credits")

    assert cls.call_with_retries(fatal, 4, sleep=waits.append) == (None, None, "insufficient_credits")


def test_ask_model_with_client(spark):
    tax = cls.Taxonomy(("PUBLIC", "RESTRICTED"), ("OTHER",))
    settings = cls.ClassifierSettings(model="fake", max_attempts=2)
    masked = spark.createDataFrame(
        [(1, "fine", {}), (2, "flaky", {}), (3, "broke", {})],
        "sample_id bigint, redacted string, redactions map<string,int>")
    replies = cls.ask_model(cls.prompts(masked, tax), FakeClient, settings, attempt=1)
    checked = plans.check_replies(spark, replies, tax)
    res = {r["sample_id"]: r for r in cls.decide(
        masked.select("sample_id", "redactions"), cls.replies_by_sample(checked), tax, settings
    ).collect()}
    assert res[1]["sensitivity"] == "PUBLIC" and res[2]["sensitivity"] == "PUBLIC"
    assert res[3]["call_error"] == "insufficient_credits"


class MeetingClient:
    """A scripted model (made up for the test) that answers only while three calls
    wait for it at once; it turns away the first request of call b."""

    def __init__(self, settings):
        self.met = threading.Barrier(3)
        self.sent = set()

    def complete_json(self, system, user, attempt, trace):
        self.met.wait(20)
        if trace == "b" and trace not in self.sent:
            self.sent.add(trace)
            raise cls.ModelCallError("timeout")
        return f"{attempt} {trace}", 2


def test_calls_run_at_once_and_are_counted(spark):
    settings = cls.ClassifierSettings(calls_in_flight=3)
    rows = [(1, "s", "u", "a"), (2, "s", "u", "b"), (3, "s", "u", "c"), (4, "s", "u", "d"), (5, "s", "u", "e")]
    asked = spark.createDataFrame(rows, "sample_id bigint, system_prompt string, user_prompt string, trace string").coalesce(1)
    replies = {r["sample_id"]: r for r in cls.ask_model(asked, MeetingClient, settings, 1, sleep=lambda _: None).collect()}
    assert {i: r["response"] for i, r in replies.items()} == {i: f"1 {t}" for i, _, _, t in rows}
    assert {i: (r["requests"], r["wait_s"]) for i, r in replies.items()} == {i: (2, 1.0) if i == 2 else (1, 0.0) for i in replies}
    with pytest.raises(ValueError):
        cls.ClassifierSettings(calls_in_flight=0)


def test_fetch_page_retries_then_reports(tmp_path):
    from shroud.sources.paged_api import fetch_page

    good = tmp_path / "1.json"
    good.write_text('{"page": 1, "total_pages": 1, "data": []}')
    waits = []
    ok = fetch_page(f"file://{good}", 1.0, sleep=waits.append)
    assert ok.body is not None and ok.attempts == 1 and waits == []
    missing = fetch_page(f"file://{tmp_path}/2.json", 1.0, sleep=waits.append)
    assert missing.body is None and missing.attempts == 3 and waits == [0.5, 1.0]
    (tmp_path / "3.json").write_text('{"page": 3, "data": [')
    cut = fetch_page(f"file://{tmp_path}/3.json", 1.0, sleep=lambda s: None)
    assert cut.body is None and cut.error == "invalid_json"


class RepairingClient:
    """A scripted model (made up for the test): the first reply for 'twice' is
    not JSON; a repair prompt (naming the error) gets a valid answer."""

    def __init__(self, settings):
        pass

    def complete_json(self, system, user):
        if "sample" not in user:
            raise cls.ModelCallError("server_error")
        if "twice" in user and "invalid_json" not in user:
            return "Sure! here it is", 3
        if "never" in user:
            return "nope", 3
        return json.dumps({"sensitivity": "RESTRICTED", "category": "PII", "risk_score": 90,
                           "confidence": 0.9, "rationale": "r"}), 5


def test_live_pipeline_repairs_once(spark):
    tax = cls.Taxonomy(("PUBLIC", "RESTRICTED"), ("PII", "OTHER"))
    settings = cls.ClassifierSettings(model="scripted", max_attempts=1)
    masked = spark.createDataFrame(
        [(1, "ok", {}), (2, "twice", {}), (3, "never", {"EMAIL": 1}), (4, None, None)],
        "sample_id bigint, redacted string, redactions map<string,int>")
    res = {r["sample_id"]: r for r in cls.classify_with_client(
        masked, tax, RepairingClient, settings,
        check=lambda replies: plans.check_replies(spark, replies, tax)).collect()}
    assert set(res) == {1, 2, 3}
    assert res[1]["error"] is None and res[2]["error"] is None
    assert res[3]["sensitivity"] == "RESTRICTED" and res[3]["error"] == "invalid_json"
    assert res[3]["needs_review"] is True
    with pytest.raises(ValueError):
        cls.classify_with_client(masked, tax, RepairingClient, settings, check=lambda r: r,
                                 on_error="ignore")
