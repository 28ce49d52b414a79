"""Streams over small built files: stopped, restarted, and equal to the
batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shroud.operators import failures as fops
from shroud.plans import redaction as rplans
from shroud.session import fresh_path
from shroud.sources.tables import SCHEMAS
from shroud.streaming import failures as sfail
from shroud.streaming import outages as sout
from shroud.streaming import samples as ssamp

from conftest import rows_of


def _append(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_failure_totals_survive_restart(spark, odd):
    advertisers = spark.read.parquet(f"{odd}/advertisers.parquet")
    campaigns = spark.read.parquet(f"{odd}/campaigns.parquet")
    events = spark.read.schema(SCHEMAS["ad_events"]).parquet(f"{odd}/ad_events.parquet").collect()
    src, root, ckpt = (fresh_path(spark, x) for x in ("ev", "totals", "ckpt"))
    thirds = [events[i::3] for i in range(3)]
    _append(spark, thirds[0], SCHEMAS["ad_events"], src)
    sfail.start_failure_totals(spark, odd, src, root, ckpt).awaitTermination()
    _append(spark, thirds[1], SCHEMAS["ad_events"], src)
    _append(spark, thirds[2], SCHEMAS["ad_events"], src)
    sfail.start_failure_totals(spark, odd, src, root, ckpt).awaitTermination()
    sfail.start_failure_totals(spark, odd, src, root, ckpt).awaitTermination()
    got = sorted(rows_of(sfail.read_totals(spark, root)), key=str)
    all_events = spark.createDataFrame(events, SCHEMAS["ad_events"])
    want = sorted(rows_of(fops.advertiser_failure_counts(advertisers, campaigns, all_events)), key=str)
    assert got == want


def test_masking_stream_drops_redelivered_samples(spark):
    schema = SCHEMAS["samples"]
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    # Made-up samples; sample 2 is delivered again after a restart.
    first = [(1, "chat", "en", t, t, "mail a@example.com"), (2, "chat", "en", t, t, "ssn 123-45-6789")]
    second = [(2, "chat", "en", t, t, "ssn 123-45-6789"), (3, "form", None, t, t, None)]
    src, root, ckpt = (fresh_path(spark, x) for x in ("s", "red", "ck"))
    _append(spark, first, schema, src)
    ssamp.start_redaction(spark, src, root, ckpt).awaitTermination()
    _append(spark, second, schema, src)
    ssamp.start_redaction(spark, src, root, ckpt).awaitTermination()
    got = sorted(rows_of(ssamp.read_redacted(spark, root)), key=str)
    batch = spark.createDataFrame(first + second, schema).dropDuplicates(["sample_id"])
    want = sorted(rows_of(rplans.redacted_samples(batch)), key=str)
    assert got == want and len(got) == 3


def _outages_now(spark, events):
    """Outages of all events at once, and whether each campaign had an event since."""
    last = {}
    for r in fops.event_seconds(events).collect():
        last[r["campaign_id"]] = max(r["at"], last.get(r["campaign_id"], r["at"]))
    return sorted(((*r, r["ended_at"] == last[r["campaign_id"]]) for r in fops.campaign_outages(events).select(
        "campaign_id", "started_at", "ended_at", "failures").collect()), key=str)


def test_late_events_correct_outages(spark):
    schema = SCHEMAS["ad_events"]
    at = lambda *seconds, status="failure", campaign=1: [(campaign, f"2026-01-01 00:00:{s:02d}", status) for s in seconds]
    files = [
        at(1, 2, 3, 4, 11, 12, 13, 14) + at(5, 5, 5, 5, campaign=2),
        at(8, status="success"),  # splits the outage
        at(5, campaign=2, status=None) + at(20, status="success"),  # withdraws one, ends another
        at(15, 15) + [(3, None, "failure"), (3, "2026-02-30 00:00:00", "failure")],  # lengthens it
    ]
    src, root, ckpt = (fresh_path(spark, x) for x in ("ev", "outages", "ckpt"))
    seen = []
    for rows in files:
        rows = [dict(campaign_id=c, dt=dt, status=st) for c, dt, st in rows]
        order = [f.strip().split()[0] for f in schema.split(",")]
        seen += [tuple(r[c] for c in order) for r in rows]
        _append(spark, seen[-len(rows):], schema, src)
        sout.start_outages(spark, src, root, ckpt).awaitTermination()
        want = _outages_now(spark, spark.createDataFrame(seen, schema))
        assert sorted(map(tuple, sout.read_outages(spark, root).collect()), key=str) == want
    assert [(r[0], r[3], r[4]) for r in want] == [(1, 4, False), (1, 6, False)]
    # A batch that is processed again changes nothing.
    sout.add_events(root, spark.createDataFrame(seen[-4:], schema), 3)
    assert sorted(map(tuple, sout.read_outages(spark, root).collect()), key=str) == want
