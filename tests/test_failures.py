"""Failed ad-event reports against reference SQL, and small built cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shroud.operators import failures as ops
from shroud.plans import failures as plans

from conftest import assert_same, rows_of

ORACLES = [
    ("failure_report", plans.FAILURE_REPORT_SQL, True),
    ("failed_events", plans.FAILED_EVENTS_SQL, False),
    ("advertiser_display_names", plans.ADVERTISER_DISPLAY_NAMES_SQL, False),
    ("campaign_failure_counts", plans.CAMPAIGN_FAILURE_COUNTS_SQL, False),
    ("advertiser_failure_counts", plans.ADVERTISER_FAILURE_COUNTS_SQL, False),
    ("unmatched_events", plans.UNMATCHED_EVENTS_SQL, False),
    ("failure_rate_by_advertiser", plans.FAILURE_RATE_BY_ADVERTISER_SQL, False),
    ("daily_failures", plans.DAILY_FAILURES_SQL, False),
    ("campaign_outages", plans.CAMPAIGN_OUTAGES_SQL, False),
    ("advertiser_outages", plans.ADVERTISER_OUTAGES_SQL, False),
    ("top_failing_campaigns", plans.TOP_FAILING_CAMPAIGNS_SQL, True),
    ("ad_events_quality", plans.AD_EVENTS_QUALITY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql, ordered):
    base = request.getfixturevalue(which)
    assert_same(getattr(plans, name)(spark, base), sql, base, ordered)


def _seed(spark):
    # Made up: one advertiser above the threshold over two campaigns, one below it.
    advertisers = spark.createDataFrame(
        [(1, "Nadia", "Okoro"), (2, "Piet", "Vos")], "advertiser_id bigint, first_name string, last_name string"
    )
    campaigns = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "c")], "campaign_id bigint, advertiser_id bigint, name string")
    rows = [(1, "failure")] * 4 + [(2, "failure"), (2, "success"), (3, "success")] + [(3, "failure")] * 3
    events = spark.createDataFrame([(c, "2026-03-01 08:00:00", s) for c, s in rows], "campaign_id bigint, dt string, status string")
    return advertisers, campaigns, events


def test_worked_example(spark):
    assert rows_of(ops.failure_report(*_seed(spark))) == [("Nadia Okoro", 5)]


def test_edge_rows(spark):
    advertisers, campaigns, events = _seed(spark)
    advertisers = advertisers.unionByName(
        spark.createDataFrame(
            [(3, "Nadia", "Okoro"), (4, None, "Solo")],
            "advertiser_id bigint, first_name string, last_name string",
        )
    )
    campaigns = campaigns.unionByName(
        spark.createDataFrame([(6, 3, "x"), (7, 4, "y"), (8, 99, "orphan")], campaigns.schema)
    )
    extra = [(6, None, "FAILURE")] * 6 + [(7, "bad", "Failure")] * 6 + [(8, None, "failure")] * 9
    extra += [(42, None, "failure"), (6, None, " failure"), (6, None, None), (7, None, "pending")]
    events = events.unionByName(spark.createDataFrame(extra, events.schema))
    report = rows_of(ops.order_report(ops.failure_report(advertisers, campaigns, events)))
    assert report == [("Nadia Okoro", 6), (None, 6), ("Nadia Okoro", 5)]
    unmatched = sorted(rows_of(ops.unmatched_events(advertisers, campaigns, events)))
    assert unmatched == [("unknown_advertiser", 8, 9, 9), ("unknown_campaign", 42, 1, 1)]


def test_event_time_rule(spark):
    df = spark.createDataFrame(
        [("2026-02-28 23:59:59",), ("2026-02-30 00:00:00",), ("2026-1-05 00:00:00",),
         ("2026-01-05 24:00:00",), ("2026-01-05T00:00:00",), (None,), ("2026-01-05 00:00:00 ",)],
        "dt string",
    )
    got = [r[0] for r in df.select(ops.event_day(F.col("dt"))).collect()]
    assert [g is not None for g in got] == [True, False, False, False, False, False, False]


def test_outages_span_days_and_end_at_mixed_seconds(spark):
    # events made up for the test
    bad, good = "Failure", "success"
    rows = [
        *[(f"2024-01-0{d} 23:59:59", 1, bad) for d in (1, 2, 4, 5)],  # one outage over five days
        *[("2024-01-06 00:00:00", 1, s) for s in (bad, bad, good)],  # ends it, counts for nothing
        *[("2024-01-06 00:00:01", 1, bad)] * 4,  # repeated rows count
        *[(f"2024-01-01 00:00:0{s}", 2, bad) for s in (1, 2, 3)],  # three are too few
        ("2024-01-01 00:00:04", 2, None), ("2024-01-01 00:00:05", 2, bad),
        *[("2024-02-30 00:00:00", 3, bad)] * 5, *[(None, 3, bad)] * 5,  # no valid time
        *[("2024-01-01 12:00:00", None, bad)] * 4,
    ]
    events = spark.createDataFrame(rows, "dt string, campaign_id long, status string")
    found = {(r["campaign_id"], str(r["started_at"]), str(r["ended_at"]), r["failures"]) for r in ops.campaign_outages(events).collect()}
    assert found == {
        (1, "2024-01-01 23:59:59", "2024-01-05 23:59:59", 4),
        (1, "2024-01-06 00:00:01", "2024-01-06 00:00:01", 4),
        (None, "2024-01-01 12:00:00", "2024-01-01 12:00:00", 4),
    }
    assert ops.campaign_outages(events.limit(0)).count() == 0


def test_joint_outages_equal_a_count_at_every_half_hour(spark):
    rng = random.Random(9)
    start = datetime(2026, 1, 30)
    outages = []
    for campaign in range(24):
        ends = sorted(rng.sample(range(0, 300), 8))
        outages += [(campaign, a, b) for a, b in zip(ends[::2], ends[1::2])]
        outages[-1] = (campaign, outages[-1][1], outages[-1][1])  # down for an instant
    owner = {c: c % 5 for c in range(24)}
    at = lambda hour: start + timedelta(hours=hour)
    want = set()
    for advertiser in range(4):  # advertiser 4 does not exist
        own = [o for o in outages if owner[o[0]] == advertiser]
        down = {h: {c for c, a, b in own if 2 * a <= h <= 2 * b} for h in range(-1, 602)}
        begin = None
        for h in range(0, 602):
            if len(down[h]) >= 2 and begin is None:
                begin = h
            if len(down[h]) < 2 and begin is not None:
                held = [down[i] for i in range(begin, h)]
                want.add((advertiser, at(begin / 2), at((h - 1) / 2), len(set().union(*held)), max(map(len, held))))
                begin = None
    rows = [(c, at(a), at(b), 4) for c, a, b in outages] + [(99, at(0), at(300), 9)]
    found = ops.joint_outages(
        spark.createDataFrame([(i,) for i in range(4)], "advertiser_id bigint"),
        spark.createDataFrame(list(owner.items()), "campaign_id bigint, advertiser_id bigint"),
        spark.createDataFrame(rows, "campaign_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, failures bigint"),
    )
    assert len(want) > 8 and {tuple(r) for r in found.collect()} == want
