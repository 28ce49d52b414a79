"""Lasting changes of a campaign's failure rate.

A partial breakdown never fails every event, so it is no outage.  It shows as a stretch of
hours whose failure rate differs from the hours before by more than chance explains: the
hours of each campaign are cut where that makes the counts most likely, at a fixed price for
each cut.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.operators.failures import is_failed, local_time

SHIFTS_SCHEMA = "campaign_id BIGINT, shifted_at TIMESTAMP_NTZ, rate_before DOUBLE, rate_after DOUBLE"
# Costs closer than this are equal but for rounding.
_EQUAL = 1e-7


def hourly_counts(events: DataFrame) -> DataFrame:
    """One row per campaign and clock hour with events: all ``events`` and the ``failed``."""
    start = F.concat(F.substring("dt", 1, 13), F.lit(":00:00"))
    hour = F.when(local_time(F.col("dt")).isNotNull(), local_time(start))
    return (
        events.select("campaign_id", hour.alias("hour"), is_failed(F.col("status")).alias("failed"))
        .where(F.col("hour").isNotNull())
        .groupBy("campaign_id", "hour")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if("failed").alias("failed"))
    )


def _cost(failed, events):
    """-2 log likelihood of stretches at their own failure rates."""
    ok = events - failed
    part = lambda n: n * np.log(np.where(n > 0, n, 1) / events)
    return -2 * (part(failed) + part(ok))


def _cuts(last: list[int], end: int) -> list[int]:
    found = []
    while end:
        end = last[end]
        found.append(end)
    return found[::-1]


def best_cuts(failed: np.ndarray, events: np.ndarray, price: float) -> list[int]:
    """Where to cut hours into stretches at the least total cost: the number of hours before
    each cut.  On a tie the fewest cuts, then the earliest.

    The best cuts of the first t hours extend the best cuts of fewer hours.  A last cut that
    costs more than cutting at t is never best again, so few stay in the search.
    """
    f, n = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (failed, events))
    total = np.zeros(len(f))
    total[0] = -price
    count, last = np.zeros(len(f), int), [0] * len(f)
    starts = np.array([0])
    for t in range(1, len(f)):
        cost = total[starts] + _cost(f[t] - f[starts], n[t] - n[starts])
        total[t] = cost.min() + price
        ties = starts[cost <= cost.min() + _EQUAL]
        ties = ties[count[ties] == count[ties].min()]
        last[t] = int(ties[0]) if len(ties) == 1 else min(ties.tolist(), key=lambda s: _cuts(last, s) + [s])
        count[t] = count[last[t]] + 1
        starts = np.append(starts[cost <= total[t] + _EQUAL], t)
    return [c for c in _cuts(last, len(f) - 1) if c]


def failure_rate_shifts(events: DataFrame, price: float = 30.0) -> DataFrame:
    """When each campaign's failure rate changed: ``campaign_id, shifted_at``, and the rates
    of the stretches just before and after.  Each cut costs ``price``: the higher, the fewer.

    Events are counted by hour first, so a task gets a campaign's hours, not its events.
    Campaigns whose counts would cost no more than one cut if never cut can't have a shift,
    and leave before that.  Events without a valid time are left out.
    """
    hours = hourly_counts(events)
    f, n = F.sum("failed"), F.sum("events")
    part = lambda x: F.when(x > 0, x * F.ln(x / n)).otherwise(0.0)
    doubtful = hours.groupBy("campaign_id").agg((-2 * (part(f) + part(n - f))).alias("cost")).where(F.col("cost") > price)

    def find(campaign: pd.DataFrame) -> pd.DataFrame:
        campaign = campaign.sort_values("hour")
        failed, count = campaign["failed"].to_numpy(), campaign["events"].to_numpy()
        cuts = best_cuts(failed, count, price)
        edges = [0, *cuts]
        rates = np.add.reduceat(failed, edges) / np.add.reduceat(count, edges)
        return pd.DataFrame({
            "campaign_id": campaign["campaign_id"].iloc[:1].repeat(len(cuts)).to_numpy(),
            "shifted_at": campaign["hour"].to_numpy()[cuts],
            "rate_before": rates[:-1], "rate_after": rates[1:],
        })

    return hours.join(doubtful, "campaign_id", "left_semi").groupBy("campaign_id").applyInPandas(find, SHIFTS_SCHEMA)
