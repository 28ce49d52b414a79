"""Failed ad-event jobs over ``advertisers``, ``campaigns`` and ``ad_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shroud.operators import failures as ops
from shroud.sources.stored import materialize
from shroud.sources.tables import read_table


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, base, "advertisers"),
        read_table(spark, base, "campaigns"),
        read_table(spark, base, "ad_events"),
    )


def failure_report(spark: SparkSession, base: str, threshold: int = 3) -> DataFrame:
    """Advertisers with more than ``threshold`` failed events, written as a table."""
    report = ops.failure_report(*_tables(spark, base), threshold=threshold)
    return ops.order_report(materialize(spark, report, "failure_report"))


def failed_events(spark: SparkSession, base: str) -> DataFrame:
    """Event rows whose status is 'failure' in any letter case; repeats kept."""
    return ops.failed_events(read_table(spark, base, "ad_events"))


def advertiser_display_names(spark: SparkSession, base: str) -> DataFrame:
    """Each advertiser's 'first last' display name (null if a part is null)."""
    return ops.advertiser_display_names(read_table(spark, base, "advertisers"))


def campaign_failure_counts(spark: SparkSession, base: str) -> DataFrame:
    """Failed events per existing campaign of an existing advertiser."""
    return ops.campaign_failure_counts(*_tables(spark, base))


def advertiser_failure_counts(spark: SparkSession, base: str) -> DataFrame:
    """Failed-event totals for every advertiser with at least one failure."""
    return ops.advertiser_failure_counts(*_tables(spark, base))


def unmatched_events(spark: SparkSession, base: str) -> DataFrame:
    """Events the report's joins drop (unknown campaign or owner), per reason and campaign."""
    return ops.unmatched_events(*_tables(spark, base))


def failure_rate_by_advertiser(spark: SparkSession, base: str) -> DataFrame:
    """Share of each advertiser's joined event rows that failed."""
    return ops.failure_rate_by_advertiser(*_tables(spark, base))


def daily_failures(spark: SparkSession, base: str) -> DataFrame:
    """Failed events per calendar day of the event time and campaign."""
    return ops.daily_failures(read_table(spark, base, "ad_events"))


def campaign_outages(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which a campaign's events did nothing but fail, more than three in a row."""
    return ops.campaign_outages(read_table(spark, base, "ad_events"))


def advertiser_outages(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which several campaigns of one advertiser were down together, to tell
    an advertiser's own fault from a single broken campaign."""
    return ops.joint_outages(
        read_table(spark, base, "advertisers"), read_table(spark, base, "campaigns"), campaign_outages(spark, base)
    )


def daily_failing_campaigns_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct failing campaigns and exact failures per day."""
    return ops.daily_failing_campaigns_approx(read_table(spark, base, "ad_events"))


def failures_in_any_range(spark: SparkSession, base: str) -> DataFrame:
    """Failed events and approximate failing campaigns for every range of days, answered
    from stored daily summaries instead of the events."""
    summaries = ops.daily_summaries(read_table(spark, base, "ad_events"))
    return ops.failures_in_ranges(materialize(spark, summaries, "daily_failure_summaries"))


def top_failing_campaigns(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the most failed events, ranked."""
    return ops.top_failing_campaigns(ops.campaign_failure_counts(*_tables(spark, base)), k)


def ad_events_quality(spark: SparkSession, base: str) -> DataFrame:
    """Data problems of the event table, to run before the failure report."""
    return ops.ad_events_quality(
        read_table(spark, base, "campaigns"), read_table(spark, base, "ad_events")
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return; the
# tables are registered as views under their own names.
_FAILED = "lower(status) = 'failure'"
_VALID_DT = (
    "regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
)

ADVERTISER_FAILURE_COUNTS_SQL = f"""
SELECT a.advertiser_id, a.first_name || ' ' || a.last_name AS customer,
       count(*)::BIGINT AS failures
FROM advertisers a JOIN campaigns c ON c.advertiser_id = a.advertiser_id
JOIN ad_events e ON e.campaign_id = c.campaign_id
WHERE {_FAILED}
GROUP BY a.advertiser_id, a.first_name, a.last_name
"""

FAILURE_REPORT_SQL = f"""
SELECT customer, failures FROM ({ADVERTISER_FAILURE_COUNTS_SQL})
WHERE failures > 3 ORDER BY failures DESC, customer ASC NULLS LAST
"""

FAILED_EVENTS_SQL = f"SELECT dt, campaign_id, status FROM ad_events WHERE {_FAILED}"

ADVERTISER_DISPLAY_NAMES_SQL = (
    "SELECT advertiser_id, first_name || ' ' || last_name AS customer FROM advertisers"
)

CAMPAIGN_FAILURE_COUNTS_SQL = f"""
SELECT c.campaign_id, c.advertiser_id, count(*)::BIGINT AS failures
FROM ad_events e JOIN campaigns c ON e.campaign_id = c.campaign_id
JOIN advertisers a ON a.advertiser_id = c.advertiser_id
WHERE {_FAILED} GROUP BY c.campaign_id, c.advertiser_id
"""

UNMATCHED_EVENTS_SQL = f"""
SELECT CASE WHEN c.campaign_id IS NULL THEN 'unknown_campaign' ELSE 'unknown_advertiser' END AS reason,
       e.campaign_id, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE {_FAILED})::BIGINT AS failed
FROM ad_events e LEFT JOIN campaigns c ON e.campaign_id = c.campaign_id
LEFT JOIN advertisers a ON a.advertiser_id = c.advertiser_id
WHERE c.campaign_id IS NULL OR a.advertiser_id IS NULL
GROUP BY 1, 2
"""

FAILURE_RATE_BY_ADVERTISER_SQL = f"""
SELECT a.advertiser_id, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE {_FAILED})::BIGINT AS failures,
       (count(*) FILTER (WHERE {_FAILED}))::DOUBLE / count(*) AS rate
FROM advertisers a JOIN campaigns c ON c.advertiser_id = a.advertiser_id
JOIN ad_events e ON e.campaign_id = c.campaign_id
GROUP BY a.advertiser_id
"""

DAILY_FAILURES_SQL = f"""
SELECT CAST(substr(dt, 1, 10) AS DATE) AS day, campaign_id, count(*)::BIGINT AS failures
FROM ad_events WHERE {_FAILED} AND dt IS NOT NULL AND {_VALID_DT}
GROUP BY 1, 2
"""

CAMPAIGN_OUTAGES_SQL = f"""
WITH seconds AS (
  SELECT campaign_id, try_strptime(dt, '%Y-%m-%d %H:%M:%S') AS second, count(*) AS n,
         bool_and(coalesce({_FAILED}, false)) AS down
  FROM ad_events WHERE dt IS NOT NULL AND {_VALID_DT}
  GROUP BY 1, 2
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT down) OVER (PARTITION BY campaign_id ORDER BY second) AS run
  FROM seconds
)
SELECT campaign_id, min(second) AS started_at, max(second) AS ended_at, sum(n)::BIGINT AS failures
FROM numbered WHERE down GROUP BY campaign_id, run HAVING sum(n) > 3
"""

ADVERTISER_OUTAGES_SQL = f"""
WITH outages AS (
  SELECT advertiser_id, campaign_id, started_at, ended_at
  FROM ({CAMPAIGN_OUTAGES_SQL}) JOIN campaigns USING (campaign_id) JOIN advertisers USING (advertiser_id)
), ends AS (
  SELECT advertiser_id, started_at AS moment FROM outages UNION SELECT advertiser_id, ended_at FROM outages
), instants AS (
  SELECT *, lead(moment) OVER (PARTITION BY advertiser_id ORDER BY moment) AS next FROM ends
), depth AS (
  SELECT advertiser_id, moment, count(*) AS down, count(*) FILTER (WHERE ended_at >= next) AS onward
  FROM instants JOIN outages USING (advertiser_id) WHERE moment BETWEEN started_at AND ended_at GROUP BY 1, 2
), runs AS (
  SELECT *, count(*) FILTER (WHERE onward < 2) OVER (
    PARTITION BY advertiser_id ORDER BY moment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
  FROM depth WHERE down >= 2
), periods AS (
  SELECT advertiser_id, min(moment) AS first, max(moment) AS last, max(down) AS most_at_once FROM runs GROUP BY advertiser_id, run
)
SELECT p.advertiser_id, first AS started_at, last AS ended_at, count(DISTINCT campaign_id) AS campaigns, most_at_once
FROM periods p JOIN outages o ON o.advertiser_id = p.advertiser_id AND started_at <= last AND ended_at >= first
GROUP BY ALL
"""

TOP_FAILING_CAMPAIGNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY failures DESC, campaign_id) AS INTEGER) AS rank,
       campaign_id, advertiser_id, failures
FROM ({CAMPAIGN_FAILURE_COUNTS_SQL}) ORDER BY failures DESC, campaign_id LIMIT 10
"""

AD_EVENTS_QUALITY_SQL = f"""
WITH g AS (
  SELECT campaign_id, dt, status, count(*) AS n FROM ad_events GROUP BY ALL
), t AS (
  SELECT
    sum(CASE WHEN dt IS NULL THEN n ELSE 0 END) AS null_dt,
    sum(CASE WHEN dt IS NOT NULL AND NOT coalesce({_VALID_DT}, false) THEN n ELSE 0 END) AS bad_dt,
    sum(CASE WHEN status IS NULL THEN n ELSE 0 END) AS null_status,
    sum(CASE WHEN status IS NOT NULL AND status NOT IN ('success', 'failure') THEN n ELSE 0 END)
      AS other_status,
    sum(CASE WHEN campaign_id NOT IN (SELECT campaign_id FROM campaigns) THEN n ELSE 0 END)
      AS unknown_campaign,
    sum(n - 1) AS repeat
  FROM g
)
SELECT problem, coalesce(rows, 0)::BIGINT AS rows FROM t
UNPIVOT (rows FOR problem IN (null_dt, bad_dt, null_status, other_status, unknown_campaign, repeat))
"""
