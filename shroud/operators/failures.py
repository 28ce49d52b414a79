"""Failed ad-event reports over advertisers -> campaigns -> ad_events.

The event table is by far the largest and is skewed (one campaign can hold a
large share of all rows), so every report first reduces events to one row per
campaign (or per campaign and day) with a partial, map-side aggregation and
only then joins the much smaller dimension tables.  The hot campaign never
reaches a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shroud.sources.stored import materialize

# The status that marks a failed event, compared ignoring letter case only.
FAILED_STATUS = "failure"
# The text layout of a valid event time.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def is_failed(status: Column) -> Column:
    """True when ``status`` is 'failure' in any letter case; padded values and
    other statuses are false and null stays null (so filters on it let the
    scan skip null statuses)."""
    return F.lower(status) == F.lit(FAILED_STATUS)


def event_time(dt: Column) -> Column:
    """The event time when ``dt`` is a valid 'YYYY-MM-DD HH:MM:SS' value, else null."""
    parsed = F.try_to_timestamp(dt, F.lit(EVENT_TIME_FORMAT))
    return F.when(dt.rlike(_EVENT_TIME_SHAPE), parsed)


def local_time(dt: Column) -> Column:
    """:func:`event_time` without a time zone."""
    return F.when(dt.rlike(_EVENT_TIME_SHAPE), dt.try_cast("timestamp_ntz"))


def event_day(dt: Column) -> Column:
    """Calendar day of a valid event time, else null."""
    return F.to_date(event_time(dt))


def display_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, exactly as stored; null if a part is null."""
    return F.concat(first, F.lit(" "), last)


def failed_events(events: DataFrame) -> DataFrame:
    """Event rows whose status marks a failure; repeated rows are all kept."""
    return events.where(is_failed(F.col("status"))).select("dt", "campaign_id", "status")


def advertiser_display_names(advertisers: DataFrame) -> DataFrame:
    return advertisers.select(
        "advertiser_id",
        display_name(F.col("first_name"), F.col("last_name")).alias("customer"),
    )


def events_per_campaign(events: DataFrame) -> DataFrame:
    """One row per campaign_id: all event rows and the failed ones."""
    return events.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_failed(F.col("status"))).alias("failures"),
    )


def failures_per_campaign(events: DataFrame) -> DataFrame:
    """One row per campaign_id with at least one failed event."""
    return (
        events.where(is_failed(F.col("status")))
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def _owned(per_campaign: DataFrame, advertisers: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attach the owning advertiser; drop campaigns or owners that do not exist."""
    return per_campaign.join(
        campaigns.select("campaign_id", "advertiser_id"), "campaign_id"
    ).join(advertisers.select("advertiser_id"), "advertiser_id", "left_semi")


def campaign_failure_counts(
    advertisers: DataFrame, campaigns: DataFrame, events: DataFrame
) -> DataFrame:
    """Failed events per existing campaign of an existing advertiser."""
    return _owned(failures_per_campaign(events), advertisers, campaigns).select(
        "campaign_id", "advertiser_id", "failures"
    )


def totals_per_advertiser(campaign_counts: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Sum per-campaign failure counts to advertisers and attach display names."""
    per_advertiser = campaign_counts.groupBy("advertiser_id").agg(
        F.sum("failures").cast("bigint").alias("failures")
    )
    return per_advertiser.join(
        advertiser_display_names(advertisers), "advertiser_id"
    ).select("advertiser_id", "customer", "failures")


def advertiser_failure_counts(
    advertisers: DataFrame, campaigns: DataFrame, events: DataFrame
) -> DataFrame:
    """Failed events per advertiser with at least one, over all its campaigns."""
    return totals_per_advertiser(
        campaign_failure_counts(advertisers, campaigns, events), advertisers
    )


def failure_report(
    advertisers: DataFrame, campaigns: DataFrame, events: DataFrame, threshold: int = 3
) -> DataFrame:
    """Advertisers with strictly more than ``threshold`` failed events, in any order."""
    return (
        advertiser_failure_counts(advertisers, campaigns, events)
        .where(F.col("failures") > F.lit(threshold))
        .select("customer", "failures")
    )


def order_report(report: DataFrame) -> DataFrame:
    """Busiest advertisers first, then by display name (code-point order, nulls last)."""
    return report.orderBy(F.col("failures").desc(), F.col("customer").asc_nulls_last())


def unmatched_events(
    advertisers: DataFrame, campaigns: DataFrame, events: DataFrame
) -> DataFrame:
    """Events the report's inner joins drop, per reason and campaign_id."""
    per_campaign = events_per_campaign(events)
    owners = campaigns.select("campaign_id", "advertiser_id")
    known = advertisers.select("advertiser_id").withColumn("_known", F.lit(True))
    resolved = (
        per_campaign.join(owners, "campaign_id", "left")
        .join(known, "advertiser_id", "left")
    )
    reason = (
        F.when(F.col("advertiser_id").isNull(), F.lit("unknown_campaign"))
        .when(F.col("_known").isNull(), F.lit("unknown_advertiser"))
    )
    return (
        resolved.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "reason",
            "campaign_id",
            F.col("events").cast("bigint").alias("events"),
            F.col("failures").cast("bigint").alias("failed"),
        )
    )


def failure_rate_by_advertiser(
    advertisers: DataFrame, campaigns: DataFrame, events: DataFrame
) -> DataFrame:
    """Share of each advertiser's joined event rows that failed."""
    owned = _owned(events_per_campaign(events), advertisers, campaigns)
    return (
        owned.groupBy("advertiser_id")
        .agg(
            F.sum("events").cast("bigint").alias("events"),
            F.sum("failures").cast("bigint").alias("failures"),
        )
        .withColumn("rate", F.col("failures").cast("double") / F.col("events").cast("double"))
    )


def daily_failures(events: DataFrame) -> DataFrame:
    """Failed events per calendar day (from the event's own time) and campaign."""
    return (
        events.where(is_failed(F.col("status")))
        .withColumn("day", event_day(F.col("dt")))
        .where(F.col("day").isNotNull())
        .groupBy("day", "campaign_id")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def event_seconds(events: DataFrame) -> DataFrame:
    """One row per campaign and second with events: how many (``n``), and whether all of
    them failed (``down``).  Events without a valid time are left out."""
    at = local_time(F.col("dt"))
    down = F.coalesce(is_failed(F.col("status")), F.lit(False))
    return (
        events.select("campaign_id", at.alias("at"), down.alias("down"))
        .where(F.col("at").isNotNull())
        .groupBy("campaign_id", "at")
        .agg(F.count(F.lit(1)).alias("n"), F.min("down").alias("down"))
    )


def campaign_outages(events: DataFrame, threshold: int = 3) -> DataFrame:
    """Longest runs of more than ``threshold`` failed events of a campaign, with no
    other event between them: start, end and number of events.

    Events without a valid time are left out; those without a campaign count as one
    campaign."""
    return outages_of_seconds(event_seconds(events), threshold)


def outages_of_seconds(seconds: DataFrame, threshold: int = 3) -> DataFrame:
    """:func:`campaign_outages` of events that :func:`event_seconds` has counted.

    Events of one second have no order, so a second that also holds another event
    ends a run.  Runs are numbered within each day by the interruptions before them, and
    each day is shifted by the interruptions of earlier days; no task sees more than a
    day's seconds of a campaign, or one row for each of its days.
    """
    seconds = seconds.withColumn("day", F.to_date("at"))
    up = F.sum(F.when(F.col("down"), 0).otherwise(1))
    so_far = Window.partitionBy("campaign_id", "day").orderBy("at")
    runs = (
        seconds.withColumn("run", up.over(so_far))
        .where(F.col("down"))
        .groupBy("campaign_id", "day", "run")
        .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.sum("n").alias("n"))
    )
    earlier = Window.partitionBy("campaign").orderBy("on").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        seconds.groupBy(F.col("campaign_id").alias("campaign"), F.col("day").alias("on"))
        .agg(up.alias("up"))
        .select("campaign", "on", F.coalesce(F.sum("up").over(earlier), F.lit(0)).alias("before"))
    )
    same_day = F.col("campaign_id").eqNullSafe(F.col("campaign")) & (F.col("day") == F.col("on"))
    return (
        runs.join(days, same_day)
        .groupBy("campaign_id", (F.col("before") + F.col("run")).alias("run"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n").alias("failures"),
        )
        .where(F.col("failures") > F.lit(threshold))
        .drop("run")
    )


def with_earlier(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``rows``, one for each ``key`` and time ``at``, with the sums of ``columns`` over
    the key's earlier rows as ``<column>_before``.

    Sums run within each day and are then raised by those of earlier days, so no task
    sees more than a day of one key, or one row for each of its days.
    """
    dated = rows.withColumn("day", F.to_date("at"))
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(key, "day").agg(*[F.sum(c).alias(c) for c in columns])
    days = days.select(key, "day", *[F.coalesce(F.sum(c).over(earlier(key, "day")), F.lit(0)).alias(f"_{c}") for c in columns])
    within = [(F.coalesce(F.sum(c).over(earlier(key, "day", "at")), F.lit(0))).alias(f"{c}_before") for c in columns]
    joined = dated.select("*", *within).join(days, [key, "day"])
    return joined.select(*rows.columns, *[(F.col(f"{c}_before") + F.col(f"_{c}")).alias(f"{c}_before") for c in columns])


def joint_outages(advertisers: DataFrame, campaigns: DataFrame, outages: DataFrame, least: int = 2) -> DataFrame:
    """Longest periods in which ``least`` campaigns of one advertiser or more are down
    at every instant: ``advertiser_id, started_at, ended_at, campaigns, most_at_once``.

    ``outages`` are those of :func:`campaign_outages`, both ends included.  Two that
    share one instant overlap there.  Outages of unknown campaigns or advertisers are
    left out.

    A sweep over all starts and ends keeps count of the campaigns that are down.  It
    also numbers the periods, so each outage knows those that it overlaps.
    """
    spark = outages.sparkSession
    owned = campaigns.select("campaign_id", "advertiser_id").join(advertisers.select("advertiser_id"), "advertiser_id")
    known = materialize(spark, outages.join(owned, "campaign_id").select("advertiser_id", "campaign_id", "started_at", "ended_at"), "outages")
    ends = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col("ended_at").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )
    instants = known.select("advertiser_id", F.inline(ends)).groupBy("advertiser_id", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    before = F.col("starts_before") - F.col("ends_before")
    down = before + F.col("starts")
    joint = down >= least
    swept = with_earlier(instants, "advertiser_id", ["starts", "ends"]).select(
        "advertiser_id", "at", down.alias("down"),
        (joint & (before < least)).cast("int").alias("opens"),
        (joint & (down - F.col("ends") < least)).cast("int").alias("closes"),
    )
    numbered = with_earlier(swept, "advertiser_id", ["opens", "closes"])
    numbered = materialize(spark, numbered.withColumn("period", F.col("opens_before") + F.col("opens")), "instants")

    periods = numbered.where(F.col("down") >= least).groupBy("advertiser_id", "period").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.max("down").alias("most_at_once")
    )
    first = numbered.select("advertiser_id", F.col("at").alias("started_at"), (F.col("closes_before") + 1).alias("first"))
    last = numbered.select("advertiser_id", F.col("at").alias("ended_at"), F.col("period").alias("last"))
    overlaps = known.join(first, ["advertiser_id", "started_at"]).join(last, ["advertiser_id", "ended_at"]).where("first <= last")
    involved = overlaps.select("advertiser_id", "campaign_id", F.explode(F.sequence("first", "last")).alias("period")).distinct()
    counts = involved.groupBy("advertiser_id", "period").agg(F.count(F.lit(1)).alias("campaigns"))
    return periods.join(counts, ["advertiser_id", "period"]).select("advertiser_id", "started_at", "ended_at", "campaigns", "most_at_once")


def daily_failing_campaigns_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct failing campaigns per day (HyperLogLog++ sketches
    merged after a map-side partial aggregation) and the exact failure count."""
    return (
        events.where(is_failed(F.col("status")))
        .withColumn("day", event_day(F.col("dt")))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.approx_count_distinct("campaign_id", rsd).cast("bigint").alias("campaigns"),
            F.count(F.lit(1)).alias("failures"),
        )
    )


def daily_summaries(events: DataFrame, log2_size: int = 14) -> DataFrame:
    """One small row per day with failed events: their exact number, and a sketch of the
    campaigns that failed (``2 ** log2_size`` bytes at most, off by 0.8% on average)."""
    return (
        events.where(is_failed(F.col("status")))
        .withColumn("day", event_day(F.col("dt")))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.hll_sketch_agg("campaign_id", log2_size).alias("campaigns"),
        )
    )


def failures_in_ranges(summaries: DataFrame) -> DataFrame:
    """Failed events and about how many campaigns they hit, for each pair of days of
    :func:`daily_summaries` as first and last day.

    Each first day takes in one later summary after the other, so a range costs one merge
    however long it is, and no event is read.
    """
    # One date for each day of the calendar, at most.
    starts = F.broadcast(summaries.select(F.col("day").alias("first_day")))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return summaries.join(starts, F.col("first_day") <= F.col("day")).select(
        "first_day",
        F.col("day").alias("last_day"),
        F.sum("failures").over(so_far).alias("failures"),
        F.hll_sketch_estimate(F.hll_union_agg("campaigns").over(so_far)).alias("campaigns"),
    )


def top_failing_campaigns(campaign_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with most failures (ties to the smaller campaign_id).

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps
    its best ``k`` rows, so only ``k`` rows per partition move.
    """
    top = campaign_counts.orderBy(
        F.col("failures").desc(), F.col("campaign_id").asc()
    ).limit(k)
    ranked = top.withColumn(
        "rank",
        # At most k rows reach this unpartitioned window.
        F.row_number()
        .over(Window.orderBy(F.col("failures").desc(), F.col("campaign_id").asc()))
        .cast("int"),
    )
    return ranked.select("rank", "campaign_id", "advertiser_id", "failures")


def ad_events_quality(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Event rows per data problem; a row may count under several problems.

    Events are first grouped into identical rows (shuffled on all three
    columns, so a hot campaign spreads by time and status) and every row-level
    problem is a weighted sum over those groups.  Unknown campaigns are found
    in a scan of ``campaign_id`` alone, counted per campaign, so only one row per
    campaign is shuffled and meets the campaign table.
    """
    grouped = events.groupBy("campaign_id", "dt", "status").agg(
        F.count(F.lit(1)).alias("n")
    )
    dt, status, n = F.col("dt"), F.col("status"), F.col("n")
    row_level = grouped.agg(
        F.sum(F.when(dt.isNull(), n).otherwise(0)).alias("null_dt"),
        F.sum(F.when(dt.isNotNull() & event_time(dt).isNull(), n).otherwise(0)).alias("bad_dt"),
        F.sum(F.when(status.isNull(), n).otherwise(0)).alias("null_status"),
        F.sum(
            F.when(status.isNotNull() & ~status.isin("success", "failure"), n).otherwise(0)
        ).alias("other_status"),
        F.sum(n - 1).alias("repeat"),
    )
    per_campaign = events.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"))
    unknown = per_campaign.join(campaigns.select("campaign_id"), "campaign_id", "left_anti").agg(
        F.sum("n").alias("rows")
    )
    problems = ["null_dt", "bad_dt", "null_status", "other_status", "repeat"]
    stack = "stack({}, {}) as (problem, rows)".format(
        len(problems), ", ".join(f"'{p}', cast({p} as bigint)" for p in problems)
    )
    rows = row_level.selectExpr(stack).unionByName(
        unknown.select(F.lit("unknown_campaign").alias("problem"), F.col("rows").cast("bigint"))
    )
    return rows.select("problem", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
