"""Channel KPIs over the bookings and spend facts.

Both facts are aggregated to the report's grain before they meet: joining the raw
facts would multiply every spend row by the day's bookings.  Aggregation is partial
(map-side) first, so a channel or day that holds a large share of bookings is
reduced before the shuffle.  Joins after aggregation are between small per-channel
or per-day tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOTAL_MONEY = "decimal(28,2)"
DAY_MONEY = "decimal(18,2)"


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def spend_by_channel(spend_fact: DataFrame) -> DataFrame:
    return spend_fact.groupBy("channel").agg(F.sum("spend").alias("total_spend"))


def bookings_by_channel(fact: DataFrame) -> DataFrame:
    return fact.groupBy("channel").agg(F.count(F.lit(1)).alias("bookings"))


def join_spend_bookings(spend: DataFrame, bookings: DataFrame, keys: list[str]) -> DataFrame:
    """Align aggregated spend and bookings on ``keys``; a missing side counts as 0."""
    joined = spend.join(bookings, on=keys, how="full")
    return joined.select(
        *keys,
        F.coalesce(F.col("total_spend"), F.lit(0)).cast(TOTAL_MONEY).alias("total_spend"),
        F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
    )


def cost_per_booking(spend_fact: DataFrame, fact: DataFrame) -> DataFrame:
    """Per channel: total spend, bookings and their ratio (NULL without bookings)."""
    aligned = join_spend_bookings(spend_by_channel(spend_fact), bookings_by_channel(fact), ["channel"])
    return aligned.withColumn("cost_per_booking", ratio("total_spend", "bookings"))


def cost_per_booking_by_campaign(spend_fact: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per channel and campaign, the channel's spend split equally among its campaigns.

    A channel's campaigns are the distinct campaign values (NULL counts as one) of
    its dimension rows, listed also without spend or bookings; a channel with spend
    but no dimension row has the single campaign NULL.  Every table joined here is at
    most dimension-sized.
    """
    per_channel = cost_per_booking(spend_fact, fact).select("channel", "total_spend")
    campaigns = (
        dim.where(F.col("channel").isNotNull()).select("channel", "campaign").distinct()
    )
    counts = campaigns.groupBy("channel").agg(F.count(F.lit(1)).alias("campaigns"))
    slots = (
        per_channel.join(campaigns, on="channel", how="full")
        .join(counts, on="channel", how="left")
        .withColumn("campaigns", F.coalesce("campaigns", F.lit(1)))
    )
    booked = fact.groupBy("channel", "campaign").agg(F.count(F.lit(1)).alias("bookings"))
    joined = slots.alias("s").join(
        booked.alias("b"),
        (F.col("s.channel") == F.col("b.channel")) & F.col("s.campaign").eqNullSafe(F.col("b.campaign")),
        "left",
    )
    allocated = ratio(F.coalesce("s.total_spend", F.lit(0)), F.col("s.campaigns"))
    return joined.select(
        F.col("s.channel").alias("channel"),
        F.col("s.campaign").alias("campaign"),
        allocated.alias("allocated_spend"),
        F.coalesce(F.col("b.bookings"), F.lit(0)).cast("bigint").alias("bookings"),
    ).withColumn("cost_per_booking", ratio("allocated_spend", "bookings"))


def channel_attribution(per_channel: DataFrame, value_per_booking: float = 150.0) -> DataFrame:
    """Cost per booking plus shares of the totals and return on spend.

    ``per_channel`` is the output of :func:`cost_per_booking`, one row per channel,
    so the totals are taken over a table as small as the channel list.
    """
    everything = Window.partitionBy()
    value = F.lit(value_per_booking).cast("double")
    return per_channel.select(
        "channel",
        "total_spend",
        "bookings",
        "cost_per_booking",
        ratio("total_spend", F.sum("total_spend").over(everything)).alias("spend_share"),
        ratio("bookings", F.sum("bookings").over(everything)).alias("booking_share"),
        F.try_divide(
            F.col("bookings").cast("double") * value - F.col("total_spend").cast("double"),
            F.col("total_spend").cast("double"),
        ).alias("roi"),
    )


def kpi_totals(spend_fact: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: total spend, total bookings and overall cost per booking."""
    spend = spend_fact.agg(F.sum("spend").alias("total_spend"))
    bookings = fact.agg(F.count(F.lit(1)).alias("total_bookings"))
    row = spend.join(bookings, how="inner")
    return row.select(
        F.coalesce("total_spend", F.lit(0)).cast(TOTAL_MONEY).alias("total_spend"),
        F.col("total_bookings").cast("bigint").alias("total_bookings"),
    ).withColumn("cost_per_booking", ratio("total_spend", "total_bookings"))


def daily_bookings_by_channel(fact: DataFrame) -> DataFrame:
    """Bookings per (booking_date, channel); a NULL booking day is a group of its own."""
    return fact.groupBy("booking_date", "channel").agg(F.count(F.lit(1)).alias("bookings"))


def daily_spend_and_bookings(spend_fact: DataFrame, fact: DataFrame) -> DataFrame:
    """Spend and bookings per (day, channel) with the day's cost per booking."""
    spend = spend_fact.groupBy(F.col("spend_date").alias("day"), "channel").agg(
        F.sum("spend").alias("spend")
    )
    bookings = (
        fact.where(F.col("booking_date").isNotNull())
        .groupBy(F.col("booking_date").alias("day"), "channel")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    joined = spend.join(bookings, on=["day", "channel"], how="full")
    return joined.select(
        "day",
        "channel",
        F.coalesce("spend", F.lit(0)).cast(DAY_MONEY).alias("spend"),
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
    ).withColumn("cost_per_booking", ratio("spend", "bookings"))


def channel_day_spine(daily: DataFrame, day_col: str = "day") -> DataFrame:
    """Every calendar day from each channel's first to its last day in ``daily``."""
    bounds = daily.groupBy("channel").agg(
        F.min(day_col).alias("_first"), F.max(day_col).alias("_last")
    )
    return bounds.select(
        "channel", F.explode(F.sequence("_first", "_last")).alias(day_col)
    )


def cumulative_spend_and_bookings(daily: DataFrame) -> DataFrame:
    """Running spend, bookings and cost per booking per channel, day by day."""
    spine = channel_day_spine(daily)
    filled = spine.join(daily.select("day", "channel", "spend", "bookings"), ["channel", "day"], "left")
    upto = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "day",
        "channel",
        F.sum(F.coalesce("spend", F.lit(0))).over(upto).cast(TOTAL_MONEY).alias("cumulative_spend"),
        F.sum(F.coalesce("bookings", F.lit(0))).over(upto).cast("bigint").alias("cumulative_bookings"),
    ).withColumn("cost_per_booking_to_date", ratio("cumulative_spend", "cumulative_bookings"))


def rolling_cost_per_booking(daily: DataFrame, days: int = 7) -> DataFrame:
    """Spend and bookings over trailing ``days`` calendar days per channel."""
    spine = channel_day_spine(daily)
    filled = spine.join(daily.select("day", "channel", "spend", "bookings"), ["channel", "day"], "left")
    trailing = Window.partitionBy("channel").orderBy("day").rowsBetween(1 - days, 0)
    return filled.select(
        "day",
        "channel",
        F.sum(F.coalesce("spend", F.lit(0))).over(trailing).cast(TOTAL_MONEY).alias(f"spend_{days}d"),
        F.sum(F.coalesce("bookings", F.lit(0))).over(trailing).cast("bigint").alias(f"bookings_{days}d"),
    ).withColumn(f"cost_per_booking_{days}d", ratio(f"spend_{days}d", f"bookings_{days}d"))


def monthly_channel_rollup(daily: DataFrame) -> DataFrame:
    """Spend and bookings per (month, channel), per month, and in total, in one result."""
    monthly = daily.withColumn("month", F.trunc("day", "month"))
    rolled = monthly.rollup("month", "channel").agg(
        F.sum("spend").alias("total_spend"),
        F.sum("bookings").alias("bookings"),
        F.grouping_id().alias("_level"),
    )
    level = F.when(F.col("_level") == 0, "channel").when(F.col("_level") == 1, "month").otherwise("total")
    return rolled.select(
        level.alias("level"),
        "month",
        "channel",
        F.coalesce("total_spend", F.lit(0)).cast(TOTAL_MONEY).alias("total_spend"),
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
    ).withColumn("cost_per_booking", ratio("total_spend", "bookings"))


def spend_coverage_gaps(daily_bookings: DataFrame, spend_fact: DataFrame) -> DataFrame:
    """Booking days of a channel with no spend row (no_spend) or a NULL spend (null_spend)."""
    booked = daily_bookings.where(F.col("booking_date").isNotNull() & (F.col("bookings") > 0))
    spend = spend_fact.select(
        F.col("spend_date").alias("booking_date"), "channel", F.lit(True).alias("_has_row"), "spend"
    )
    joined = booked.join(spend, ["booking_date", "channel"], "left")
    gap = F.when(F.col("_has_row").isNull(), "no_spend").when(F.col("spend").isNull(), "null_spend")
    return joined.select("booking_date", "channel", "bookings", gap.alias("gap")).where(
        F.col("gap").isNotNull()
    )


def slice_bookings(
    rows: DataFrame,
    dates: tuple[str, str] | None = None,
    channels: list[str] | None = None,
    campaigns: list[str] | None = None,
    organizers: list[str] | None = None,
    date_column: str = "booking_date",
) -> DataFrame:
    """Dashboard filters, ANDed: an inclusive date range on ``date_column`` and
    exact-match lists of channels, campaigns and organizer emails; None means all.

    The filters are plain predicates, so they reach the Parquet scan of a stored
    fact (and prune its date partitions) rather than running after a shuffle.
    """
    if dates is not None:
        lo, hi = dates
        rows = rows.where(F.col(date_column).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    if channels is not None:
        rows = rows.where(F.col("channel").isin(channels))
    if campaigns is not None:
        rows = rows.where(F.col("campaign").isin(campaigns))
    if organizers is not None:
        rows = rows.where(F.col("organizer_email").isin(organizers))
    return rows


def sliced_cost_per_booking(
    spend_fact: DataFrame,
    fact: DataFrame,
    first_day: str,
    last_day: str,
    channels: list[str] | None = None,
    campaigns: list[str] | None = None,
    organizers: list[str] | None = None,
) -> DataFrame:
    """Cost per booking for a dashboard slice; filters apply before aggregating.

    Dates are inclusive (booking_date for bookings, spend_date for spend); the other
    filters are exact-match lists, None meaning all.  Campaign and organizer filters
    narrow bookings only, since spend carries neither.
    """
    days = (first_day, last_day)
    bookings = slice_bookings(fact, days, channels, campaigns, organizers)
    spend = slice_bookings(spend_fact, days, channels, date_column="spend_date")
    return cost_per_booking(spend, bookings)


def top_channels(metrics: DataFrame, by: str, k: int, columns: list[str]) -> DataFrame:
    """The k channels with the highest ``by``; ties go to the smaller channel name."""
    ordered = Window.orderBy(F.col(by).desc(), F.col("channel").asc())
    return (
        metrics.orderBy(F.col(by).desc(), F.col("channel").asc())
        .limit(k)
        .withColumn("rank", F.row_number().over(ordered).cast("int"))
        .select("rank", *columns)
    )


def location_type_mix(fact: DataFrame) -> DataFrame:
    """Bookings per (channel, location type) and their share of the channel."""
    counts = fact.groupBy("channel", "location_type").agg(F.count(F.lit(1)).alias("bookings"))
    per_channel = Window.partitionBy("channel")
    return counts.withColumn("share", ratio("bookings", F.sum("bookings").over(per_channel)))


def meeting_duration_by_event_type(fact: DataFrame) -> DataFrame:
    """Bookings and their length per event type."""
    return fact.groupBy("event_type_uri").agg(
        F.first("channel", ignorenulls=True).alias("channel"),
        F.first("campaign", ignorenulls=True).alias("campaign"),
        F.count(F.lit(1)).alias("meetings"),
        F.avg(F.col("duration_minutes").cast("double")).alias("avg_minutes"),
        F.min("duration_minutes").alias("min_minutes"),
        F.max("duration_minutes").alias("max_minutes"),
    )


def meetings_by_start_date(fact: DataFrame) -> DataFrame:
    """Bookings per day of meeting and channel, future dates included."""
    return (
        fact.where(F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("meeting_date"), "channel")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("bigint").alias("booked_minutes"),
            F.count_distinct("organizer_email").alias("organizers"),
        )
    )


def booking_heatmap(fact: DataFrame, tz: str = "UTC") -> DataFrame:
    """Bookings by weekday (1 = Monday) and hour of the meeting's start."""
    local = F.from_utc_timestamp("start_time", tz) if tz != "UTC" else F.col("start_time")
    return fact.groupBy(
        (F.weekday(local) + 1).cast("int").alias("day_of_week"),
        F.hour(local).cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("bookings"))


def weekly_booking_trend(fact: DataFrame) -> DataFrame:
    """Bookings per channel per week, weeks starting on Monday."""
    from slotmetrics.functions import week_start

    return fact.groupBy(week_start("booking_date").alias("week_start"), "channel").agg(
        F.count(F.lit(1)).alias("bookings")
    )


def weekly_bookings_change(weekly: DataFrame) -> DataFrame:
    """Week-over-week change per channel over every Monday of its range."""
    weeks = weekly.where(F.col("week_start").isNotNull())
    bounds = weeks.groupBy("channel").agg(
        F.min("week_start").alias("_first"), F.max("week_start").alias("_last")
    )
    spine = bounds.select(
        "channel",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    filled = spine.join(weeks.select("week_start", "channel", "bookings"), ["channel", "week_start"], "left")
    prev = Window.partitionBy("channel").orderBy("week_start")
    out = filled.select(
        "week_start",
        "channel",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
    ).withColumn("previous_bookings", F.lag("bookings").over(prev))
    return out.withColumn("change", F.col("bookings") - F.col("previous_bookings")).withColumn(
        "pct_change", ratio("change", "previous_bookings")
    )
