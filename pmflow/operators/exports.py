"""Dashboard exports built from gold and silver.

The lookbacks here are anchored on the newest data, not on the clock. Each
anchor is a table-wide maximum expressed as a scalar subquery: Spark runs it
once as its own small aggregate job and compares every row with the single
result, so no row is compared with a per-row join and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmflow.functions.columns import (
    EPA_LIMIT,
    WHO_LIMIT,
    WINDOW_MEAN_RANGE,
    aqi_category,
    exceeds,
    in_range,
    micros,
    utc_date,
    weekday_name,
)
from pmflow.operators.refine import SILVER_TIE_ORDER


def newest(df: DataFrame, c: str = "window_start") -> F.Column:
    """The greatest value of ``c`` in ``df`` as a scalar subquery."""
    return df.select(F.max(c)).scalar()


def trailing(
    df: DataFrame, span: F.Column, c: str = "window_start", by_date: bool = False, partition_date: str | None = None
) -> DataFrame:
    """Rows at or after the table-wide newest ``c`` minus ``span``.

    With ``by_date`` the bound is the UTC date of the newest value minus
    ``span`` (a number of days), compared with the ``date`` column. With
    ``partition_date`` naming a date column derived from ``c`` (a layer's
    partition column), the same bound is also applied to it, so a stored,
    date-partitioned layer skips the partitions before the bound.
    """
    anchor = newest(df, c)
    if by_date:
        return df.where(F.col("date") >= F.date_sub(utc_date(anchor), span))
    since = anchor - span
    kept = df.where(F.col(c) >= since)
    if partition_date is not None and partition_date in df.columns:
        kept = kept.where(F.col(partition_date) >= utc_date(since))
    return kept


def dashboard_base(gold: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Gold windows of the last ``lookback_days`` days of data with plausible means.

    The anchor is taken over all of gold before the 0..500 filter; windows above
    500 are dropped, not clipped. Adds ``date``, ``hour`` and ``dow``.
    """
    recent = trailing(gold, F.make_dt_interval(F.lit(lookback_days)), partition_date="event_date")
    kept = recent.where(in_range("pm25_avg", WINDOW_MEAN_RANGE))
    return kept.select(
        "location_id",
        "window_start",
        "pm25_avg",
        "samples",
        utc_date("window_start").alias("date"),
        F.hour("window_start").alias("hour"),
        weekday_name("window_start").alias("dow"),
    )


def located(df: DataFrame) -> DataFrame:
    return df.where(F.col("location_id").isNotNull())


def location_counts(base: DataFrame) -> DataFrame:
    """Windows (not readings) per located location."""
    return located(base).groupBy("location_id").agg(F.count(F.lit(1)).alias("windows"))


def top_locations(base: DataFrame, n: int = 12) -> DataFrame:
    """The ``n`` locations with the most windows, ties by smaller id."""
    return location_counts(base).orderBy(F.desc("windows"), F.asc("location_id")).limit(n)


def timeseries(base: DataFrame, n: int = 12) -> DataFrame:
    """Windows of the ``n`` busiest locations with category, hour, weekday and date.

    The top list holds at most ``n`` rows, so it is broadcast to the semi join.
    """
    top = top_locations(base, n).select("location_id")
    rows = base.join(F.broadcast(top), "location_id", "left_semi")
    return rows.select(
        "location_id",
        "window_start",
        "pm25_avg",
        "samples",
        aqi_category("pm25_avg").alias("category"),
        "hour",
        "dow",
        "date",
    ).orderBy("location_id", "window_start")


def daily_export(base: DataFrame) -> DataFrame:
    """Per location and day: mean of window means, sample total and limit flags."""
    daily = located(base).groupBy("location_id", "date").agg(
        F.avg("pm25_avg").alias("pm25_daily_avg"), F.sum("samples").alias("intervals")
    )
    return daily.select(
        "location_id",
        "date",
        "pm25_daily_avg",
        "intervals",
        exceeds("pm25_daily_avg", EPA_LIMIT).alias("exceed_epa_35"),
        exceeds("pm25_daily_avg", WHO_LIMIT).alias("exceed_who_15"),
    )


def last_position(readings: DataFrame) -> DataFrame:
    """Position and time of each location's newest valid reading, any pollutant.

    Deliveries of one time are ranked as deduplication ranks them, so valid bronze
    readings and silver give the same rows. Computed as a ``min`` over an order
    struct, so partial aggregation reduces a hot location to one row per task
    before the shuffle.
    """
    never = F.lit(2**63 - 1)
    order = F.struct(
        (-micros("ts_ts")).alias("k"), F.coalesce(-micros("ingested_at_ts"), never).alias("i"), *SILVER_TIE_ORDER, "ts_ts"
    )
    best = located(readings).groupBy("location_id").agg(F.min(order).alias("b"))
    return best.select(
        "location_id",
        F.col("b.lat").alias("lat"),
        F.col("b.lon").alias("lon"),
        F.col("b.ts_ts").alias("last_seen"),
    )


def median_24h(base: DataFrame, hours: int = 24) -> DataFrame:
    """Per location, the exact median of window means over the last ``hours`` of data.

    The bound is inclusive, so at 15-minute width a group holds at most
    ``4 * hours + 1`` values; the exact median is cheap at that size.
    """
    recent = located(trailing(base, F.make_dt_interval(F.lit(0), F.lit(hours))))
    return recent.groupBy("location_id").agg(
        F.median("pm25_avg").alias("pm25_avg"), F.max("window_start").alias("latest_window")
    )


def latest_map(readings: DataFrame, base: DataFrame, hours: int = 24) -> DataFrame:
    """Every location at its last position with its recent median and category.

    Both sides hold one row per location; adaptive execution picks the join
    strategy from their measured sizes.
    """
    positions = last_position(readings)
    medians = median_24h(base, hours)
    joined = positions.join(medians, "location_id", "left")
    return joined.select(
        "location_id",
        "lat",
        "lon",
        "last_seen",
        "pm25_avg",
        "latest_window",
        aqi_category("pm25_avg").alias("category"),
    )


def exceedance_leaderboard(daily: DataFrame, base: DataFrame, days: int = 30) -> DataFrame:
    """Per location over the last ``days`` days of data: limit days, mean and day count.

    ``daily`` holds one row per location and date, so counting rows counts
    distinct dates.
    """
    since = F.date_sub(utc_date(newest(base)), days)
    recent = daily.where(F.col("date") >= since)
    board = recent.groupBy("location_id").agg(
        F.sum("exceed_who_15").cast("bigint").alias("who_exceed_days"),
        F.sum("exceed_epa_35").cast("bigint").alias("epa_exceed_days"),
        F.avg("pm25_daily_avg").alias("avg_pm25"),
        F.count(F.lit(1)).alias("days"),
    )
    return board.orderBy(F.desc("who_exceed_days"), F.desc("avg_pm25"), F.asc("location_id"))


def snapshot(gold: DataFrame, n: int = 5000) -> DataFrame:
    """The newest ``n`` gold windows, all columns and unfiltered, oldest first."""
    newest_rows = gold.orderBy(F.desc("window_start"), F.asc_nulls_last("location_id")).limit(n)
    return newest_rows.orderBy(F.asc("window_start"), F.desc_nulls_first("location_id"))
