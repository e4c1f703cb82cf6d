"""Dashboard figures computed from the exports: sheets, headline numbers and trends."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pmflow.functions.columns import aqi_category, weekday_index, weekday_name, week_start
from pmflow.operators.ordered import trailing_row_mean

MIN_TREND_WINDOWS = 1
MAX_TREND_WINDOWS = 32


def only_locations(df: DataFrame, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Keep listed locations: a list of ids, or a DataFrame with ``location_id``."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(ids.select("location_id").distinct(), "location_id", "left_semi")
    return df.where(F.col("location_id").isin(list(ids)))


def exceed_column(threshold: str = "WHO") -> str:
    """The WHO column for ``'WHO'``; any other text picks the EPA column."""
    return "who_exceed_days" if threshold == "WHO" else "epa_exceed_days"


def calendar_heatmap(daily: DataFrame, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Mean daily PM2.5 by weekday and by month of the week start (Sunday-based)."""
    rows = only_locations(daily, ids)
    cells = rows.groupBy(
        weekday_name("date").alias("weekday"),
        weekday_index("date").alias("weekday_index"),
        F.month(week_start("date")).alias("month"),
    ).agg(F.avg("pm25_daily_avg").alias("pm25_mean"))
    return cells.orderBy("weekday_index", "month")


def kpi_exceed_days(board: DataFrame, threshold: str = "WHO") -> DataFrame:
    """Total location-days above the chosen limit on the leaderboard."""
    return board.agg(
        F.coalesce(F.sum(exceed_column(threshold)), F.lit(0)).cast("bigint").alias("exceed_days")
    )


def kpi_active_locations(latest: DataFrame) -> DataFrame:
    """Distinct locations on the map, quiet ones included."""
    return latest.agg(F.count_distinct("location_id").alias("locations"))


def kpi_median_24h(latest: DataFrame) -> DataFrame:
    """Median of the map's recent location medians; null when there are none."""
    return latest.agg(F.median("pm25_avg").alias("median_pm25"))


def kpi_last_ingest(latest: DataFrame) -> DataFrame:
    """Newest reading time on the map."""
    return latest.agg(F.max("last_seen").alias("last_reading"))


def map_marks(latest: DataFrame) -> DataFrame:
    """One mark per location and category with mean position and summed median."""
    return latest.groupBy("location_id", "category").agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.sum("pm25_avg").alias("pm25_sum")
    )


def network_average(series: DataFrame) -> DataFrame:
    """Mean window mean per window start across the plotted locations."""
    return series.groupBy("window_start").agg(F.avg("pm25_avg").alias("pm25_mean"))


def check_trend_width(k: int) -> None:
    """A trend frame spans 1 to 32 windows; anything else is rejected."""
    if not isinstance(k, int) or isinstance(k, bool) or not MIN_TREND_WINDOWS <= k <= MAX_TREND_WINDOWS:
        raise ValueError(f"k must be an integer from {MIN_TREND_WINDOWS} to {MAX_TREND_WINDOWS}, got {k!r}")


def rolling_trend(network: DataFrame, k: int = 8) -> DataFrame:
    """Mean of the current and previous ``k - 1`` rows of the network series.

    Counts rows, not time: gaps are not filled and the first rows use shorter
    frames. Computed without a single-task window (see
    :mod:`pmflow.operators.ordered`): rows are numbered in order across
    quantile ranges, and each row's frame is averaged by grouping.
    """
    check_trend_width(k)
    series = network.select("window_start", "pm25_mean")
    return trailing_row_mean(series, "window_start", "pm25_mean", k, "trend").select(
        "window_start", "pm25_mean", "trend"
    )


def location_trend(series: DataFrame, k: int = 8) -> DataFrame:
    """Per location, the mean of its current and previous ``k - 1`` windows present.

    The frame counts rows, like :func:`rolling_trend`, but each location is its
    own window partition, so the work spreads over locations; one location holds
    at most one row per window of the lookback.
    """
    check_trend_width(k)
    frame = Window.partitionBy("location_id").orderBy("window_start").rowsBetween(1 - k, Window.currentRow)
    return series.where(F.col("location_id").isNotNull()).select(
        "location_id", "window_start", "pm25_avg", F.avg("pm25_avg").over(frame).alias("trend")
    )


def dashboard_leaderboard(
    board: DataFrame,
    threshold: str = "WHO",
    n: int = 25,
    ids: Iterable[int] | DataFrame | None = None,
) -> DataFrame:
    """The ``n`` listed locations with the highest positive mean, by id descending."""
    rows = only_locations(board, ids).where(F.col("avg_pm25") > 0)
    top = rows.orderBy(F.desc("avg_pm25"), F.asc("location_id")).limit(n)
    return top.select(
        "location_id", F.col(exceed_column(threshold)).alias("exceed_days"), "avg_pm25"
    ).orderBy(F.desc("location_id"))


def hour_weekday_profile(base: DataFrame) -> DataFrame:
    """Windows and mean PM2.5 by weekday and hour of day."""
    return (
        base.where(F.col("location_id").isNotNull())
        .groupBy("dow", "hour")
        .agg(F.count(F.lit(1)).alias("windows"), F.avg("pm25_avg").alias("pm25_mean"))
    )


def category_window_counts(base: DataFrame) -> DataFrame:
    """Windows per location and air-quality category."""
    return (
        base.where(F.col("location_id").isNotNull())
        .groupBy("location_id", aqi_category("pm25_avg").alias("category"))
        .agg(F.count(F.lit(1)).alias("windows"))
    )
