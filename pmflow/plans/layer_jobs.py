"""Jobs that refine bronze into silver and gold, and the reports over those layers.

Jobs whose result is a stored layer write it below the session's checkpoint
folder (see :mod:`pmflow.sources.storage`) and return it read back, so the
returned DataFrame is what a downstream job would see.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.functions import schemas
from pmflow.functions.columns import utc_date
from pmflow.operators import air_quality, forecast, ingest, positions, quality, refine, regions, windows
from pmflow.operators import exports as X
from pmflow.operators import dashboard as D
from pmflow.operators import percentiles as percentiles_of
from pmflow.plans import common as C
from pmflow.sources.storage import work_dir
from pmflow.sources.tables import read_table, write_layer


def silver_refine(spark: SparkSession, root: str, mode: str = "overwrite", out: str | None = None) -> DataFrame:
    """Clean and deduplicate bronze into silver, stored by event date at ``out`` (default: a new folder).

    ``mode='append'`` adds to the silver layer there instead of replacing it
    (rerunning an append duplicates rows, so the pipeline overwrites).
    """
    out = out or work_dir(spark, "silver")
    silver = C.silver_of(spark, root)
    write_layer(silver, out, mode, ("event_date",))
    return spark.read.schema(silver.schema).parquet(out).select(*schemas.BRONZE_FIELDS)


def silver_sensor_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Silver deduplicated per location, sensor, pollutant and time."""
    return refine.silver_sensor_keyed(C.bronze(spark, root))


def silver_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every bronze row silver drops, stored by reason, and read it back."""
    out = work_dir(spark, "silver-rejects")
    rejects = refine.silver_rejects(C.bronze(spark, root))
    write_layer(rejects, out, "overwrite", ("reason",))
    return spark.read.schema(rejects.schema).parquet(out).select(*schemas.BRONZE_FIELDS, "reason")


def gold_15min_pm25(spark: SparkSession, root: str, width: str = windows.DEFAULT_WIDTH) -> DataFrame:
    """PM2.5 window means per location, stored as gold partitioned by event date."""
    out = work_dir(spark, "gold")
    gold = C.gold_of(spark, root, width)
    write_layer(gold, out, "overwrite", ("event_date",))
    return spark.read.schema(gold.schema).parquet(out).select(*schemas.GOLD_FIELDS)


def gold_windows_all_params(spark: SparkSession, root: str) -> DataFrame:
    """Window means of all pollutants mixed, stored as unpartitioned gold."""
    out = work_dir(spark, "gold-all")
    gold = windows.gold_windows(C.silver_of(spark, root), parameter_id=None)
    write_layer(gold, out, "overwrite")
    return spark.read.schema(gold.schema).parquet(out).select(*schemas.GOLD_ALL_PARAMS_FIELDS)


def bronze_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per bronze date: rows, failures per silver rule, superseded and kept rows."""
    return quality.bronze_quality_report(C.bronze(spark, root))


def duplicate_delivery_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per location: how often readings were delivered again, and with other values."""
    return quality.duplicate_delivery_stats(C.bronze(spark, root))


def late_readings_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: late and early arrivals and the worst delay in hours."""
    return quality.late_readings_by_date(C.bronze(spark, root))


def location_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per location and day: filled windows, readings, and the share of the day covered."""
    return quality.location_daily_coverage(C.gold_of(spark, root))


def approx_active_locations_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting locations per day, within about 1% relative error."""
    readings = refine.valid_readings(C.bronze(spark, root))
    return quality.approx_active_locations_daily(readings.withColumn("event_date", utc_date("ts_ts")))


def hour_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical PM2.5 by weekday and hour across the network."""
    return D.hour_weekday_profile(C.base_of(spark, root))


def category_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Windows per location and air-quality category over the dashboard period."""
    return D.category_window_counts(C.base_of(spark, root))


def last_position(spark: SparkSession, root: str) -> DataFrame:
    """Each location's newest position and time, any pollutant."""
    return X.last_position(refine.valid_readings(C.bronze(spark, root)))


def median_24h(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Per location, the exact median of window means over the last day of data."""
    return X.median_24h(C.base_of(spark, root), hours)


def dashboard_base(spark: SparkSession, root: str, lookback_days: int = 365) -> DataFrame:
    """Gold of the last year of data with plausible means, plus date, hour and weekday."""
    return C.base_of(spark, root, lookback_days)


def top_locations(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """The busiest locations by window count."""
    return X.top_locations(C.base_of(spark, root), n)


def calendar_heatmap(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Mean daily PM2.5 by weekday and month of the week start."""
    return D.calendar_heatmap(C.daily_of(spark, root), ids)


def kpi_exceed_days(spark: SparkSession, root: str, threshold: str = "WHO") -> DataFrame:
    """Total location-days above the chosen limit on the 30-day leaderboard."""
    return D.kpi_exceed_days(C.board_of(spark, root), threshold)


def kpi_active_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct locations on the map."""
    return D.kpi_active_locations(last_position(spark, root))


def kpi_median_24h(spark: SparkSession, root: str) -> DataFrame:
    """Median of the map's 24-hour location medians."""
    return D.kpi_median_24h(median_24h(spark, root))


def kpi_last_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Newest reading time on the map."""
    return D.kpi_last_ingest(last_position(spark, root))


def map_marks(spark: SparkSession, root: str) -> DataFrame:
    """Map marks per location and category."""
    return D.map_marks(C.map_of(spark, root))


def network_average(spark: SparkSession, root: str) -> DataFrame:
    """Network mean per window over the plotted locations."""
    return D.network_average(C.series_of(spark, root))


def rolling_trend(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Rolling mean of the network series over ``k`` windows present."""
    network = C.stored(D.network_average(C.series_of(spark, root)), "network-average")
    return D.rolling_trend(network, k)


def location_trend(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Per-location rolling mean of 15-minute window means over ``k`` windows present."""
    return D.location_trend(C.base_of(spark, root), k)


def dashboard_leaderboard(spark: SparkSession, root: str, threshold: str = "WHO", n: int = 25, ids=None) -> DataFrame:
    """The most polluted listed locations by 30-day mean, with exceedance days."""
    return D.dashboard_leaderboard(C.board_of(spark, root), threshold, n, ids)


def exceedance_leaderboard(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Which locations exceeded the WHO limit on the most days in the last ``days`` days of data."""
    return C.board_of(spark, root, days)


def current_aqi(spark: SparkSession, root: str) -> DataFrame:
    """The current air quality index of every location that reports."""
    return air_quality.current_aqi(C.base_of(spark, root))


def exceedance_episodes(spark: SparkSession, root: str, threshold: str = "WHO") -> DataFrame:
    """Runs of days above the chosen limit, per location."""
    return air_quality.exceedance_episodes(C.daily_of(spark, root), threshold)


def sensor_bias(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 sensors against the others at their location."""
    return air_quality.sensor_bias(silver_sensor_keyed(spark, root))


def readings_at_position(spark: SparkSession, root: str) -> DataFrame:
    """Silver readings with their location's name, country and position as they were when measured."""
    history = C.stored(ingest.location_history(read_table(spark, root, C.LOCATION_PAGES)), "location-history")
    return positions.at_their_position(C.silver_of(spark, root), history)


def neighbour_estimates(spark: SparkSession, root: str, radius_km: float = 200.0) -> DataFrame:
    """PM2.5 at every location of the map, estimated from its neighbours' 24-hour medians."""
    return positions.neighbour_estimates(C.stored(C.map_of(spark, root), "latest-map"), radius_km)


def period_percentiles(
    spark: SparkSession, root: str, first_date=None, last_date=None, percentiles: Sequence[int] = (50, 90, 98)
) -> DataFrame:
    """Percentiles of PM2.5 in a period, per location and for all, from daily summaries stored once."""
    daily = C.write_read_layer(percentiles_of.daily_sketches(C.gold_of(spark, root)), work_dir(spark, "daily-sketches"), percentiles_of.DAILY_FIELDS)
    return percentiles_of.period_percentiles(daily, first_date, last_date, percentiles)


def regional_episodes(spark: SparkSession, root: str, threshold: str = "WHO", radius_km: float = 200.0) -> DataFrame:
    """Days above the WHO limit, or for any other text the EPA limit, joined across neighbouring locations into events."""
    over = C.daily_of(spark, root).where(F.col("exceed_who_15" if threshold == "WHO" else "exceed_epa_35") == 1)
    return regions.regional_episodes(over, last_position(spark, root), radius_km)


def next_day_forecast(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Hourly PM2.5 per location for the 24 hours from ``as_of``, a full UTC hour.

    By default these are the last 24 hours of the data, so that the forecast can be judged.
    """
    base = C.base_of(spark, root)
    levels = C.stored(forecast.hourly_levels(base), "hourly-levels")
    if as_of is None:
        # Windows without a location count for the newest hour too.
        start = F.floor(F.unix_timestamp(X.newest(base)) / 3600) - 23
    else:
        start = F.floor(F.unix_timestamp(F.lit(str(as_of)).cast("timestamp")) / 3600)
    hour = spark.range(1).select(start).first()[0]
    return forecast.next_day_forecast(levels, hour or 0)
