"""Percentiles of PM2.5 for any period, from mergeable summaries of single days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a summary. Merged ones are within 0.7 percentage points of the rank, at 99% confidence.
SKETCH_SIZE = 400
DAILY_FIELDS = ("event_date", "location_id", "windows", "sketch")


def daily_sketches(gold: DataFrame) -> DataFrame:
    """One summary of window means per location and date. Windows without a location are left out."""
    return (
        gold.where("location_id is not null and pm25_avg is not null")
        .groupBy("event_date", "location_id")
        .agg(F.count("*").alias("windows"), F.kll_sketch_agg_double("pm25_avg", SKETCH_SIZE).alias("sketch"))
    )


def period_percentiles(
    daily: DataFrame,
    first_date: dt.date | str | None = None,
    last_date: dt.date | str | None = None,
    percentiles: Sequence[int] = (50, 90, 98),
) -> DataFrame:
    """Levels that ``percentiles`` percent of the windows in a period don't exceed, from :func:`daily_sketches`.

    Both dates are included, and by default all dates count. One row per location and
    percentile, and one per percentile with a null location for all windows
    together. Locations are merged first, so the whole network is one merge of
    small summaries.
    """
    if first_date is not None:
        daily = daily.where(F.col("event_date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        daily = daily.where(F.col("event_date") <= F.lit(last_date).cast("date"))

    def merged(rows: DataFrame, *keys) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("windows").alias("windows"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))

    locations = merged(daily, "location_id")
    network = merged(daily, F.lit(None).cast("long").alias("location_id"))
    ranks = F.array(*[F.lit(p / 100) for p in percentiles])
    levels = F.arrays_zip(F.array(*map(F.lit, percentiles)).alias("percentile"), F.kll_sketch_get_quantile_double("sketch", ranks).alias("level"))
    both = locations.union(network).select("location_id", "windows", F.explode(levels).alias("found"))
    return both.select("location_id", F.col("found.percentile").alias("percentile"), "windows", F.col("found.level").alias("level"))
