"""The next day's PM2.5, hour by hour, learned from past levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmflow.operators.exports import located

DAY = 24
#: A location's usual level at an hour of the day comes from this many days.
USUAL_DAYS = 28
#: How far to trust the last day over the usual level is tried out on this many past days.
TRIAL_DAYS = 7
SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)


def hourly_levels(base: DataFrame) -> DataFrame:
    """Mean level per location and hour, hours counted from the epoch."""
    hour = F.floor(F.unix_timestamp("window_start") / 3600).alias("hour")
    return located(base).groupBy("location_id", hour).agg(F.avg("pm25_avg").alias("level"))


def outlooks(levels: DataFrame, starts: Sequence[int]) -> DataFrame:
    """Two guesses for each of the 24 hours from every start, made of earlier levels only.

    ``recent`` is the location's median over the last day, and ``usual`` its median
    at that hour of the day. Where it was silent, its median over all levels stands in.
    """
    start = F.explode(F.array(*[F.lit(s).cast("long") for s in starts]))
    past = levels.withColumn("start", start).where("hour < start").withColumn("age", F.col("start") - F.col("hour"))
    ever = past.groupBy("start", "location_id").agg(
        F.median("level").alias("ever"), F.median(F.when(F.col("age") <= DAY, F.col("level"))).alias("recent")
    )
    ahead = F.pmod(-F.col("age"), F.lit(DAY)).alias("ahead")
    usual = past.where(F.col("age") <= USUAL_DAYS * DAY).groupBy("start", "location_id", ahead).agg(F.median("level").alias("usual"))
    hours = ever.withColumn("ahead", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DAY - 1).cast("long"))))
    return hours.join(usual, ["start", "location_id", "ahead"], "left").select(
        "location_id",
        (F.col("start") + F.col("ahead")).alias("hour"),
        F.coalesce("recent", "ever").alias("recent"),
        F.coalesce("usual", "ever").alias("usual"),
    )


def mixed(share: float):
    return share * F.col("recent") + (1 - share) * F.col("usual")


def best_share(levels: DataFrame, start: int) -> float:
    """The share of ``recent`` that would have forecast the days before ``start`` best."""
    starts = [start - DAY * d for d in range(1, TRIAL_DAYS + 1)]
    known = levels.where(F.col("hour").between(start - DAY * (USUAL_DAYS + TRIAL_DAYS), start - 1))
    errors = [F.avg(F.abs(mixed(s) - F.col("level"))) for s in SHARES]
    found = outlooks(known, starts).join(known, ["location_id", "hour"]).agg(*errors).first()
    return 0.5 if found[0] is None else SHARES[min(range(len(SHARES)), key=lambda i: found[i])]


def next_day_forecast(levels: DataFrame, start: int) -> DataFrame:
    """PM2.5 for the 24 hours from ``start`` (hours since the epoch) at every location heard of before.

    ``levels`` is read several times, so pass stored :func:`hourly_levels`.
    """
    hour = F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start")
    share = best_share(levels, start)
    return outlooks(levels, [start]).select("location_id", hour, mixed(share).alias("pm25_forecast"))
