"""Reports on the air itself: the current index, pollution episodes and sensors that read off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pmflow.functions.columns import PM25
from pmflow.operators.exports import located, newest

#: Corners of the air quality index: a PM2.5 level and its index number, linear in between.
INDEX_POINTS = ((0, 0), (12, 50), (35.5, 100), (55.5, 150), (150.5, 200), (250.5, 300), (500, 500))
NOWCAST_HOURS = 12


def index_number(level: Column) -> Column:
    """The index number of a PM2.5 level from 0 to 500, unrounded."""
    out = F.lit(None).cast("double")
    for (x0, y0), (x1, y1) in reversed(list(zip(INDEX_POINTS, INDEX_POINTS[1:]))):
        out = F.when(level <= x1, y0 + (level - x0) * (y1 - y0) / (x1 - x0)).otherwise(out)
    return out


def current_aqi(base: DataFrame) -> DataFrame:
    """Each location's air quality index from a weighted mean of its last 12 hours.

    Older hours weigh less the more the levels vary, so that the mean follows fast
    changes. Hours are counted back from the newest window of the whole network.
    Locations need levels in two of the last three hours.
    """
    hour = lambda c: F.unix_timestamp(F.date_trunc("hour", c))
    age = ((hour(newest(base)) - hour(F.col("window_start"))) / 3600).cast("int")
    levels = (
        located(base)
        .withColumn("age", age)
        .where(F.col("age") < NOWCAST_HOURS)
        .groupBy("location_id", "age")
        .agg(F.avg("pm25_avg").alias("level"))
    )
    found = levels.groupBy("location_id").agg(
        F.count("*").cast("int").alias("hours"),
        F.count_if(F.col("age") < 3).alias("recent"),
        F.min("level").alias("least"),
        F.max("level").alias("most"),
        F.array_sort(F.collect_list(F.struct("age", "level"))).alias("levels"),
    )
    weight = F.when(F.col("most") == 0, 1.0).otherwise(F.greatest(F.lit(0.5), F.col("least") / F.col("most")))
    total = lambda part: F.aggregate("levels", F.lit(0.0), lambda sum_, x: sum_ + F.pow("weight", x["age"]) * part(x))
    mean = total(lambda x: x["level"]) / total(lambda x: F.lit(1.0))
    nowcast = F.when(F.col("least") == F.col("most"), F.col("most")).otherwise(mean)
    current = found.where("recent >= 2").withColumn("weight", weight).select("location_id", "hours", nowcast.alias("nowcast"))
    return current.withColumn("aqi", index_number(F.col("nowcast")))


def exceedance_episodes(daily: DataFrame, threshold: str = "WHO") -> DataFrame:
    """Unbroken runs of days on which a location's mean exceeds the WHO limit, or for any other text the EPA limit.

    A day without data ends a run.
    """
    over = daily.where(F.col("exceed_who_15" if threshold == "WHO" else "exceed_epa_35") == 1)
    # Days of one run are as far apart as their places in the location's list.
    place = F.row_number().over(Window.partitionBy("location_id").orderBy("date"))
    return (
        over.withColumn("run", F.date_sub("date", place))
        .groupBy("location_id", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("days"),
            F.avg("pm25_daily_avg").alias("mean_pm25"),
            F.max("pm25_daily_avg").alias("peak_pm25"),
        )
        .drop("run")
    )


def sensor_bias(readings: DataFrame, parameter_id: int = PM25) -> DataFrame:
    """How far each sensor reads from the median of the others at its location, hour by hour.

    ``readings`` has one row per location, sensor, pollutant and time. Hours count
    where two other sensors or more have a level. ``bias`` is the mean difference
    and ``spread`` the mean absolute one.
    """
    known = located(readings).where((F.col("parameter_id") == parameter_id) & F.col("sensor_id").isNotNull())
    levels = known.groupBy("location_id", F.date_trunc("hour", "ts_ts").alias("hour"), "sensor_id").agg(F.avg("value").alias("level"))
    hours = levels.groupBy("location_id", "hour").agg(F.array_sort(F.collect_list(F.struct("level", "sensor_id"))).alias("all"))
    each = hours.where(F.size("all") >= 3).select("location_id", "all", F.posexplode("all").alias("place", "own"))

    def other(k: Column) -> Column:
        """The k-th level (from 0) of the list without the sensor's own."""
        return F.get("all", F.when(k < F.col("place"), k).otherwise(k + 1))["level"]

    others = F.size("all") - 1
    middle = (other(F.floor((others - 1) / 2).cast("int")) + other(F.floor(others / 2).cast("int"))) / 2
    off = each.select("location_id", "own.sensor_id", (F.col("own.level") - middle).alias("off"))
    return off.groupBy("location_id", "sensor_id").agg(
        F.count("*").alias("hours"), F.avg("off").alias("bias"), F.avg(F.abs("off")).alias("spread")
    )
