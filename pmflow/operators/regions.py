"""Pollution episodes that span several locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pmflow.operators.groups import linked_groups
from pmflow.operators.positions import cell_of, cells_around, distance_km, has_position, patch_of
from pmflow.plans.common import stored


def and_next_day() -> Column:
    """A date and the one after it. The date before follows from the other side of a link."""
    return F.explode(F.array("date", F.date_add("date", 1)))


def links_of_leaders(leaders: DataFrame, radius_km: float) -> DataFrame:
    """Runs (``a``, ``b``) whose leaders are close on the same day or the next."""
    lat, lon = F.col("lat"), F.col("lon")
    others = leaders.select(
        cell_of(lat, lon, radius_km).alias("cell"), "date", F.col("run").alias("b"), F.col("patch").alias("patch_b"), lat.alias("lat_b"), lon.alias("lon_b")
    )
    around = leaders.withColumn("cell", F.explode(cells_around(lat, lon, radius_km))).withColumn("date", and_next_day())
    close = distance_km(lat, lon, F.col("lat_b"), F.col("lon_b")) <= radius_km
    return around.join(others.hint("merge"), ["cell", "date"]).where((F.col("patch") != F.col("patch_b")) & close).select(F.col("run").alias("a"), "b")


def links_left(runs: DataFrame, places: DataFrame, days: DataFrame, radius_km: float) -> DataFrame:
    """Links (``a``, ``b``) between different groups of runs, from all locations.

    ``runs`` has the ``group`` of each patch and date. Only patches that lie near
    each other and are in different groups on some day have their locations compared.
    """
    lat, lon = F.col("lat"), F.col("lon")
    cells = places.select(F.col("patch").alias("patch_b"), cell_of(lat, lon, radius_km).alias("cell")).distinct()
    around = places.select("patch", F.explode(cells_around(lat, lon, radius_km)).alias("cell")).distinct()
    beside = around.join(cells, "cell").where("patch <> patch_b").select("patch", "patch_b").distinct()
    others = runs.select(F.col("patch").alias("patch_b"), F.col("date").alias("date_b"), F.col("group").alias("b"))
    apart = runs.withColumnRenamed("group", "a").join(beside, "patch").withColumn("date_b", and_next_day())
    apart = stored(apart.join(others.hint("merge"), ["patch_b", "date_b"]).where("a <> b"), "runs-apart")

    ends = places.select(F.col("patch").alias("patch_b"), F.col("location_id").alias("other"), lat.alias("lat_b"), lon.alias("lon_b"))
    near = apart.select("patch", "patch_b").distinct().join(places, "patch").join(ends, "patch_b")
    near = near.where(distance_km(lat, lon, F.col("lat_b"), F.col("lon_b")) <= radius_km).select("patch", "patch_b", "location_id", "other")
    met = apart.join(stored(near, "near-locations"), ["patch", "patch_b"]).join(days.hint("merge"), ["location_id", "date"])
    return met.join(days.toDF("other", "date_b").hint("merge"), ["other", "date_b"]).select("a", "b").distinct()


def regional_episodes(over: DataFrame, positions: DataFrame, radius_km: float = 200.0) -> DataFrame:
    """Days above a limit, joined into one event where they are close in space and time.

    ``over`` has one row per location and ``date`` above the limit, with its
    ``pm25_daily_avg``; ``positions`` has each location's ``lat`` and ``lon``. Two
    rows belong together if they are at most a day apart and their locations at most
    ``radius_km`` (above 0), directly or through other rows. A location without a
    usable position only continues its own days. Of the locations that an episode
    began at, ``first_location_id`` is the smallest.

    All locations of one patch of ground are within the radius of each other, so
    what is linked is a patch's unbroken runs of days, not every pair of locations.
    One location of each patch and day is compared with those of other patches
    first. All others are compared only where that leaves runs apart. Tables of days
    are merged in joins: their files are small, but in memory they are too large to
    send to every task.
    """
    lat, lon = F.col("lat"), F.col("lon")
    usable = has_position(lat, lon)
    patch = F.when(usable, F.to_json(patch_of(lat, lon, radius_km))).otherwise(F.concat(F.lit("location "), "location_id"))
    places = over.select("location_id").distinct().join(positions.select("location_id", "lat", "lon"), "location_id", "left")
    places = stored(places.withColumn("patch", patch), "places")
    days = over.join(places.select("location_id", "patch", "lat", "lon"), "location_id")
    # Days of one run are as far apart as their places in the patch's list of days.
    place = F.row_number().over(Window.partitionBy("patch").orderBy("date"))
    runs = days.select("patch", "date").distinct().withColumn("run", F.struct("patch", F.date_sub("date", place).alias("offset")))
    days = stored(days.join(runs, ["patch", "date"]), "days-over")

    leader = F.min_by(F.struct("lat", "lon"), F.xxhash64("location_id", "date")).alias("at")
    leaders = stored(days.where(usable).groupBy("run", "patch", "date").agg(leader).select("run", "patch", "date", "at.*"), "leaders")
    groups = linked_groups(links_of_leaders(leaders, radius_km))
    runs = leaders.select("patch", "date", "run").join(groups.withColumnRenamed("node", "run").hint("merge"), "run", "left")
    runs = stored(runs.select("patch", "date", F.coalesce("group", "run").alias("group")), "grouped-runs")
    more = linked_groups(links_left(runs, places.where(usable), days.select("location_id", "date"), radius_km))

    rows = days.join(groups.withColumnRenamed("node", "run").hint("merge"), "run", "left").withColumn("group", F.coalesce("group", "run"))
    rows = rows.join(more.toDF("group", "merged").hint("merge"), "group", "left").withColumn("episode", F.coalesce("merged", "group"))
    first = F.min(F.struct("date", "location_id"))
    return (
        rows.groupBy("episode", "location_id")
        .agg(F.min("date").alias("date"), F.max("date").alias("last"), F.count("*").alias("n"), F.sum("pm25_daily_avg").alias("total"), F.max("pm25_daily_avg").alias("peak"))
        .groupBy("episode")
        .agg(
            first["date"].alias("first_date"),
            first["location_id"].alias("first_location_id"),
            F.max("last").alias("last_date"),
            F.count("*").alias("locations"),
            F.sum("n").alias("location_days"),
            (F.sum("total") / F.sum("n")).alias("mean_pm25"),
            F.max("peak").alias("peak_pm25"),
        )
        .drop("episode")
    )
