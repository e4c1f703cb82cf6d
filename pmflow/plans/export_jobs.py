"""The dashboard's export jobs: four CSV exports from one base, plus the snapshot.

Every export is written as one CSV export folder (ordered part files, each with
a header, and UTC-offset timestamps), replacing the previous one, and is
returned read back with its declared types and in its row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.functions import schemas
from pmflow.operators import exports as X
from pmflow.operators import windows
from pmflow.plans import common as C
from pmflow.sources import exports as csv
from pmflow.sources.storage import work_dir

EXPORT_NAMES = ("ts_15min", "daily", "latest_map", "exceedance_30d")


def export_timeseries(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """The 15-minute series of the busiest locations as the ``ts_15min`` export."""
    df = X.timeseries(C.base_of(spark, root), n)
    return C.write_read_export(df, work_dir(spark, "ts_15min"), "ts_15min")


def export_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily means and limit flags per location as the ``daily`` export."""
    df = C.daily_of(spark, root)
    return C.write_read_export(df, work_dir(spark, "daily"), "daily")


def export_latest_map(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Every location's last position and recent median as the ``latest_map`` export."""
    df = C.map_of(spark, root, hours)
    return C.write_read_export(df, work_dir(spark, "latest_map"), "latest_map")


def export_exceedance_30d(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """The 30-day exceedance leaderboard as the ``exceedance_30d`` export."""
    df = C.board_of(spark, root, days)
    return C.write_read_export(df, work_dir(spark, "exceedance_30d"), "exceedance_30d")


def export_snapshot(spark: SparkSession, root: str, n: int = 5000) -> DataFrame:
    """The newest ``n`` gold windows, oldest first, as the snapshot export."""
    df = X.snapshot(C.gold_of(spark, root), n).select(*schemas.GOLD_FIELDS)
    return C.write_read_export(df, work_dir(spark, "snapshot"), "snapshot")


def export_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the map export and read it back typed, as the dashboard does."""
    return export_latest_map(spark, root)


def write_dashboard_exports(spark: SparkSession, silver: DataFrame, gold: DataFrame, out: str) -> DataFrame:
    """Write the four exports below ``out`` from one stored base; rows written per export.

    The base is written once as Parquet and every export reads it, so the
    gold scan and the anchor aggregate run once for all four.
    """
    base_path = f"{out}/_base"
    base = X.dashboard_base(gold)
    base.write.mode("overwrite").parquet(base_path)
    stored = spark.read.schema(base.schema).parquet(base_path)

    daily = X.daily_export(stored)
    frames = {
        "ts_15min": X.timeseries(stored),
        "daily": daily,
        "latest_map": X.latest_map(silver, stored),
        "exceedance_30d": X.exceedance_leaderboard(daily, stored),
    }
    counts = None
    for name, df in frames.items():
        written = C.write_read_export(df, f"{out}/{name}", name)
        row = written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("export"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def stored_silver(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Refine bronze into silver stored below ``out`` for this run, and read it back.

    It only feeds this run's later steps, which read all of it, so it is stored
    without date partitions.
    """
    silver = C.silver_of(spark, root)
    return C.write_read_layer(silver, f"{out}/_silver", schemas.BRONZE_FIELDS, partition_by=())


def dashboard_exports(spark: SparkSession, root: str) -> DataFrame:
    """The hourly export job: four CSV exports from one base; rows written per export.

    Silver is stored first, so the map's positions and gold both read it
    instead of deduplicating bronze twice.
    """
    out = work_dir(spark, "exports")
    silver = stored_silver(spark, root, out)
    gold = windows.gold_windows(silver)
    return write_dashboard_exports(spark, silver, gold, out)


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Typed scan of a written export by its name."""
    return csv.read_csv(spark, path, schemas.EXPORT_SCHEMAS[name])
