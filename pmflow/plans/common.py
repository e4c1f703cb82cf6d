"""Shared building blocks of the jobs: the session setup and the layer chain.

Each job takes the folder holding the landed tables (``root``) and builds its
plan lazily from them; the chain bronze → silver → gold → dashboard base is
declared once here so every job uses the same rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.functions import schemas
from pmflow.functions.columns import EXPORT_TIMESTAMP_FORMAT
from pmflow.operators import exports as X
from pmflow.operators import refine, windows
from pmflow.sources import exports as csv
from pmflow.sources.storage import work_dir
from pmflow.sources.tables import read_table, write_layer

READINGS = "sensor_readings"
TOPIC = "topic_messages"
LATEST_PAGES = "latest_pages"
POLLUTANT_PAGES = "pollutant_pages"
LOCATION_PAGES = "location_pages"
SENSOR_PAGES = "sensor_pages"
MEASUREMENT_PAGES = "measurement_pages"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC: dates, hours and bare-date times are all UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Run what is inside with these session settings, then restore them."""
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def bronze(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, READINGS).select(*schemas.BRONZE_FIELDS)


def silver_of(spark: SparkSession, root: str) -> DataFrame:
    return refine.silver(bronze(spark, root))


def gold_of(spark: SparkSession, root: str, width: str = windows.DEFAULT_WIDTH) -> DataFrame:
    return windows.gold_windows(silver_of(spark, root), width)


def stored_gold(spark: SparkSession, root: str, silver: DataFrame | None = None) -> DataFrame:
    """Gold written once for this job below the checkpoint folder, read back.

    Every lookback anchor (the newest window) is a scalar subquery; over the
    stored copy it is a scan of gold, not a second run of the refine chain.
    """
    gold = windows.gold_windows(silver if silver is not None else silver_of(spark, root))
    return write_read_layer(gold, work_dir(spark, "gold"), schemas.GOLD_FIELDS, ())


def base_of(spark: SparkSession, root: str, lookback_days: int = 365) -> DataFrame:
    return X.dashboard_base(stored_gold(spark, root), lookback_days)


def daily_of(spark: SparkSession, root: str) -> DataFrame:
    return X.daily_export(base_of(spark, root))


def board_of(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    base = base_of(spark, root)
    return X.exceedance_leaderboard(X.daily_export(base), base, days)


def map_of(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    return X.latest_map(refine.valid_readings(bronze(spark, root)), base_of(spark, root), hours)


def series_of(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    return X.timeseries(base_of(spark, root), n)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the checkpoint folder and read back.

    Used before steps that read their input several times (quantiles, offsets
    and the main pass of :mod:`pmflow.operators.ordered`), so the input's own
    plan runs once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_read_layer(
    df: DataFrame, path: str, schema_fields: tuple[str, ...], partition_by: tuple[str, ...] = ("event_date",)
) -> DataFrame:
    """Overwrite a Parquet layer and return it read back with its column order.

    Reading the written copy cuts the lineage: later steps and retries start
    from these files, not from the landed tables.
    """
    spark = df.sparkSession
    write_layer(df, path, "overwrite", partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*schema_fields)


def export_text(df: DataFrame) -> DataFrame:
    """Timestamps as export text: whole seconds as ``2025-01-01 00:15:00+00:00``,
    a fraction only when present, so instants survive the round trip."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, schemas.T.TimestampType):
            c = F.col(f.name)
            whole = F.unix_micros(c) % 1_000_000 == 0
            text = F.when(whole, F.date_format(c, EXPORT_TIMESTAMP_FORMAT)).otherwise(
                F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
            )
            out.append(text.alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


# Row order of each export as (column, direction); readers of the part files
# restore it with a sort.
EXPORT_ORDER = {
    "ts_15min": (("location_id", "asc"), ("window_start", "asc")),
    "daily": (("location_id", "asc"), ("date", "asc")),
    "latest_map": (("location_id", "asc"),),
    "exceedance_30d": (("who_exceed_days", "desc"), ("avg_pm25", "desc"), ("location_id", "asc")),
    "snapshot": (("window_start", "asc"), ("location_id", "desc_nulls_first")),
}


def export_order(name: str) -> list:
    return [getattr(F, direction)(c) for c, direction in EXPORT_ORDER[name]]


def write_read_export(df: DataFrame, path: str, name: str) -> DataFrame:
    """Write one CSV export (header, offset timestamps) and read it back typed, in its order."""
    order = export_order(name)
    csv.write_csv(export_text(df.orderBy(*order)), path)
    return csv.read_csv(df.sparkSession, path, schemas.EXPORT_SCHEMAS[name]).orderBy(*order)
