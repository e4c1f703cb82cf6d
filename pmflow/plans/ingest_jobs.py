"""Ingest jobs: topic records to bronze, landed API pages to wire records, registries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.functions import schemas
from pmflow.functions.columns import PM25, encode_wire_json
from pmflow.operators import exports as X
from pmflow.operators import backfill_plan, ingest, quality, refine, windows
from pmflow.plans import common as C
from pmflow.sources.storage import work_dir
from pmflow.sources.tables import read_table
from pmflow.sources.topic import write_topic


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    C.prepare(spark)
    return read_table(spark, root, C.TOPIC)


def bronze_from_topic(records: DataFrame) -> DataFrame:
    """Topic records to bronze rows: nine parsed fields plus event times."""
    return refine.add_event_time(refine.parse_messages(records)).select(*schemas.BRONZE_FIELDS)


def bronze_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per event-date partition of the bronze layer built from the topic."""
    return quality.partition_counts(bronze_from_topic(topic_records(spark, root)))


def message_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine topic records whose payload is not one JSON object, stored as their own table."""
    out = work_dir(spark, "parse-errors")
    errors = quality.message_parse_errors(topic_records(spark, root))
    errors.write.mode("overwrite").parquet(out)
    return spark.read.schema(errors.schema).parquet(out)


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which fields and types of value the messages carry, since when, and what the bronze layer loses of them."""
    with C.settings(spark, quality.REPEATED_KEYS):
        return C.stored(quality.schema_drift(topic_records(spark, root)), "schema-drift")


def topic_to_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """From raw topic records to the 30-day exceedance leaderboard."""
    # Stored first: filters on parsed fields would otherwise parse every message again.
    bronze = C.stored(bronze_from_topic(topic_records(spark, root)), "topic-bronze")
    gold = windows.gold_windows(refine.silver(bronze))
    stored = C.write_read_layer(gold, work_dir(spark, "topic-gold"), schemas.GOLD_FIELDS, ())
    base = X.dashboard_base(stored)
    return X.exceedance_leaderboard(X.daily_export(base), base)


def encode_wire_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each bronze reading as the topic's JSON message text, nulls written out."""
    return C.bronze(spark, root).select(encode_wire_json(*schemas.WIRE_FIELDS).alias("message"))


def _pages(spark: SparkSession, root: str, name: str) -> DataFrame:
    C.prepare(spark)
    return read_table(spark, root, name)


def live_latest_normalize(spark: SparkSession, root: str, keep_zero: bool = False) -> DataFrame:
    """Landed latest-value pages to admitted wire records."""
    return ingest.normalize_latest(_pages(spark, root, C.LATEST_PAGES), keep_zero)


def publish(records: DataFrame, servers: str, topic: str) -> DataFrame:
    """Send collected wire records (live or backfill) to the readings topic; returns what was sent."""
    sent = C.stored(records, "wire-records")
    write_topic(sent, servers, topic)
    return sent


def live_conditions(spark: SparkSession, root: str) -> DataFrame:
    """The newest live reading of every pollutant at each location."""
    pages = _pages(spark, root, C.LATEST_PAGES).unionByName(_pages(spark, root, C.POLLUTANT_PAGES))
    return ingest.live_conditions(pages)


def live_sensor_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Per live sensor: polls, distinct readings, repeated polls and hours since its newest reading."""
    return ingest.live_staleness(_pages(spark, root, C.LATEST_PAGES))


def backfill_normalize(
    spark: SparkSession, root: str, start: dt.datetime | str | None = None, end: dt.datetime | str | None = None
) -> DataFrame:
    """Landed measurement-history pages to wire records with location and coordinates."""
    return ingest.normalize_backfill(
        _pages(spark, root, C.MEASUREMENT_PAGES),
        _pages(spark, root, C.SENSOR_PAGES),
        _pages(spark, root, C.LOCATION_PAGES),
        start,
        end,
    )


def backfill_scope_locations(
    spark: SparkSession,
    root: str,
    parameter_id: int = PM25,
    country: str | None = None,
    bbox: tuple[float, float, float, float] | None = None,
    n: int = ingest.DEFAULT_LOCATION_CAP,
) -> DataFrame:
    """The locations a backfill covers."""
    return ingest.scope_locations(_pages(spark, root, C.LOCATION_PAGES), parameter_id, country, bbox, n)


def backfill_cap_sensors(
    spark: SparkSession, root: str, parameter_id: int = PM25, n: int = ingest.DEFAULT_SENSOR_CAP
) -> DataFrame:
    """The sensors a backfill pulls per location."""
    return ingest.cap_sensors(_pages(spark, root, C.SENSOR_PAGES), parameter_id, n)


def backfill_collect(
    spark: SparkSession,
    root: str,
    parameter_id: int = PM25,
    country: str | None = None,
    bbox: tuple[float, float, float, float] | None = None,
    location_cap: int = ingest.DEFAULT_LOCATION_CAP,
    sensor_cap: int = ingest.DEFAULT_SENSOR_CAP,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
) -> DataFrame:
    """The whole backfill job as wire records."""
    return ingest.collect_backfill(
        _pages(spark, root, C.MEASUREMENT_PAGES),
        _pages(spark, root, C.SENSOR_PAGES),
        _pages(spark, root, C.LOCATION_PAGES),
        parameter_id,
        country,
        bbox,
        location_cap,
        sensor_cap,
        start,
        end,
    )


def backfill_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-location counts of the backfill's records."""
    return ingest.ingest_summary(C.stored(backfill_normalize(spark, root), "backfill-records"))


def backfill_sensor_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: covered span, hours with data and hours missing."""
    return ingest.sensor_gaps(_pages(spark, root, C.MEASUREMENT_PAGES))


def backfill_pages_to_gold(
    spark: SparkSession, root: str, start: dt.datetime | str | None = None, end: dt.datetime | str | None = None
) -> DataFrame:
    """Backfill pages normalized, refined and averaged into PM2.5 gold windows."""
    records = backfill_normalize(spark, root, start, end)
    return windows.gold_windows(refine.silver(refine.add_event_time(records)))


def merge_feeds_silver(spark: SparkSession, root: str) -> DataFrame:
    """Live and backfill records merged into one feed and refined to silver."""
    feed = ingest.merge_feeds(live_latest_normalize(spark, root), backfill_normalize(spark, root))
    return refine.silver(refine.add_event_time(feed))


def location_registry(spark: SparkSession, root: str) -> DataFrame:
    """Current location dimension from the location listings."""
    return ingest.location_registry(_pages(spark, root, C.LOCATION_PAGES))


def location_history(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension with one row per unchanged period."""
    return ingest.location_history(_pages(spark, root, C.LOCATION_PAGES))


def sensor_registry(spark: SparkSession, root: str) -> DataFrame:
    """Current sensor dimension from the sensor listings."""
    return ingest.sensor_registry(_pages(spark, root, C.SENSOR_PAGES))


def country_daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily PM2.5 per country: mean of location daily means and WHO exceedances."""
    daily = C.daily_of(spark, root)
    countries = location_registry(spark, root).select("location_id", "country").where(F.col("country").isNotNull())
    joined = daily.join(countries, "location_id")
    return joined.groupBy("country", "date").agg(
        F.count(F.lit(1)).alias("locations"),
        F.avg("pm25_daily_avg").alias("pm25_mean"),
        F.sum("exceed_who_15").cast("bigint").alias("who_locations"),
    )


def backfill_resume_plan(
    spark: SparkSession,
    root: str,
    parameter_id: int = PM25,
    country: str | None = None,
    bbox: tuple[float, float, float, float] | None = None,
    location_cap: int = ingest.DEFAULT_LOCATION_CAP,
    sensor_cap: int = ingest.DEFAULT_SENSOR_CAP,
) -> DataFrame:
    """The measurement requests a backfill still has to make: failed ones, and sensors never asked for."""
    sensor_pages, location_pages = _pages(spark, root, C.SENSOR_PAGES), _pages(spark, root, C.LOCATION_PAGES)
    sensors = ingest.sensors_in_scope(sensor_pages, location_pages, parameter_id, country, bbox, location_cap, sensor_cap)
    return backfill_plan.open_requests(_pages(spark, root, C.MEASUREMENT_PAGES), sensors)


def backfill_duplicate_pages(spark: SparkSession, root: str) -> DataFrame:
    """Measurement pages fetched again, and how many of their items were new."""
    return backfill_plan.repeated_answers(_pages(spark, root, C.MEASUREMENT_PAGES))
