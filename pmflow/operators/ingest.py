"""Landed API pages to wire records, backfill scoping and the location and sensor registries.

The collectors' per-item loops become explodes and joins: the sensor and
location listings are reduced to one current record per id (the item on the
newest page listing it, newest by ``fetched_at`` then ``page_id``), and
measurements join to those dimensions on their ids. The dimensions hold one row
per sensor or location, so adaptive execution broadcasts them when they are
small and falls back to a shuffle join when they are not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pmflow.functions import schemas
from pmflow.functions.columns import (
    PM25,
    READING_RANGE,
    first_nonzero,
    first_present,
    in_range,
    iso_utc_text,
    micros,
    parse_instant,
)
from pmflow.operators.ordered import running_sum
from pmflow.operators.refine import is_one_object
from pmflow.sources import pages as P

SOURCE_TAG = "aqfeed"
DEFAULT_LOCATION_CAP = 250
DEFAULT_SENSOR_CAP = 20
DEFAULT_PERIOD_DAYS = 365


def _newest_first_key() -> Column:
    return F.struct("fetched_at", "page_id")


def _current_record(
    items: DataFrame, id_col: Column, payload: dict[str, Column], extra: dict[str, Column] | None = None
) -> DataFrame:
    """One row per id: ``payload`` taken from the newest page listing it.

    ``extra`` adds further aggregates over all of the id's listings to the same
    single aggregation.
    """
    rec = F.struct(
        F.col("fetched_at").alias("_f"),
        F.col("page_id").alias("_p"),
        *[c.alias(k) for k, c in payload.items()],
    )
    more = [c.alias(k) for k, c in (extra or {}).items()]
    best = items.where(id_col.isNotNull()).groupBy(id_col.alias("id")).agg(F.max(rec).alias("r"), *more)
    return best.select("id", *[F.col(f"r.{k}").alias(k) for k in payload], *(extra or {}))


def admit_live(records: DataFrame, keep_zero: bool = False) -> DataFrame:
    """The live collector's admission rule: a time, and non-zero coordinates."""
    ok = F.col("ts").isNotNull() & (F.col("ts") != "") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    if not keep_zero:
        ok = ok & (F.col("lat") != 0) & (F.col("lon") != 0)
    return records.where(ok)


def normalize_latest(latest_pages: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Latest-value pages to admitted 9-field wire records."""
    items = P.latest_items(latest_pages)
    wire = items.select(
        F.lit(SOURCE_TAG).alias("source"),
        F.col("parameter_id").cast("int").alias("parameter_id"),
        F.col("item.sensorsId").alias("sensor_id"),
        F.col("item.locationsId").alias("location_id"),
        F.col("item.value").alias("value"),
        F.col("item.coordinates.latitude").alias("lat"),
        F.col("item.coordinates.longitude").alias("lon"),
        F.col("item.datetime.utc").alias("ts"),
        iso_utc_text("fetched_at").alias("ingested_at"),
    )
    return admit_live(wire, keep_zero)


def live_conditions(pages: DataFrame) -> DataFrame:
    """The newest valid live reading of each location and pollutant, and its age in hours at the last poll.

    Of readings of one time, the one fetched last counts. An invalid newer reading
    doesn't displace a valid one.
    """
    readings = normalize_latest(pages).withColumn("observed_at", parse_instant("ts"))
    readings = readings.where(F.col("location_id").isNotNull() & F.col("observed_at").isNotNull() & in_range("value", READING_RANGE))
    fetched = -micros(parse_instant("ingested_at"))
    order = F.struct((-micros("observed_at")).alias("k"), fetched.alias("f"), "sensor_id", "value", "lat", "lon", "observed_at")
    last_poll = pages.select(F.max("fetched_at")).scalar()
    return (
        readings.groupBy("location_id", "parameter_id")
        .agg(F.min(order).alias("r"))
        .select("location_id", "parameter_id", "r.sensor_id", "r.value", "r.lat", "r.lon", "r.observed_at")
        .withColumn("age_hours", (micros(last_poll) - micros("observed_at")) / 3_600_000_000)
    )


def sensor_records(sensor_pages: DataFrame) -> DataFrame:
    """Current record of every listed sensor: location ids, pollutant and coordinates."""
    items = P.sensor_items(sensor_pages)
    return _current_record(
        items,
        F.col("item.id"),
        {
            "locations_id": F.col("item.locations_id"),
            "location_id": F.col("item.location_id"),
            "page_location_id": F.col("page_location_id"),
            "parameter_id": F.col("item.parameter.id"),
            "coordinates": F.col("item.coordinates"),
        },
    ).withColumnRenamed("id", "sensor_id")


def location_records(location_pages: DataFrame) -> DataFrame:
    """Current record of every listed location, with listing counts and dates."""
    items = P.location_items(location_pages)
    current = _current_record(
        items,
        F.col("item.id"),
        {
            "name": F.col("item.name"),
            "country": F.col("item.country.code"),
            "coordinates": F.col("item.coordinates"),
            "sensors": F.col("item.sensors"),
        },
        {
            "listings": F.count(F.lit(1)),
            "first_listed": F.min("fetched_at"),
            "last_listed": F.max("fetched_at"),
        },
    )
    return current.withColumnRenamed("id", "location_id")


def location_registry(location_pages: DataFrame) -> DataFrame:
    """Location dimension: newest name, country, coordinates and sensor count."""
    rec = location_records(location_pages)
    return rec.select(
        "location_id",
        "name",
        "country",
        F.col("coordinates.latitude").alias("lat"),
        F.col("coordinates.longitude").alias("lon"),
        F.size("sensors").cast("int").alias("sensors"),
        "listings",
        "first_listed",
        "last_listed",
    ).withColumn("sensors", F.when(F.col("sensors") < 0, F.lit(None)).otherwise(F.col("sensors")))


def location_history(location_pages: DataFrame) -> DataFrame:
    """Every location's versions: periods of successive listings with the same name, country and position.

    The last version is open, with a null ``valid_to``. Of items that repeat an id
    on one page, the first counts.
    """
    state = F.struct(
        F.col("item.name").alias("name"),
        F.col("item.country.code").alias("country"),
        F.col("item.coordinates.latitude").alias("lat"),
        F.col("item.coordinates.longitude").alias("lon"),
    )
    listed = (
        P.location_items(location_pages, with_position=True)
        .where(F.col("item.id").isNotNull())
        .groupBy(F.col("item.id").alias("location_id"), "fetched_at", "page_id")
        .agg(F.min_by(state, "item_no").alias("state"))
    )
    in_order = Window.partitionBy("location_id").orderBy("fetched_at", "page_id")
    changed = (~F.col("state").eqNullSafe(F.lag("state").over(in_order))).cast("int")
    versions = (
        listed.withColumn("changed", changed)
        .withColumn("version", F.sum("changed").over(in_order).cast("int"))
        .groupBy("location_id", "version")
        .agg(F.first("state").alias("state"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("listings"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("location_id").orderBy("version"))
    return versions.select("location_id", "version", "state.*", "valid_from", following.alias("valid_to"), "listings")


def sensor_registry(sensor_pages: DataFrame) -> DataFrame:
    """Sensor dimension: location, pollutant and coordinates as last listed."""
    rec = sensor_records(sensor_pages)
    return rec.select(
        "sensor_id",
        F.coalesce("locations_id", "location_id", "page_location_id").alias("location_id"),
        "parameter_id",
        F.col("coordinates.latitude").alias("lat"),
        F.col("coordinates.longitude").alias("lon"),
    )


def period_bounds(
    start: dt.datetime | str | None = None, end: dt.datetime | str | None = None, days: int = DEFAULT_PERIOD_DAYS
) -> tuple[Column, Column]:
    """``[start, end)`` as columns: ``end`` defaults to now, ``start`` to ``end - days``."""
    end_c = F.current_timestamp() if end is None else F.lit(end).cast("timestamp")
    start_c = (end_c - F.make_dt_interval(F.lit(days))) if start is None else F.lit(start).cast("timestamp")
    return start_c, end_c


def normalize_backfill(
    measurement_pages: DataFrame,
    sensor_pages: DataFrame,
    location_pages: DataFrame,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
) -> DataFrame:
    """Measurement-history pages to 9-field wire records, no admission filter.

    The time is the first non-empty of ``datetime.utc``, ``datetime.local`` and
    ``date``; the location comes from the sensor's current record, and the
    coordinates from the sensor if it has any, else from its location.
    """
    items = P.measurement_items(measurement_pages)
    raw = items.select(
        "sensor_id",
        "fetched_at",
        F.col("item.parameters_id").alias("parameter_id"),
        F.col("item.value").alias("value"),
        first_present("item.datetime.utc", "item.datetime.local", "item.date").alias("ts"),
    )
    start_c, end_c = period_bounds(start, end)
    instant = parse_instant("ts")
    raw = raw.where((instant >= start_c) & (instant < end_c))

    sensors = sensor_records(sensor_pages).select(
        "sensor_id",
        first_nonzero("locations_id", "location_id").alias("sensor_location_id"),
        F.col("coordinates").alias("sensor_coordinates"),
    )
    locations = location_records(location_pages).select(
        F.col("location_id").alias("sensor_location_id"), F.col("coordinates").alias("location_coordinates")
    )
    with_sensor = raw.join(sensors, "sensor_id", "left")
    with_location = with_sensor.join(locations, "sensor_location_id", "left")
    coords = F.when(P.coordinates_present("sensor_coordinates"), F.col("sensor_coordinates")).otherwise(
        F.col("location_coordinates")
    )
    return with_location.select(
        F.lit(SOURCE_TAG).alias("source"),
        "parameter_id",
        "sensor_id",
        F.col("sensor_location_id").alias("location_id"),
        "value",
        coords.getField("latitude").alias("lat"),
        coords.getField("longitude").alias("lon"),
        "ts",
        iso_utc_text("fetched_at").alias("ingested_at"),
    )


def scope_locations(
    location_pages: DataFrame,
    parameter_id: int = PM25,
    country: str | None = None,
    bbox: tuple[float, float, float, float] | None = None,
    n: int = DEFAULT_LOCATION_CAP,
) -> DataFrame:
    """Locations a backfill covers: with a sensor of the pollutant, in scope, first ``n`` ids.

    ``bbox`` is ``(min_lon, min_lat, max_lon, max_lat)``, bounds included.
    """
    rec = location_records(location_pages)
    keep = F.exists("sensors", lambda s: s["parameter"]["id"] == F.lit(parameter_id))
    rows = rec.where(F.coalesce(keep, F.lit(False)))
    if country is not None:
        rows = rows.where(F.col("country") == country)
    lat = F.col("coordinates.latitude")
    lon = F.col("coordinates.longitude")
    if bbox is not None:
        min_lon, min_lat, max_lon, max_lat = bbox
        rows = rows.where(lat.between(min_lat, max_lat) & lon.between(min_lon, max_lon))
    return rows.select("location_id", "country", lat.alias("lat"), lon.alias("lon")).orderBy("location_id").limit(n)


def cap_sensors(sensor_pages: DataFrame, parameter_id: int = PM25, n: int = DEFAULT_SENSOR_CAP) -> DataFrame:
    """Per requested location, its newest listing's sensors of the pollutant, first ``n`` ids.

    The ranking window is partitioned by location and sees only that
    location's distinct sensors of one listing.
    """
    good = sensor_pages.where(F.col("status") == 200)
    parsed = good.where(is_one_object(F.col("body"))).select(
        "page_id",
        "location_id",
        "fetched_at",
        F.from_json("body", schemas.page_schema(schemas.SENSOR_ITEM)).alias("page"),
    )  # a newer listing counts even if it has no results
    newest = parsed.groupBy("location_id").agg(F.max(_newest_first_key()).alias("k")).select(
        "location_id", F.col("k.page_id").alias("page_id")
    )
    chosen = parsed.join(newest, ["location_id", "page_id"], "left_semi")
    sensors = (
        chosen.select("location_id", F.explode("page.results").alias("s"))
        .where(F.col("s.parameter.id") == parameter_id)
        .select("location_id", F.col("s.id").alias("sensor_id"))
        .where(F.col("sensor_id").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("location_id").orderBy("sensor_id")
    ranked = sensors.withColumn("sensor_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("sensor_rank") <= n)


def sensors_in_scope(
    sensor_pages: DataFrame,
    location_pages: DataFrame,
    parameter_id: int = PM25,
    country: str | None = None,
    bbox: tuple[float, float, float, float] | None = None,
    location_cap: int = DEFAULT_LOCATION_CAP,
    sensor_cap: int = DEFAULT_SENSOR_CAP,
) -> DataFrame:
    """The sensors a backfill pulls: the capped ones of each location in scope, ``location_cap * sensor_cap`` at most."""
    locations = scope_locations(location_pages, parameter_id, country, bbox, location_cap).select("location_id")
    sensors = cap_sensors(sensor_pages, parameter_id, sensor_cap).join(locations, "location_id", "left_semi")
    return sensors.select("sensor_id").distinct()


def collect_backfill(
    measurement_pages: DataFrame,
    sensor_pages: DataFrame,
    location_pages: DataFrame,
    parameter_id: int = PM25,
    country: str | None = None,
    bbox: tuple[float, float, float, float] | None = None,
    location_cap: int = DEFAULT_LOCATION_CAP,
    sensor_cap: int = DEFAULT_SENSOR_CAP,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
) -> DataFrame:
    """The whole backfill: scoped locations, their capped sensors, those sensors' records.

    The sensor list holds at most ``location_cap * sensor_cap`` rows, so it is
    broadcast to the semi join.
    """
    sensors = sensors_in_scope(sensor_pages, location_pages, parameter_id, country, bbox, location_cap, sensor_cap)
    records = normalize_backfill(measurement_pages, sensor_pages, location_pages, start, end)
    return records.join(F.broadcast(sensors), "sensor_id", "left_semi").select(
        *schemas.WIRE_FIELDS
    )


def ingest_summary(records: DataFrame) -> DataFrame:
    """Per location: sensors with rows, rows, running total in id order, grand total.

    The running total is computed over quantile ranges of location ids (see
    :mod:`pmflow.operators.ordered`), so no single task sees every location.
    """
    per_location = (
        records.where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.count_distinct("sensor_id").alias("sensors"), F.count(F.lit(1)).alias("rows"))
    )
    grand_total = per_location.select(F.sum("rows")).scalar()
    running = running_sum(per_location, "location_id", "rows", "cumulative_rows")
    return running.select("location_id", "sensors", "rows", "cumulative_rows", grand_total.alias("grand_total"))


def sensor_gaps(measurement_pages: DataFrame) -> DataFrame:
    """Per requested sensor: first and last hour with data, hours present and missing."""
    items = P.measurement_items(measurement_pages)
    hours = (
        items.select(
            "sensor_id",
            F.date_trunc(
                "hour", parse_instant(first_present("item.datetime.utc", "item.datetime.local", "item.date"))
            ).alias("hour"),
        )
        .where(F.col("hour").isNotNull() & F.col("sensor_id").isNotNull())
        .distinct()
    )
    per_sensor = hours.groupBy("sensor_id").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count(F.lit(1)).alias("hours_present")
    )
    span = (F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600 + 1
    return per_sensor.withColumn("hours_missing", (span - F.col("hours_present")).cast("bigint"))


def merge_feeds(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """One feed of wire records from both producers, repeats kept."""
    return live.select(*schemas.WIRE_FIELDS).unionByName(backfill.select(*schemas.WIRE_FIELDS))


def live_staleness(latest_pages: DataFrame) -> DataFrame:
    """Per sensor in the live feed: polls, distinct readings and how stale the last one is.

    Every item of every good page counts (no admission filter): ``polls`` is the
    number of pages listing the sensor, ``readings`` the distinct reading times
    among them, ``repeated_polls`` the polls that brought no new reading time,
    and ``stale_hours`` the gap between the sensor's last poll and its newest
    reading time.
    """
    items = P.latest_items(latest_pages).select(
        "page_id",
        "fetched_at",
        F.col("item.sensorsId").alias("sensor_id"),
        parse_instant(F.col("item.datetime.utc")).alias("reading_ts"),
    )
    per_sensor = (
        items.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count_distinct("page_id").alias("polls"),
            F.count_distinct("reading_ts").alias("readings"),
            F.max("reading_ts").alias("last_reading"),
            F.max("fetched_at").alias("last_polled"),
        )
    )
    gap = (F.unix_micros("last_polled") - F.unix_micros("last_reading")) / F.lit(3_600_000_000.0)
    return per_sensor.select(
        "sensor_id",
        "polls",
        "readings",
        (F.col("polls") - F.col("readings")).alias("repeated_polls"),
        "last_reading",
        "last_polled",
        gap.alias("stale_hours"),
    )
