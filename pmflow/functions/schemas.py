"""Explicit schemas of every table the pipeline reads or writes.

Nothing is inferred at run time: messages, landed API pages and CSV exports
are all parsed against the structures below, so a malformed record becomes
nulls instead of a schema change.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of one reading as it travels on the topic, in wire order.
WIRE_FIELDS = (
    "source",
    "parameter_id",
    "sensor_id",
    "location_id",
    "value",
    "lat",
    "lon",
    "ts",
    "ingested_at",
)

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("parameter_id", T.IntegerType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("ts", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
    ]
)

# Bronze and silver: the wire fields, then the parsed times and the partition date.
TIME_FIELDS = ("ts_ts", "ingested_at_ts", "event_date")
BRONZE_FIELDS = WIRE_FIELDS + TIME_FIELDS

BRONZE_SCHEMA = T.StructType(
    list(WIRE_SCHEMA.fields)
    + [
        T.StructField("ts_ts", T.TimestampType()),
        T.StructField("ingested_at_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Raw records of the readings topic, as the broker holds them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

GOLD_FIELDS = ("event_date", "location_id", "window_start", "window_end", "pm25_avg", "samples")
GOLD_ALL_PARAMS_FIELDS = ("location_id", "window_start", "window_end", "pm25_avg", "samples")

SERVING_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType(), nullable=False),
        T.StructField("window_start", T.TimestampType(), nullable=False),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("pm25_avg", T.DoubleType()),
        T.StructField("samples", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
SERVING_KEY = ("location_id", "window_start")

# --- Landed API pages ------------------------------------------------------

COORDINATES = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

ITEM_TIME = T.StructType([T.StructField("utc", T.StringType()), T.StructField("local", T.StringType())])

LATEST_ITEM = T.StructType(
    [
        T.StructField("datetime", ITEM_TIME),
        T.StructField("value", T.VariantType()),
        T.StructField("coordinates", COORDINATES),
        T.StructField("sensorsId", T.LongType()),
        T.StructField("locationsId", T.LongType()),
    ]
)

PARAMETER = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("displayName", T.StringType()),
    ]
)

SENSOR_ITEM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("parameter", PARAMETER),
        T.StructField("locations_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("coordinates", COORDINATES),
    ]
)

LOCATION_ITEM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("country", T.StructType([T.StructField("code", T.StringType())])),
        T.StructField("coordinates", COORDINATES),
        T.StructField("isMobile", T.BooleanType()),
        T.StructField("sensors", T.ArrayType(SENSOR_ITEM)),
        T.StructField("datetimeLast", T.StructType([T.StructField("utc", T.StringType())])),
    ]
)

MEASUREMENT_ITEM = T.StructType(
    [
        T.StructField("value", T.VariantType()),
        T.StructField("parameters_id", T.IntegerType()),
        T.StructField("datetime", ITEM_TIME),
        T.StructField("date", T.StringType()),
    ]
)


def page_schema(item: T.StructType) -> T.StructType:
    """Body of one API page: a ``results`` array of ``item`` objects."""
    return T.StructType([T.StructField("results", T.ArrayType(item))])


# --- CSV exports -------------------------------------------------------------

EXPORT_SCHEMAS = {
    "ts_15min": T.StructType(
        [
            T.StructField("location_id", T.LongType()),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("pm25_avg", T.DoubleType()),
            T.StructField("samples", T.LongType()),
            T.StructField("category", T.StringType()),
            T.StructField("hour", T.IntegerType()),
            T.StructField("dow", T.StringType()),
            T.StructField("date", T.DateType()),
        ]
    ),
    "daily": T.StructType(
        [
            T.StructField("location_id", T.LongType()),
            T.StructField("date", T.DateType()),
            T.StructField("pm25_daily_avg", T.DoubleType()),
            T.StructField("intervals", T.LongType()),
            T.StructField("exceed_epa_35", T.IntegerType()),
            T.StructField("exceed_who_15", T.IntegerType()),
        ]
    ),
    "latest_map": T.StructType(
        [
            T.StructField("location_id", T.LongType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("last_seen", T.TimestampType()),
            T.StructField("pm25_avg", T.DoubleType()),
            T.StructField("latest_window", T.TimestampType()),
            T.StructField("category", T.StringType()),
        ]
    ),
    "exceedance_30d": T.StructType(
        [
            T.StructField("location_id", T.LongType()),
            T.StructField("who_exceed_days", T.LongType()),
            T.StructField("epa_exceed_days", T.LongType()),
            T.StructField("avg_pm25", T.DoubleType()),
            T.StructField("days", T.LongType()),
        ]
    ),
    "snapshot": T.StructType(
        [
            T.StructField("event_date", T.DateType()),
            T.StructField("location_id", T.LongType()),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("pm25_avg", T.DoubleType()),
            T.StructField("samples", T.LongType()),
        ]
    ),
}
