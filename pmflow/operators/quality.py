"""Data-quality reports over the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmflow.functions import schemas
from pmflow.functions.columns import is_valid_reading, micros
from pmflow.operators.refine import STRICT, is_one_object, parse_messages, silver_kept_by_bronze_date

MICROS_PER_HOUR = 3_600_000_000
WINDOWS_PER_DAY = 96


def bronze_quality_report(bronze: DataFrame) -> DataFrame:
    """Per bronze event date: rows, rows failing each silver rule, and rows kept.

    Rule failures are counted in one pass over bronze. ``kept`` counts silver
    winners by their bronze date, and ``superseded`` is the rest of the valid
    rows of that date, so no row-level reject list is materialised.
    """
    coords_missing = F.col("lat").isNull() | F.col("lon").isNull()
    time_missing = ~coords_missing & F.col("ts_ts").isNull()
    valid = is_valid_reading()
    counts = bronze.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(coords_missing).alias("missing_coordinates"),
        F.count_if(time_missing).alias("bad_time"),
        F.count_if(~coords_missing & ~time_missing & ~valid).alias("out_of_range"),
        F.count_if(valid).alias("_valid"),
    )
    kept = (
        silver_kept_by_bronze_date(bronze)
        .groupBy(F.col("bronze_event_date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    joined = counts.join(kept, counts["event_date"].eqNullSafe(kept["event_date"]), "left").select(
        counts["*"], F.coalesce(kept["kept"], F.lit(0)).alias("kept")
    )
    return joined.select(
        "event_date",
        "rows",
        "missing_coordinates",
        "bad_time",
        "out_of_range",
        (F.col("_valid") - F.col("kept")).alias("superseded"),
        "kept",
    )


def duplicate_delivery_stats(bronze: DataFrame) -> DataFrame:
    """Per location: valid rows, readings, readings delivered twice, and conflicts.

    Two aggregation levels: per (location, time) first, which spreads a hot
    location over many keys, then per location over those small rows.
    """
    per_reading = (
        bronze.where(is_valid_reading() & F.col("location_id").isNotNull())
        .groupBy("location_id", "ts_ts")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
    )
    return per_reading.groupBy("location_id").agg(
        F.sum("n").alias("valid_rows"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("n") > 1).alias("redelivered"),
        F.count_if(F.col("lo") != F.col("hi")).alias("conflicting"),
    )


def late_readings_by_date(bronze: DataFrame) -> DataFrame:
    """Per event date: rows, rows more than a day late, early rows and worst delay."""
    timed = bronze.where(F.col("ts_ts").isNotNull() & F.col("ingested_at_ts").isNotNull())
    delay = micros("ingested_at_ts") - micros("ts_ts")
    return timed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 24 * MICROS_PER_HOUR).alias("late_rows"),
        F.count_if(delay < 0).alias("early_rows"),
        (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def location_daily_coverage(gold: DataFrame) -> DataFrame:
    """Per location and day: filled windows, readings, and the share of 96 windows."""
    return (
        gold.where(F.col("location_id").isNotNull())
        .groupBy("location_id", "event_date")
        .agg(F.count(F.lit(1)).alias("windows"), F.sum("samples").alias("samples"))
        .withColumn("coverage", F.col("windows") / F.lit(float(WINDOWS_PER_DAY)))
    )


def approx_active_locations_daily(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting locations per day (HyperLogLog++, relative error ``rsd``)."""
    return (
        silver.where(F.col("location_id").isNotNull())
        .groupBy("event_date")
        .agg(F.approx_count_distinct("location_id", rsd).cast("double").alias("locations_estimate"))
    )


def partition_counts(bronze: DataFrame) -> DataFrame:
    """Rows per event-date partition, the null date included."""
    return bronze.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def message_parse_errors(records: DataFrame) -> DataFrame:
    """Topic records whose payload is not exactly one JSON object, with their position.

    Mistyped, missing or extra keys inside an object are not errors.
    """
    checked = records.select("kafka_partition", "kafka_offset", "kafka_ts", F.col("msg_value").cast("string").alias("payload"))
    return checked.where(~is_one_object(F.col("payload")))


REPEATED_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true", "spark.sql.mapKeyDedupPolicy": "LAST_WIN"}


def schema_drift(records: DataFrame) -> DataFrame:
    """Per field and type of value: the messages that carry it, since when and until when, and the values bronze loses.

    Fields are the top-level keys of payloads that are one JSON object, compared
    exactly. ``lost`` counts values other than null that the parsed row lacks,
    because the field is unknown or of another type. Of a repeated key the last
    value counts, which takes the session settings ``REPEATED_KEYS`` while this runs.
    """
    fields = [f.name for f in schemas.WIRE_SCHEMA.fields]
    objects = records.select(F.col("msg_value").cast("string").alias("payload"), "kafka_ts").where(is_one_object(F.col("payload")))
    rows = parse_messages(objects, "payload", keep=("payload", "kafka_ts"))
    kept = F.array_compact(F.array(*[F.when(F.col(f).isNotNull(), F.lit(f)) for f in fields]))
    members = F.map_from_entries(F.map_entries(F.from_json("payload", "map<string,variant>", STRICT)))
    found = rows.select("kafka_ts", kept.alias("kept"), F.explode(members).alias("field", "value"))
    schema = F.schema_of_variant("value")
    kind = F.when(schema.isNull() | (schema == "VOID"), "null").when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean")
    kind = kind.when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array").otherwise("number")
    typed = found.select("field", kind.alias("value_type"), "kafka_ts", F.array_contains("kept", F.col("field")).alias("reached"))
    return typed.groupBy("field", "value_type").agg(
        F.count("*").alias("records"),
        F.min("kafka_ts").alias("first_seen"),
        F.max("kafka_ts").alias("last_seen"),
        F.count_if(~F.col("reached") & (F.col("value_type") != "null")).alias("lost"),
    )
