"""Bronze to silver: parse messages, add event times, validate and deduplicate.

Deduplication keeps, per key, the row that comes first in a total order: the
newest ingestion time first (a null ingestion time loses), then the smallest
value of each tie column, nulls first. It is a ``row_number() = 1`` window,
which Spark plans as a group limit on both sides of the shuffle: a key that is
delivered millions of times (or a hot location) is cut to one row per task
before it moves, so it never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pmflow.functions import schemas
from pmflow.functions.columns import is_valid_reading, json_number, json_text, parse_instant, utc_date

# Tie order after the ingestion time, for the default (location, time) key.
SILVER_TIE_ORDER = ("sensor_id", "value", "lat", "lon", "parameter_id", "ts", "ingested_at", "source")
SILVER_KEY = ("location_id", "ts_ts")

# Sensor-keyed variant: groups are readings of one sensor and pollutant.
SENSOR_KEY = ("location_id", "sensor_id", "parameter_id", "ts_ts")
SENSOR_TIE_ORDER = ("value", "lat", "lon", "ts", "ingested_at", "source")

REJECT_REASONS = ("missing_coordinates", "bad_time", "out_of_range", "superseded")


#: Names and texts in single quotes are no JSON.
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def is_one_object(payload: Column) -> Column:
    """Whether a text is exactly one complete JSON object, never null.

    The text is parsed as the first member of an array that a known object ends:
    text after the object, further objects or a stray bracket change what the
    array holds or make it unreadable.
    """
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"end":"of array"}]'))
    members = F.from_json(wrapped, "array<struct<end:string>>", STRICT)
    closed = (F.size(members) == 2) & (F.element_at(members, -1)["end"] == "of array")
    # Spark also reads these spellings of infinity, which are no JSON. Within texts they are fine.
    outside = F.regexp_replace(payload, r'"(?:[^"\\]|\\.)*+"', '""')
    signed = payload.rlike(r"[+-]INF|\+Infinity") & outside.rlike(r"[+-]INF|\+Infinity")
    return F.coalesce(payload.rlike(r"^\s*\{[\s\S]*\}\s*$") & closed & ~signed, F.lit(False))


def parse_messages(records: DataFrame, value_col: str = "msg_value", keep: Sequence[str] = ()) -> DataFrame:
    """Topic records to the nine typed wire fields, after the columns of the record named in ``keep``.

    A payload that is not one JSON object gives an all-null row; a missing key
    or a field of the wrong JSON type is null while the others keep their values;
    ``NaN`` and ``Infinity`` are accepted as numbers.
    """
    payload = F.col(value_col).cast("string")
    typed = {"double": json_number, "string": json_text}  # these would also read values of other types
    wanted = [(f.name, f.dataType.simpleString()) for f in schemas.WIRE_SCHEMA.fields]
    schema = ", ".join(f"{name} {'variant' if kind in typed else kind}" for name, kind in wanted)
    parsed = F.when(is_one_object(payload), F.from_json(payload, schema, STRICT))
    return records.select(*keep, parsed.alias("r")).select(
        *keep,
        *[typed.get(kind, lambda c: c)(F.col(f"r.{name}")).alias(name) for name, kind in wanted],
    )


def add_event_time(df: DataFrame) -> DataFrame:
    """Add ``ts_ts``, ``ingested_at_ts`` and ``event_date`` (UTC date of ``ts_ts``)."""
    return df.withColumns(
        {
            "ts_ts": parse_instant("ts"),
            "ingested_at_ts": parse_instant("ingested_at"),
        }
    ).withColumn("event_date", utc_date("ts_ts"))


def resolve_event_time(df: DataFrame) -> DataFrame:
    """Use ``ts_ts`` when the layer has it, else parse it from ``ts``.

    A test of the schema, made once when the plan is built, not a per-row fallback.
    """
    if "ts_ts" in df.columns:
        return df
    return df.withColumn("ts_ts", parse_instant("ts"))


def only_parameter(df: DataFrame, parameter_id: int) -> DataFrame:
    """Keep one pollutant; rows with a null pollutant id fall out."""
    return df.where(F.col("parameter_id") == parameter_id)


def valid_readings(bronze: DataFrame) -> DataFrame:
    """Rows silver may keep: coordinates and time present, value in [0, 1000]."""
    return bronze.where(is_valid_reading())


def dedup_order(tie_order: Sequence[str], extra: Sequence[str] = ()) -> list[Column]:
    """Newest ingestion first (null last), then each tie column ascending, nulls first."""
    return (
        [F.desc_nulls_last("ingested_at_ts")]
        + [F.asc_nulls_first(c) for c in tie_order]
        + [F.asc_nulls_first(c) for c in extra]
    )


def dedupe_latest(
    df: DataFrame,
    keys: Sequence[str] = SILVER_KEY,
    tie_order: Sequence[str] = SILVER_TIE_ORDER,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the last-ingested delivery, ties by ``tie_order``.

    ``carry`` names extra columns that break any remaining tie, last. Null key
    parts form their own groups. Spark turns the ``row_number() = 1`` filter
    into a group limit applied on both sides of the shuffle, so repeated
    deliveries and hot keys shrink to one row per task before they move.
    """
    w = Window.partitionBy(*keys).orderBy(*dedup_order(tie_order, carry))
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def _silver_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date("ts_ts")).select(*schemas.BRONZE_FIELDS)


def silver(bronze: DataFrame) -> DataFrame:
    """Clean and deduplicate bronze: validity first, then one row per location and time."""
    return _silver_columns(dedupe_latest(valid_readings(bronze)))


def silver_sensor_keyed(bronze: DataFrame) -> DataFrame:
    """Silver keyed on location, sensor, pollutant and time."""
    return _silver_columns(dedupe_latest(valid_readings(bronze), SENSOR_KEY, SENSOR_TIE_ORDER))


def silver_kept_by_bronze_date(bronze: DataFrame) -> DataFrame:
    """Silver winners with the event_date their bronze row carried (``bronze_event_date``)."""
    renamed = valid_readings(bronze).withColumnRenamed("event_date", "bronze_event_date")
    return dedupe_latest(renamed, carry=["bronze_event_date"])


def reject_reason() -> Column:
    """First silver rule a bronze row fails, or null for a valid row."""
    return (
        F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("missing_coordinates"))
        .when(F.col("ts_ts").isNull(), F.lit("bad_time"))
        .when(~is_valid_reading(), F.lit("out_of_range"))
    )


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Every bronze row silver does not keep, with the first reason it failed.

    Invalid rows pass straight through. Valid rows are first collapsed to their
    distinct variants with a copy count (a map-side combined aggregate), so a
    group of copies costs one row in the shuffle; per key the first variant in
    deduplication order is the kept one, and its extra copies plus every other
    variant are rejected as superseded.
    """
    reasoned = bronze.withColumn("reason", reject_reason())
    invalid = reasoned.where(F.col("reason").isNotNull())

    variants = (
        reasoned.where(F.col("reason").isNull())
        .groupBy(*schemas.BRONZE_FIELDS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    w = Window.partitionBy(*SILVER_KEY).orderBy(*dedup_order(SILVER_TIE_ORDER, ["event_date"]))
    ranked = variants.withColumn("_rank", F.row_number().over(w))
    losing = ranked.withColumn(
        "_lost", F.when(F.col("_rank") == 1, F.col("_copies") - 1).otherwise(F.col("_copies"))
    ).where(F.col("_lost") > 0)
    return invalid.select(*schemas.BRONZE_FIELDS, "reason").unionByName(
        expand_copies(losing, "_lost").withColumn("reason", F.lit("superseded"))
    )


COPY_CHUNK = 10_000


def expand_copies(df: DataFrame, count_col: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, in bounded pieces.

    A row first becomes one row per chunk of at most ``chunk`` copies; the
    chunks are spread over tasks and only then expanded, so a group of copies
    as large as a third of the input neither builds one huge array nor lands
    in one task.
    """
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("long"))))
    sized = chunks.withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    spread = sized.repartition(*SILVER_KEY, "_chunk")
    copies = spread.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_size").cast("int"))))
    return copies.select(*schemas.BRONZE_FIELDS)
