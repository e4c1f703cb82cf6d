"""Column expressions shared by the operators.

Every function returns a native Spark ``Column`` so that whole-stage code
generation covers it; nothing here calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Health limits for a daily PM2.5 mean in µg/m³: WHO guideline and US EPA standard.
WHO_LIMIT = 15.0
EPA_LIMIT = 35.0

# PM2.5 category bands: a value below each upper bound takes its label;
# anything at or above the last bound is Hazardous.
CATEGORY_BANDS = (
    (12.0, "Good"),
    (35.5, "Moderate"),
    (55.5, "USG"),
    (150.5, "Unhealthy"),
    (250.5, "Very Unhealthy"),
)
TOP_CATEGORY = "Hazardous"

# Plausible range of one reading and of a window mean, bounds included.
READING_RANGE = (0.0, 1000.0)
WINDOW_MEAN_RANGE = (0.0, 500.0)

PM25 = 2

# ISO-8601 text written for ingestion times: microseconds and a +00:00 offset.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
# Timestamps inside CSV exports carry their UTC offset, as 2025-01-01 00:15:00+00:00.
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssxxx"


# A date, or a date and time of day with an optional fraction and offset.
ISO_INSTANT = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?)?\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: str | Column) -> Column:
    """ISO-8601 text (``Z`` or ``±hh:mm``, optional fraction, or a bare date
    meaning midnight UTC) to a timestamp; junk, partial dates,
    times without a date and empty text give null.

    Needs the session time zone set to UTC so that a bare date is midnight UTC.
    """
    text = col_of(c)
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def utc_date(c: str | Column) -> Column:
    """Calendar day of an instant in UTC (the session zone)."""
    return F.to_date(col_of(c))


def iso_utc_text(c: str | Column) -> Column:
    """Instant to ISO text such as ``2026-02-05T00:00:04.128620+00:00``."""
    return F.date_format(col_of(c), ISO_UTC_FORMAT)


def in_range(c: str | Column, bounds: tuple[float, float]) -> Column:
    """True for a number within ``bounds`` inclusive; null and NaN give false."""
    x = col_of(c)
    lo, hi = bounds
    return F.coalesce(x.between(lo, hi) & ~F.isnan(x), F.lit(False))


def is_valid_reading(
    value: str | Column = "value",
    lat: str | Column = "lat",
    lon: str | Column = "lon",
    ts: str | Column = "ts_ts",
) -> Column:
    """A reading silver keeps: coordinates and time present, value in range."""
    return (
        col_of(lat).isNotNull()
        & col_of(lon).isNotNull()
        & col_of(ts).isNotNull()
        & in_range(value, READING_RANGE)
    )


def aqi_category(c: str | Column) -> Column:
    """PM2.5 category label; null or NaN gives null."""
    x = col_of(c)
    expr = F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
    for bound, label in CATEGORY_BANDS:
        expr = expr.when(x < bound, F.lit(label))
    return expr.otherwise(F.lit(TOP_CATEGORY))


def exceeds(c: str | Column, limit: float) -> Column:
    """1 when strictly above ``limit``, else 0 (null counts as 0)."""
    return F.coalesce((col_of(c) > limit).cast("int"), F.lit(0))


def weekday_name(c: str | Column) -> Column:
    """Full English weekday name, such as ``Monday``."""
    return F.date_format(col_of(c), "EEEE")


def weekday_index(c: str | Column) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(col_of(c))


def week_start(c: str | Column) -> Column:
    """The Sunday on or before a date."""
    d = F.to_date(col_of(c))
    return F.date_sub(d, F.dayofweek(d) - 1)


def first_present(*cols: str | Column) -> Column:
    """First value that is neither null nor empty text."""
    return F.coalesce(*[F.nullif(col_of(c), F.lit("")) for c in cols])


def first_nonzero(*cols: str | Column) -> Column:
    """First id that is neither null nor 0."""
    return F.coalesce(*[F.nullif(col_of(c), F.lit(0)) for c in cols])


def json_number(value: Column) -> Column:
    """A JSON value as a double, NaN and infinities included; null unless it is a number."""
    number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(number, F.try_variant_get(value, "$", "double"))


def json_text(value: Column) -> Column:
    """A JSON value as text; null unless it is a string."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def encode_wire_json(*fields: str, numbers: tuple[str, ...] = ("value", "lat", "lon")) -> Column:
    """One JSON object per row with the given fields in order, nulls written out.

    NaN and infinities in ``numbers``, the fields with fractions, are written as bare
    words, which JSON readers take for numbers, and not as text.
    """
    text = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    quoted = f'"({"|".join(numbers)})":"(NaN|-?Infinity)"'  # never inside a text, where quotes are escaped
    return F.regexp_replace(text, quoted, '"$1":$2')


def micros(c: str | Column) -> Column:
    return F.unix_micros(col_of(c))
