"""Silver to gold: tumbling-window means per location.

Windows are half-open ``[start, start + width)``, aligned to the Unix epoch in
UTC, and only windows holding readings appear. The aggregate is a plain
hash aggregate: partial sums and counts are combined per task before the
shuffle, so a hot location costs one row per window per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmflow.functions.columns import PM25, is_valid_reading, utc_date
from pmflow.operators.refine import only_parameter, resolve_event_time

DEFAULT_WIDTH = "15 minutes"


def gold_windows(
    silver: DataFrame,
    width: str = DEFAULT_WIDTH,
    parameter_id: int | None = PM25,
) -> DataFrame:
    """Mean and count of readings per location and window.

    With ``parameter_id`` set (PM2.5 by default) only valid readings of that
    pollutant count and the result carries ``event_date`` (UTC date of the
    window start). With ``parameter_id=None`` every silver row counts,
    pollutants mixed, and ``event_date`` is left out.
    """
    rows = resolve_event_time(silver)
    if parameter_id is not None:
        rows = only_parameter(rows, parameter_id).where(is_valid_reading())
    agg = rows.groupBy("location_id", F.window("ts_ts", width).alias("w")).agg(
        F.avg("value").alias("pm25_avg"), F.count(F.lit(1)).alias("samples")
    )
    out = agg.select(
        "location_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "pm25_avg",
        "samples",
    )
    if parameter_id is None:
        return out
    return out.select(utc_date("window_start").alias("event_date"), *out.columns)
