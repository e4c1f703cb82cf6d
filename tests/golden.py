"""Small hand-made bronze rows with known results, covering the boundary cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pmflow.functions import schemas


def t(month: int, day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, month, day, hour, minute, tzinfo=dt.timezone.utc)


# (location, parameter, sensor, value, ts, ingested_at): lat and lon equal the
# location id except in row 13, whose lat is null.
ROWS = [
    (1, 2, 10, 10.0, t(3, 1, 0, 0), t(3, 1, 0, 1)),  # superseded by the next row
    (1, 2, 10, 20.0, t(3, 1, 0, 0), t(3, 1, 0, 2)),  # last valid delivery
    (1, 2, 10, -5.0, t(3, 1, 0, 0), t(3, 1, 0, 3)),  # invalid, so it cannot displace row 2
    (1, 2, 10, 40.0, t(3, 1, 0, 14), t(3, 1, 0, 15)),  # same window as row 2
    (1, 2, 10, 0.0, t(3, 1, 0, 15), t(3, 1, 0, 16)),  # next window; lower bound of the range
    (1, 2, 10, 35.5, t(3, 2, 12, 0), t(3, 2, 12, 1)),  # 24 hours before the newest window
    (1, 2, 10, 12.0, t(3, 3, 12, 0), t(3, 3, 12, 1)),  # the newest window
    (2, 2, 20, 1000.0, t(3, 3, 11, 0), t(3, 3, 11, 1)),  # in gold, above the plausible mean
    (2, 2, 20, 35.0, t(3, 1, 6, 0), t(3, 1, 6, 1)),  # exactly 35 is not an EPA exceedance
    (2, 2, 20, 1000.1, t(3, 3, 11, 30), t(3, 3, 11, 31)),  # out of range
    (3, 2, 30, 8.0, t(3, 3, 10, 0), t(3, 3, 10, 1)),  # displaced by another pollutant
    (3, 1, 31, 80.0, t(3, 3, 10, 0), t(3, 3, 10, 2)),  # the other pollutant, ingested later
    (4, 2, 40, 9.0, t(3, 3, 10, 0), t(3, 3, 10, 1)),  # null latitude
    (4, 2, 40, None, t(3, 3, 10, 0), t(3, 3, 10, 1)),  # null value
]


def bronze(spark: SparkSession) -> DataFrame:
    rows = []
    for i, (loc, par, sen, val, ts, ing) in enumerate(ROWS, start=1):
        lat = None if i == 13 else float(loc)
        rows.append(
            (
                "test",
                par,
                sen,
                loc,
                val,
                lat,
                float(loc),
                ts.strftime("%Y-%m-%dT%H:%M:%SZ"),
                ing.strftime("%Y-%m-%dT%H:%M:%S.000000+00:00"),
                ts,
                ing,
                ts.date(),
            )
        )
    return spark.createDataFrame(rows, schemas.BRONZE_SCHEMA)
