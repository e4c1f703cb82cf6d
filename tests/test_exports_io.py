"""CSV exports round-trip exactly, including edge values."""

import datetime as dt
import math

from pmflow.functions import schemas
from pmflow.plans import common as C
from pmflow.sources import exports as csv
from pmflow.sources.storage import work_dir


def test_map_export_round_trip_with_edge_rows(spark):
    rows = [
        (1, 27.1, 79.4, dt.datetime(2026, 2, 8, 1, 10, 0, 145000), 12.0, dt.datetime(2026, 2, 8, 1, 0), "Moderate"),
        (2, -0.0, 0.0, dt.datetime(2026, 2, 8, 1, 15), None, None, None),
        (3, 1.5, 2.5, dt.datetime(2026, 2, 8, 1, 15, 0, 1), math.nan, dt.datetime(2026, 2, 8), "a, \"quoted\" label"),
    ]
    df = spark.createDataFrame(rows, schemas.EXPORT_SCHEMAS["latest_map"])
    back = C.write_read_export(df, work_dir(spark, "map-export-test"), "latest_map").collect()
    assert len(back) == 3
    for want, got in zip(rows, back):
        for a, b in zip(want, got):
            if isinstance(a, float) and math.isnan(a):
                assert math.isnan(b)
            else:
                assert a == b


def test_written_timestamps_carry_the_utc_offset(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 15),)], "t timestamp")
    out = work_dir(spark, "offset-test")
    csv.write_csv(C.export_text(df), out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert [v for v in lines if v != "t"] == ["2025-01-01 00:15:00+00:00"]
    assert "t" in lines
