"""Column expressions at their boundaries."""

import datetime as dt
import math

import pytest

from pmflow.functions import columns as C


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr("x").alias("y")).first()["y"]


@pytest.mark.parametrize(
    "value,label",
    [
        (11.999, "Good"),
        (12.0, "Moderate"),
        (35.49, "Moderate"),
        (35.5, "USG"),
        (55.49, "USG"),
        (55.5, "Unhealthy"),
        (150.49, "Unhealthy"),
        (150.5, "Very Unhealthy"),
        (250.49, "Very Unhealthy"),
        (250.5, "Hazardous"),
        (None, None),
        (math.nan, None),
    ],
)
def test_category_bands(spark, value, label):
    assert one(spark, C.aqi_category, value, "double") == label


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-03-01T00:00:00Z", dt.datetime(2025, 3, 1)),
        ("2025-03-01T09:00:00+05:30", dt.datetime(2025, 3, 1, 3, 30)),
        ("2025-03-01T00:00:00.145000Z", dt.datetime(2025, 3, 1, 0, 0, 0, 145000)),
        ("2025-03-01T00:00:00-05:00", dt.datetime(2025, 3, 1, 5)),
        ("2025-04-22", dt.datetime(2025, 4, 22)),
        ("", None),
        ("N/A", None),
        ("2025-02-30T10:00:00Z", None),
        ("2025-06-01T25:61:00Z", None),
        (None, None),
    ],
)
def test_parse_instant(spark, text, expected):
    assert one(spark, C.parse_instant, text, "string") == expected


def test_exceeds_is_strict(spark):
    assert one(spark, lambda c: C.exceeds(c, 35.0), 35.0, "double") == 0
    assert one(spark, lambda c: C.exceeds(c, 35.0), 35.0001, "double") == 1
    assert one(spark, lambda c: C.exceeds(c, 15.0), None, "double") == 0


def test_week_start_and_weekday(spark):
    saturday = dt.date(2025, 3, 1)
    assert one(spark, C.week_start, saturday, "date") == dt.date(2025, 2, 23)
    assert one(spark, C.week_start, dt.date(2025, 3, 2), "date") == dt.date(2025, 3, 2)
    assert one(spark, C.weekday_name, saturday, "date") == "Saturday"
    assert one(spark, C.weekday_index, saturday, "date") == 7


def test_in_range_rejects_nan_and_null(spark):
    bounds = (0.0, 1000.0)
    assert one(spark, lambda c: C.in_range(c, bounds), 1000.0, "double") is True
    assert one(spark, lambda c: C.in_range(c, bounds), 0.0, "double") is True
    assert one(spark, lambda c: C.in_range(c, bounds), math.nan, "double") is False
    assert one(spark, lambda c: C.in_range(c, bounds), None, "double") is False


def test_first_present_skips_empty_text(spark):
    df = spark.createDataFrame([(None, "", "2025-01-01"), ("", "b", None)], "a string, b string, c string")
    got = [r[0] for r in df.select(C.first_present("a", "b", "c")).collect()]
    assert got == ["2025-01-01", "b"]
