"""Positions, neighbours and percentiles against plain Python. All locations and readings are made up for these tests."""

import datetime as dt
import random
from math import asin, cos, radians, sin, sqrt

import pytest

from pmflow.operators import percentiles


def km(a, b):
    h = sin(radians(b[0] - a[0]) / 2) ** 2 + cos(radians(a[0])) * cos(radians(b[0])) * sin(radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * asin(sqrt(min(h, 1)))


def test_percentiles_of_merged_days_are_within_a_point(spark):
    pick = random.Random(9)
    rows = [(i % 4 or None, dt.date(2026, 1, 1 + pick.randrange(25)), float(round(pick.lognormvariate(2, 1), 1))) for i in range(40_000)]
    daily = percentiles.daily_sketches(spark.createDataFrame(rows, "location_id long, event_date date, pm25_avg double"))
    asked, first, last = (1, 50, 90, 98), dt.date(2026, 1, 3), dt.date(2026, 1, 20)
    got = percentiles.period_percentiles(daily, first, last, asked).collect()
    assert len(got) == 4 * len(asked)
    for r in got:
        levels = [x for i, day, x in rows if i and first <= day <= last and r.location_id in (None, i)]
        assert r.windows == len(levels)
        below, upto = (100 * sum(f(x) for x in levels) / len(levels) for f in (lambda x: x < r.level, lambda x: x <= r.level))
        assert below <= r.percentile + 1 and upto >= r.percentile - 1
    assert percentiles.period_percentiles(daily, "2027-01-01").collect() == []
