"""Regional episodes, the next day's forecast and message fields against plain Python. All rows are made up for these tests."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from pmflow.operators import forecast, groups, quality, regions
from pmflow.plans import common, layer_jobs


def merged(nodes, linked):
    """Groups of nodes, by joining sets."""
    at = {n: {n} for n in nodes}
    for a in nodes:
        for b in nodes:
            if at[a] is not at[b] and linked(a, b):
                at[a] |= at[b]
                for n in at[b]:
                    at[n] = at[a]
    return {frozenset(g) for g in at.values()}


def test_groups_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (202, 200)]
    links += [(300, 300), (None, 5), (7, None)]
    got = {}
    for r in groups.linked_groups(spark.createDataFrame(links, "a long, b long")).collect():
        got.setdefault(r.group, []).append(r.node)
    assert sorted(map(sorted, got.values())) == [list(range(61)), list(range(100, 140)), [200, 201, 202]]
    assert all(name in members for name, members in got.items())
    assert groups.linked_groups(spark.createDataFrame([], "a long, b long")).isEmpty()


def km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in xy] for xy in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("radius", [60.0, 200.0, 3000.0])
def test_regional_episodes_equal_all_pairs(spark, radius):
    rng = random.Random(5)
    spots = [(10.0, 179.9), (89.5, 0.0), (-89.9, 100.0), (0.3, 0.3), (48.0, 11.0)]
    at = {i: (max(-90.0, min(90.0, a + rng.gauss(0, 1.2))), (b + rng.gauss(0, 1.2) + 180) % 360 - 180) for i, (a, b) in enumerate(spots * 9)}
    at |= {100: (0.0, 0.0), 101: (0.0, 0.0), 102: (95.0, 0.0), 103: None}
    first = dt.date(2025, 12, 20)
    rows = [(i, first + dt.timedelta(days=d), 16.0 + rng.random()) for i in at for d in range(25) if rng.random() < 0.12 or i > 99 and d in (3, 4)]
    good = lambda i: i < 100

    def linked(x, y):
        return abs((x[1] - y[1]).days) <= 1 and (x[0] == y[0] or good(x[0]) and good(y[0]) and km(at[x[0]], at[y[0]]) <= radius)

    level = {(i, d): v for i, d, v in rows}
    want = []
    for g in merged(list(level), linked):
        began = min(d for _, d in g)
        levels = [level[n] for n in g]
        want.append((began, min(i for i, d in g if d == began), max(d for _, d in g), len({i for i, _ in g}), len(g), pytest.approx(sum(levels) / len(g)), max(levels)))
    over = spark.createDataFrame(rows, "location_id long, date date, pm25_daily_avg double")
    where = spark.createDataFrame([(i, *p) for i, p in at.items() if p], "location_id long, lat double, lon double")
    got = regions.regional_episodes(over, where, radius)
    assert sorted(map(tuple, got.collect())) == sorted(want, key=lambda r: r[:2])


def test_places_are_not_paired_where_their_patches_are_linked(spark, monkeypatch):
    paired = {}
    keep = lambda df, name: paired.setdefault(name, common.stored(df, name))
    monkeypatch.setattr(regions, "stored", keep)
    days = [dt.date(2026, 1, 5) + dt.timedelta(days=d) for d in range(3)]
    over = spark.createDataFrame([(i, d, 20.0) for i in range(40) for d in days], "location_id long, date date, pm25_daily_avg double")
    # Two patches of twenty locations each, all of them within the radius of each other.
    where = spark.createDataFrame([(i, 10.2 + i / 1000, 10.2 + i % 2) for i in range(40)], "location_id long, lat double, lon double")
    assert [tuple(r) for r in regions.regional_episodes(over, where).collect()] == [(days[0], 0, days[2], 40, 120, 20.0, 20.0)]
    assert paired["leaders"].count() == 6 and paired["near-locations"].isEmpty()


def test_forecast_covers_silent_places_and_ignores_the_future(spark):
    levels = [(1, h, 10.0 + (h % 24 == 5) * 30) for h in range(1000, 2000)] + [(2, 3, 7.0), (2, 4, 9.0), (3, 2000, 50.0)]
    make = lambda rows: spark.createDataFrame(rows, "location_id long, hour long, level double")
    got = forecast.next_day_forecast(make(levels), 2000).collect()
    assert len(got) == 48 and {r.pm25_forecast for r in got if r.location_id == 2} == {8.0}
    peak = {r.pm25_forecast for r in got if r.location_id == 1 and r.hour_start.timestamp() / 3600 % 24 == 5}
    assert peak == {40.0}
    later = [*levels, *[(1, h, 400.0) for h in range(2000, 2030)]]
    assert sorted(forecast.next_day_forecast(make(later), 2000).collect()) == sorted(got)
    assert forecast.next_day_forecast(make([]), 2000).isEmpty()


def test_forecast_beats_the_day_before(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    level = {(r.location_id, r.hour): r.level for r in forecast.hourly_levels(common.base_of(spark, root)).collect()}
    rows = layer_jobs.next_day_forecast(spark, root).withColumn("hour", F.unix_timestamp("hour_start") / 3600).collect()
    assert all(0 <= r.pm25_forecast <= 500 for r in rows)
    known = [(r.pm25_forecast, level[k], level[k[0], k[1] - 24]) for r in rows if (k := (r.location_id, int(r.hour))) in level and (k[0], k[1] - 24) in level]
    assert len(known) >= 100
    assert sum(abs(f - x) for f, x, _ in known) <= 0.9 * sum(abs(b - x) for _, x, b in known)


def test_fields_and_types_of_messages(spark):
    at = lambda n: dt.datetime(2026, 1, n)
    messages = [
        ('{"value": 1.5, "value": "high", "note": {"a": 1, "a": 2}}', at(2)),
        ('{"value": NaN, "Value": 3, "lat": null, "sensor_id": 7}', at(1)),
        ('{"value": "2", "lat": true, "tags": [], "lat ": "x", "sensor_id": "7"}', at(3)),
        ("{}", at(1)),
        ('{"value": 1} {"value": 2}', at(1)),
        (None, at(1)),
    ]
    records = spark.createDataFrame(messages, "msg_value string, kafka_ts timestamp")
    with common.settings(spark, quality.REPEATED_KEYS):
        got = {(r.field, r.value_type): (r.records, r.first_seen, r.last_seen, r.lost) for r in quality.schema_drift(records).collect()}
    assert got.pop(("sensor_id", "string"))[0] == 1
    assert got == {
        ("value", "string"): (2, at(2), at(3), 2),
        ("value", "number"): (1, at(1), at(1), 0),
        ("note", "object"): (1, at(2), at(2), 1),
        ("Value", "number"): (1, at(1), at(1), 1),
        ("lat", "null"): (1, at(1), at(1), 0),
        ("lat", "boolean"): (1, at(3), at(3), 1),
        ("lat ", "string"): (1, at(3), at(3), 1),
        ("tags", "array"): (1, at(3), at(3), 1),
        ("sensor_id", "number"): (1, at(1), at(1), 0),
    }
