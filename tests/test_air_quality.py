"""Air quality reports and live pages against rows worked out by hand. All rows are made up for these tests."""

import datetime as dt
import json
from statistics import median

import pytest
from pyspark.sql import functions as F

from pmflow.operators import air_quality, exports, ingest, refine
from pmflow.sources import topic

DAY = dt.datetime(2025, 5, 1)
PAGES = "page_id long, parameter_id int, page_no int, fetched_at timestamp, status int, body string"


def hour(n):
    return DAY + dt.timedelta(hours=n)


def test_current_index_follows_fast_changes(spark):
    rows = [(1, hour(11), 10.0), (1, hour(10), 30.0), (1, hour(10.25), 50.0), (1, hour(-1), 400.0)]
    rows += [(2, hour(11), 12.0), (2, hour(9), 12.0), (3, hour(11), 5.0), (3, hour(8), 5.0), (4, hour(10), 0.0), (4, hour(9), 0.0)]
    rows += [(None, hour(11), 9.0)]
    base = spark.createDataFrame(rows, "location_id long, window_start timestamp, pm25_avg double")
    got = {r.location_id: (r.hours, r.nowcast, r.aqi) for r in air_quality.current_aqi(base).collect()}
    assert got == {1: (2, pytest.approx(20.0), pytest.approx(50 + 8 * 50 / 23.5)), 2: (2, 12.0, 50.0), 4: (2, 0.0, 0.0)}


def test_episodes_end_at_gaps_and_low_days(spark):
    over = {1: ["2025-12-30", "2025-12-31", "2026-01-01", "2026-01-03"], 2: ["2025-12-31"]}
    rows = [(i, dt.date.fromisoformat(d), 20.0 + n, 1, 0) for i, days in over.items() for n, d in enumerate(days)]
    rows.append((1, dt.date(2026, 1, 4), 3.0, 0, 0))
    daily = spark.createDataFrame(rows, "location_id long, date date, pm25_daily_avg double, exceed_who_15 int, exceed_epa_35 int")
    got = sorted((r.location_id, str(r.first_date), str(r.last_date), r.days, r.mean_pm25, r.peak_pm25) for r in air_quality.exceedance_episodes(daily).collect())
    assert got == [
        (1, "2025-12-30", "2026-01-01", 3, 21.0, 22.0),
        (1, "2026-01-03", "2026-01-03", 1, 23.0, 23.0),
        (2, "2025-12-31", "2025-12-31", 1, 20.0, 20.0),
    ]
    assert air_quality.exceedance_episodes(daily, "EPA").count() == 0


def test_bias_leaves_the_sensor_itself_out(spark):
    levels = {0: [4.0, 1.0, 9.0, 9.0], 1: [5.0, 7.0, 2.0], 2: [3.0, 4.0]}
    rows = [(1, s, 2, hour(h), v) for h, values in levels.items() for s, v in enumerate(values)]
    off = {}
    for values in levels.values():
        for s, v in enumerate(values):
            if len(values) > 2:
                off.setdefault(s, []).append(v - median(values[:s] + values[s + 1 :]))
    readings = spark.createDataFrame(rows, "location_id long, sensor_id long, parameter_id int, ts_ts timestamp, value double")
    got = {r.sensor_id: (r.hours, r.bias, r.spread) for r in air_quality.sensor_bias(readings).collect()}
    assert got == {s: (len(x), pytest.approx(sum(x) / len(x)), pytest.approx(sum(map(abs, x)) / len(x))) for s, x in off.items()}


def live_page(page_id, parameter_id, at, *items, status=200):
    body = [
        {"datetime": {"utc": ts}, "value": v, "coordinates": {"latitude": 1, "longitude": 2}, "sensorsId": s, "locationsId": 7} for s, ts, v in items
    ]
    return page_id, parameter_id, 1, at, status, json.dumps({"results": body})


def test_live_conditions_keep_the_newest_valid_reading(spark):
    pages = [
        live_page(1, 2, hour(4), (5, "2025-05-01T01:00:00Z", 8.0), (5, "2025-05-01T02:00:00Z", -999), (5, "2025-05-01T03:00:00Z", "NaN")),
        live_page(2, 2, hour(5), (6, "2025-05-01T01:00:00Z", 9.0)),
        live_page(3, 1, hour(5), (4, "2025-05-01T04:00:00Z", float("nan")), (4, "2025-05-01T00:00:00Z", 0)),
        (4, 2, 1, hour(6), 500, "<html>"),
    ]
    got = ingest.live_conditions(spark.createDataFrame(pages, PAGES)).collect()
    assert {(r.parameter_id, r.sensor_id, r.value, r.observed_at, r.age_hours) for r in got} == {(2, 6, 9.0, hour(1), 5.0), (1, 4, 0.0, hour(0), 6.0)}


def test_location_versions(spark):
    def page(i, *names):
        return i, 2, 1, hour(i), 200, json.dumps({"results": [{"id": 7, "name": n, "country": None} for n in names]})

    pages = [page(1, "a", "b"), page(2, "a"), page(3), page(4, "b"), page(5, None), page(6, None), page(7, "a")]
    got = ingest.location_history(spark.createDataFrame(pages, PAGES)).orderBy("version").collect()
    assert [(r.version, r.name, r.valid_from, r.valid_to, r.listings) for r in got] == [
        (1, "a", hour(1), hour(4), 2),
        (2, "b", hour(4), hour(5), 1),
        (3, None, hour(5), hour(7), 2),
        (4, "a", hour(7), None, 1),
    ]


def test_mistyped_message_fields_are_null(spark):
    texts = ['{"value": 1.5, "ts": 2025, "source": {"a": 1}, "lat": "1.5"}', '{"value": "NaN", "ts": "N/A", "lat": -Infinity, "sensor_id": "3", "location_id": 4}', '{"value": true}']
    records = spark.createDataFrame([(t.encode(),) for t in texts], "msg_value binary")
    got = [(r.value, r.ts, r.source, r.lat, r.sensor_id, r.location_id) for r in refine.parse_messages(records).collect()]
    assert got == [(1.5, None, None, None, None, None), (None, "N/A", None, float("-inf"), None, 4), (None,) * 6]


def test_messages_have_no_key_and_read_back(spark):
    record = spark.createDataFrame([("aqfeed", 2, 3, 4, 1.5, None, 0.1, "2025-05-01", None)], refine.schemas.WIRE_SCHEMA)
    sent = topic.wire_messages(record)
    assert sent.columns == ["value"]
    assert refine.parse_messages(sent, "value").collect() == record.collect()


def test_last_position_needs_no_deduplicated_readings(spark):
    row = {f: None for f in refine.schemas.BRONZE_FIELDS} | {"location_id": 1, "ts_ts": DAY, "value": 1.0, "lon": 0.0}
    rows = [row | {"lat": lat, "sensor_id": s, "ingested_at_ts": at} for lat, s, at in ((1.0, 1, None), (2.0, 9, hour(2)), (3.0, 1, hour(1)))]
    readings = refine.valid_readings(spark.createDataFrame(rows, refine.schemas.BRONZE_SCHEMA))
    assert exports.last_position(readings).collect() == exports.last_position(refine.silver(readings)).collect()
    assert exports.last_position(readings).select(F.col("lat")).first().lat == 2.0
