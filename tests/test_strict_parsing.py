"""Payloads, times and pages that only look right. All rows are made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from pmflow.functions import schemas
from pmflow.functions.columns import encode_wire_json, parse_instant
from pmflow.operators import ingest, refine


def test_only_one_complete_object_is_a_message(spark):
    good = ['{"value": -Infinity, "ts": "+INF \\\\\\" +INF"}', '{"value": 1.5}', ' {"value": NaN, "source": {"a": [1]}} ', "{}"]
    bad = ["{'value': 1}", '{"value": +INF}', '{"value": -INF}', '{"value": 1.5} trailing', '{"value": 1} {"value": 2}', '{"value": 1},{"value": 2}', '{"value": 1}]', "[]", "", None, "5", '{"value": 1']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r.ok for r in rows.select(refine.is_one_object(F.col("t")).alias("ok")).collect()] == [True] * 4 + [False] * 12


def test_times_need_a_full_date(spark):
    texts = ["2025-03-01", "2025-03-01T10:00:00Z", "2025-03-01T15:30:00.250+05:30", "12:30", "2025", "2025-03", "2025-02-30T10:00:00Z", "N/A", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant("t").isNotNull().alias("ok"))
    assert [r.ok for r in rows.collect()] == [True] * 3 + [False] * 6


def test_encoded_numbers_parse_back(spark):
    nan, far = float("nan"), float("-inf")
    rows = [("NaN", 2, 1, 1, nan, far, -far, '"value":"NaN"', None), (None,) * 9, ("x", 2, 1, 1, 1.5, 0.0, -1e-7, "Infinity", "a\\b")]
    schema = "source string, parameter_id int, sensor_id long, location_id long, value double, lat double, lon double, ts string, ingested_at string"
    sent = spark.createDataFrame(rows, schema)
    back = refine.parse_messages(sent.select(encode_wire_json(*sent.columns).alias("msg_value")))
    assert sorted(str(tuple(r)) for r in back.collect()) == sorted(map(str, rows))


def test_a_newer_page_without_results_leaves_no_sensors(spark):
    day = dt.datetime(2025, 5, 1)
    pages = [(1, 7, 2, 1, day, 200, '{"results": [{"id": 3, "parameter": {"id": 2}}]}'), (2, 7, 2, 1, day + dt.timedelta(1), 200, '{"results": null}')]
    schema = "page_id long, location_id long, parameter_id int, page_no int, fetched_at timestamp, status int, body string"
    assert ingest.cap_sensors(spark.createDataFrame(pages, schema)).collect() == []


def test_a_newer_html_page_does_not_hide_sensors(spark):
    day = dt.datetime(2025, 5, 1)
    pages = spark.createDataFrame(
        [(1, 7, 2, 1, day, 200, '{"results": [{"id": 3, "parameter": {"id": 2}}]}'), (2, 7, 2, 1, day + dt.timedelta(1), 200, "<html></html>")],
        "page_id long, location_id long, parameter_id int, page_no int, fetched_at timestamp, status int, body string",
    )
    assert [r.sensor_id for r in ingest.cap_sensors(pages).collect()] == [3]
