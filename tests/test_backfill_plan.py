"""Open and repeated measurement requests. All pages are made up for these tests."""

import datetime as dt
import json

from pmflow.operators import backfill_plan

PAGES = "page_id long, sensor_id long, date_from string, date_to string, page_no int, fetched_at timestamp, status int, body string"


def item(hour, value, **more):
    return {"value": value, "datetime": {"utc": f"2026-01-01T{hour:02}:00:00Z"}, **more}


def page(i, sensor, status=200, items=(), period="a", no=1, minute=None, body=None):
    text = body if body is not None else json.dumps({"results": list(items)})
    return (i, sensor, period, "b", no, dt.datetime(2026, 1, 2, 0, i if minute is None else minute), status, text)


def test_only_unanswered_requests_are_open(spark):
    pages = [
        page(1, 10, 429), page(2, 10, 200),  # repaired
        page(3, 11, 200), page(4, 11, 500),  # answered first
        page(5, 12, 429, minute=9), page(6, 12, 503, minute=9), page(7, 12, 200, body="<html>", minute=2),
        page(8, 12, 200, no=2), page(9, 12, 500, period="A"),
        page(10, 99, 500),  # not in scope
    ]
    sensors = spark.createDataFrame([(i,) for i in (10, 11, 12, 13, 13, None)], "sensor_id long")
    got = sorted(map(tuple, backfill_plan.open_requests(spark.createDataFrame(pages, PAGES), sensors).collect()), key=str)
    assert got == [
        (12, "A", "b", 1, "failed", 1, 500),
        (12, "a", "b", 1, "failed", 3, 503),
        (13, None, None, 1, "never_requested", 0, None),
    ]


def test_items_that_moved_to_another_page_are_not_new(spark):
    a, b, c, d = (item(i, i + 0.5) for i in range(4))
    pages = [
        page(1, 10, items=[a, b]), page(2, 10, items=[c], no=2),
        page(3, 10, items=[b, c]), page(4, 10, items=[a, d, d], no=2),
        page(5, 10, items=[a, b]), page(6, 10), page(7, 10, 500, items=[d]), page(8, 10, items=[d], period="other"),
        page(9, 10, items=[item(0, 7), item(0, "7"), item(0, None), {"value": None, "date": "2026-01-01T00:00:00+00:00"}]),
    ]
    got = {r.page_id: (r.earlier_fetches, r["items"], r.differing_items) for r in backfill_plan.repeated_answers(spark.createDataFrame(pages, PAGES)).collect()}
    assert got == {3: (1, 2, 0), 4: (1, 3, 2), 5: (2, 2, 0), 6: (3, 0, 0), 9: (4, 4, 4)}
