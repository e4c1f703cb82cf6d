"""Hand-computed results for the small bronze rows in :mod:`golden`."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden
from pmflow.operators import dashboard as D
from pmflow.operators import exports as X
from pmflow.operators import refine, windows


def at(month, day, hour, minute=0):
    return dt.datetime(2025, month, day, hour, minute)


@pytest.fixture(scope="module")
def bronze(spark):
    return golden.bronze(spark).cache()


@pytest.fixture(scope="module")
def silver(bronze):
    return refine.silver(bronze).cache()


@pytest.fixture(scope="module")
def gold(silver):
    return windows.gold_windows(silver).cache()


@pytest.fixture(scope="module")
def base(gold):
    return X.dashboard_base(gold).cache()


def rounded(rows, digits=6):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows)


def test_silver_keeps_last_valid_delivery(silver):
    got = sorted((r.location_id, r.value) for r in silver.collect())
    assert got == [(1, 0.0), (1, 12.0), (1, 20.0), (1, 35.5), (1, 40.0), (2, 35.0), (2, 1000.0), (3, 80.0)]


def test_silver_is_idempotent_and_order_free(silver, bronze):
    again = refine.silver(silver).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, silver.collect()))
    shuffled = refine.silver(bronze.orderBy(F.rand(7)).repartition(5)).collect()
    assert sorted(map(tuple, shuffled)) == sorted(map(tuple, silver.collect()))


def test_rejects_account_for_every_bronze_row(bronze, silver):
    rejects = refine.silver_rejects(bronze)
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["missing_coordinates", "out_of_range", "out_of_range", "out_of_range", "superseded", "superseded"]
    assert rejects.count() + silver.count() == bronze.count()


def test_gold_pm25_windows(gold):
    got = rounded((r.location_id, r.window_start, r.pm25_avg, r.samples) for r in gold.collect())
    assert got == [
        (1, at(3, 1, 0), 30.0, 2),
        (1, at(3, 1, 0, 15), 0.0, 1),
        (1, at(3, 2, 12), 35.5, 1),
        (1, at(3, 3, 12), 12.0, 1),
        (2, at(3, 1, 6), 35.0, 1),
        (2, at(3, 3, 11), 1000.0, 1),
    ]
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=15) for r in gold.collect())
    assert gold.agg(F.sum("samples")).first()[0] == 7


def test_gold_all_pollutants_adds_the_other_gas(silver):
    got = windows.gold_windows(silver, parameter_id=None)
    assert "event_date" not in got.columns
    assert (3, at(3, 3, 10), 80.0, 1) in [(r.location_id, r.window_start, r.pm25_avg, r.samples) for r in got.collect()]
    assert got.count() == 7


def test_daily_export_flags(base):
    got = rounded(tuple(r) for r in X.daily_export(base).collect())
    assert got == [
        (1, dt.date(2025, 3, 1), 15.0, 3, 0, 0),
        (1, dt.date(2025, 3, 2), 35.5, 1, 1, 1),
        (1, dt.date(2025, 3, 3), 12.0, 1, 0, 0),
        (2, dt.date(2025, 3, 1), 35.0, 1, 0, 1),
    ]


def test_latest_map_keeps_quiet_locations(silver, base):
    got = sorted((r.location_id, r.pm25_avg, r.category) for r in X.latest_map(silver, base).collect())
    assert got == [(1, 23.75, "Moderate"), (2, None, None), (3, None, None)]


def test_exceedance_leaderboard_order(base):
    board = X.exceedance_leaderboard(X.daily_export(base), base)
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in board.collect()]
    assert got == [(2, 1, 0, 35.0, 1), (1, 1, 1, 20.833333, 3)]
    assert D.kpi_exceed_days(board).first()[0] == 2
    assert D.kpi_exceed_days(board, "EPA").first()[0] == 1
    assert D.kpi_exceed_days(board, "anything else").first()[0] == 1


def test_rolling_trend_counts_rows(base):
    trend = D.rolling_trend(D.network_average(X.timeseries(base)), k=2)
    assert [round(r.trend, 6) for r in trend.orderBy("window_start").collect()] == [30.0, 15.0, 17.5, 35.25, 23.75]
    for bad in (0, 33, 2.5, True):
        with pytest.raises(ValueError):
            D.rolling_trend(trend, k=bad)


def test_calendar_heatmap_uses_sunday_weeks(base):
    got = [(r.weekday, r.month, round(r.pm25_mean, 6)) for r in D.calendar_heatmap(X.daily_export(base)).collect()]
    assert got == [("Sunday", 3, 35.5), ("Monday", 3, 12.0), ("Saturday", 2, 25.0)]


def test_kpis_on_the_map(silver, base):
    latest = X.latest_map(silver, base)
    assert D.kpi_active_locations(latest).first()[0] == 3
    assert D.kpi_median_24h(latest).first()[0] == 23.75
    assert D.kpi_last_ingest(latest).first()[0] == at(3, 3, 12)


def test_snapshot_is_oldest_first(gold):
    snap = X.snapshot(gold, 3).collect()
    assert [(r.location_id, r.window_start) for r in snap] == [(1, at(3, 2, 12)), (2, at(3, 3, 11)), (1, at(3, 3, 12))]


def test_copies_expand_in_chunks(spark, bronze):
    counted = bronze.limit(3).withColumn("n", F.lit(7) * F.monotonically_increasing_id() % 5 + F.lit(1))
    want = sum(r.n for r in counted.collect())
    got = refine.expand_copies(counted, "n", chunk=2)
    assert got.count() == want
    assert got.columns == list(golden.schemas.BRONZE_FIELDS)


def test_identical_copies_are_superseded_but_one(spark, bronze):
    one = bronze.where("value = 20.0")
    many = one.unionByName(one).unionByName(one).unionByName(one)
    assert refine.silver(many).count() == 1
    rejects = refine.silver_rejects(many).collect()
    assert len(rejects) == 3 and {r.reason for r in rejects} == {"superseded"}
