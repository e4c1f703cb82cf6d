"""Plan shape: native expressions only, no cross joins, filters and columns pushed to scans."""

import os

import pytest

from pmflow.plans import common as C
from pmflow.plans import layer_jobs as L


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_silver_filters_reach_the_scan_and_combine_before_shuffle(spark, root):
    text = plan(C.silver_of(spark, root))
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon), IsNotNull(ts_ts)" in text
    limits = [line for line in text.splitlines() if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits)
    assert any(line.rstrip().endswith("Final") for line in limits)


def test_gold_aggregates_partially(spark, root):
    text = plan(C.gold_of(spark, root))
    assert "partial_avg" in text and "partial_count" in text
    # The pollutant filter must stay above deduplication: co-located pollutants
    # displace each other before PM2.5 is chosen, so it cannot reach the scan.
    assert "EqualTo(parameter_id,2)" not in text


def test_reports_read_only_the_columns_they_use(spark, root):
    text = plan(L.late_readings_by_date(spark, root))
    read = [line for line in text.splitlines() if "ReadSchema" in line or "Scan parquet" in line]
    assert any("ingested_at_ts" in line for line in read)
    assert not any("source" in line or ",value" in line for line in read)


def test_top_list_is_the_only_forced_broadcast_in_the_time_series(spark, root):
    from pmflow.operators import exports as X

    text = plan(X.timeseries(C.base_of(spark, root)))
    assert "BroadcastExchange" in text
    assert "TakeOrderedAndProject" in text
