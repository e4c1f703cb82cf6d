"""Distributed running totals and trailing means against single-window versions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff
from pmflow.operators import ordered


@pytest.fixture(scope="module")
def series(spark):
    # Made-up series with gaps in the ordering column and repeated values.
    rows = [(i * 7 + (i % 3), float((i * 37) % 11)) for i in range(500)]
    return spark.createDataFrame(rows, "pos bigint, v double").repartition(7)


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_running_sum_matches_window(series, buckets):
    w = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = series.select("pos", "v", F.sum("v").over(w).alias("c")).collect()
    got = ordered.running_sum(series, "pos", "v", "c", buckets).select("pos", "v", "c").collect()
    assert not diff(got, want)


@pytest.mark.parametrize("k", [1, 2, 8, 32])
def test_trailing_mean_matches_window(series, k):
    w = Window.orderBy("pos").rowsBetween(1 - k, Window.currentRow)
    want = series.select("pos", "v", F.avg("v").over(w).alias("m")).collect()
    got = ordered.trailing_row_mean(series, "pos", "v", k, "m", buckets=16).select("pos", "v", "m").collect()
    assert not diff(got, want)


def test_row_index_on_timestamps(spark):
    df = spark.sql("SELECT timestamp_seconds(id * 900) AS t FROM range(300)")
    got = sorted((r.t, r._idx) for r in ordered.with_row_index(df, "t", 8).collect())
    assert [i for _, i in got] == list(range(1, 301))


def test_small_inputs(spark):
    one = spark.createDataFrame([(5, 2.0)], "pos bigint, v double")
    assert ordered.trailing_row_mean(one, "pos", "v", 8, "m").first().m == 2.0
    assert ordered.running_sum(one, "pos", "v", "c").first().c == 2.0
