"""Invariants that must hold on any input, checked on the small and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from pmflow.functions.columns import is_valid_reading
from pmflow.operators import exports as X
from pmflow.operators import quality, refine, windows
from pmflow.plans import common as C


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def bronze(spark, data_dir, request):
    return C.bronze(spark, os.path.join(data_dir, request.param)).cache()


def test_gold_samples_equal_accepted_silver_rows(bronze):
    silver = refine.silver(bronze)
    accepted = silver.where((F.col("parameter_id") == 2) & is_valid_reading()).count()
    total = windows.gold_windows(silver).agg(F.sum("samples")).first()[0] or 0
    assert total == accepted


def test_silver_is_idempotent_and_order_free(bronze):
    once = refine.silver(bronze)
    twice = refine.silver(once)
    shuffled = refine.silver(bronze.orderBy(F.rand(3)).repartition(11))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0 and shuffled.count() == once.count()


def test_silver_and_rejects_account_for_bronze(bronze):
    rejects = refine.silver_rejects(bronze)
    assert refine.silver(bronze).count() + rejects.count() == bronze.count()
    report = quality.bronze_quality_report(bronze)
    sums = report.agg(*[F.sum(c).alias(c) for c in report.columns if c != "event_date"]).first()
    assert sums["rows"] == bronze.count()
    assert sums["kept"] + sums["missing_coordinates"] + sums["bad_time"] + sums["out_of_range"] + sums["superseded"] == sums["rows"]


def test_category_counts_sum_to_location_windows(bronze):
    from pmflow.operators import dashboard as D

    base = X.dashboard_base(windows.gold_windows(refine.silver(bronze)))
    per_location = {r.location_id: r.windows for r in X.location_counts(base).collect()}
    summed = {}
    for r in D.category_window_counts(base).collect():
        summed[r.location_id] = summed.get(r.location_id, 0) + r.windows
    assert summed == per_location
