"""Compaction of a streamed bronze layer. All readings are made up for these tests."""

import datetime as dt

import pytest

from compare import diff
from pmflow.functions import schemas
from pmflow.sources import compaction


def reading(i, day):
    at = day and dt.datetime(2026, 1, day, 5)
    return "feed", 2, i, i % 5, float(i), 1.0, 1.0, str(i), "t", at, at, at and at.date()


def test_no_task_writes_two_merged_files(spark, tmp_path):
    bronze = f"{tmp_path}/bronze"
    for first in (0, 40):  # two files a day
        rows = spark.createDataFrame([reading(i, i % 20 + 1) for i in range(first, first + 40)], schemas.BRONZE_SCHEMA)
        rows.coalesce(1).write.mode("append").partitionBy("event_date").parquet(bronze)
    assert {(r.rows, r.files_before, r.files_after) for r in compaction.compact_bronze(spark, bronze).collect()} == {(4, 2, 1)}
    tasks = [f.name.split("-")[1] for f in tmp_path.glob("bronze-merged/run-*/event_date=*/part-*")]
    assert len(tasks) == len(set(tasks)) == 20
