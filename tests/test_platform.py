"""Whole runs: collecting pages, rebuilding every output, and publishing gold. All readings are made up for these tests."""

import datetime as dt
import math
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff
from pmflow.functions import schemas
from pmflow.plans import platform_jobs
from pmflow.sources import topic_table

WIRE = "source string, parameter_id int, sensor_id long, location_id long, value double, lat double, lon double, ts string, ingested_at string"


def reading(i, value=5.0):
    return ("feed", 2, i, 1, value, 1.5, 2.5, f"2026-01-01T00:{i:02}:00Z", "2026-01-01T01:00:00.000000+00:00")


def plain(rows):
    return sorted(str(tuple(r)[:9]) for r in rows)


def test_every_record_lands_once_and_lost_ones_are_noticed(spark, tmp_path):
    topic, out, checkpoint = (f"{tmp_path}/{x}" for x in ("topic", "bronze", "checkpoint"))
    follow = lambda: platform_jobs.follow_topic_table(spark, topic, out, checkpoint, "earliest")
    first = [reading(1), reading(1), reading(2, math.nan), reading(3, -math.inf), (None,) * 9]
    topic_table.publish_records(spark.createDataFrame(first, WIRE).repartition(3), topic)
    assert plain(follow().collect()) == plain(first)
    second = topic_table.publish_records(spark.createDataFrame([reading(4)], WIRE), topic)
    assert plain(follow().collect()) == plain([*first, reading(4)]) == plain(follow().collect())
    offsets = [(r.kafka_partition, r.kafka_offset) for r in topic_table.read_published(spark, topic).collect()]
    assert len(set(offsets)) == 6
    last = topic_table.publish_records(spark.createDataFrame([reading(5), reading(6)], WIRE), topic)
    shutil.rmtree(f"{topic}/records/batch={second}")  # read already, so it may go
    kept = spark.read.schema(schemas.TOPIC_SCHEMA).parquet(f"{topic}/records/batch={last}").limit(1).toPandas()
    shutil.rmtree(f"{topic}/records/batch={last}")
    with pytest.raises(topic_table.RecordsLost, match="2 records"):
        follow()
    spark.createDataFrame(kept, schemas.TOPIC_SCHEMA).write.parquet(f"{topic}/records/batch={last}")
    with pytest.raises(topic_table.RecordsLost, match="1 records"):
        follow()


def test_a_late_reader_gets_new_records_only(spark, tmp_path):
    topic, out, checkpoint = (f"{tmp_path}/{x}" for x in ("topic", "bronze", "checkpoint"))
    for i in range(3):
        topic_table.publish_records(spark.createDataFrame([reading(i)], WIRE), topic)
        got = platform_jobs.follow_topic_table(spark, topic, out, checkpoint)
        assert sorted(r.sensor_id for r in got.collect()) == list(range(1, i + 1))


def test_collected_pages_reach_bronze_unchanged(spark, data_dir):
    root, period = f"{data_dir}/sf0.001", ("2025-03-01", "2026-03-01")
    want = platform_jobs.collected_records(spark, root, *period).collect()
    assert plain(platform_jobs.collect_to_bronze(spark, root, *period).collect()) == plain(want) and len(want) > 100


def test_a_failed_check_leaves_the_old_gold_in_use(spark, tmp_path):
    at = dt.datetime(2026, 1, 1, 0, 5)

    def run(name, rows, share):
        table = spark.createDataFrame(rows, schemas.BRONZE_SCHEMA)
        table.write.parquet(f"{tmp_path}/{name}/sensor_readings.parquet")
        return {r.check_name: tuple(r)[1:] for r in platform_jobs.gold_audited_publish(spark, f"{tmp_path}/{name}", "gold_in_test", share).collect()}

    row = lambda i, value=5.0, lat=1.0, when=at, place=1: ("feed", 2, i, place, value, lat, 1.0, "t", "t", when + dt.timedelta(hours=i) if when else None, at, at.date())
    good = [row(i) for i in range(20)]
    checks = run("good", [*good, row(20, lat=None)], 0.05)
    assert checks["missing_coordinates"] == (21, 1, True, True) and checks["duplicate_key"] == (20, 0, True, True) and len(checks) == 6
    assert spark.table("gold_in_test").count() == 20
    checks = run("bad", [*good[:3], row(3, 900.0), row(4, place=None), row(5, when=None), row(6, 2000.0)], 0.16)
    assert checks["bad_time"] == (7, 1, True, False) and checks["out_of_range"] == (7, 1, True, False)
    assert checks["implausible_mean"] == (5, 1, False, False) and checks["null_location"] == (5, 1, False, False)
    assert spark.table("gold_in_test").count() == 20
    assert not any(published for *_, published in run("empty", [], 1.0).values())
    run("new", good[:7], 0.0)
    assert spark.table("gold_in_test").agg(F.count("*")).first()[0] == 7
