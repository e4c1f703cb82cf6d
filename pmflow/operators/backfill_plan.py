"""What a backfill has still to fetch, and what it has fetched more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pmflow.functions.columns import first_present, parse_instant
from pmflow.operators.refine import is_one_object
from pmflow.sources import pages as P

REQUEST = ("sensor_id", "date_from", "date_to", "page_no")


def answered() -> F.Column:
    """Whether a page answers its request: status 200, and a body that is one JSON object."""
    return (F.col("status") == 200) & is_one_object(F.col("body"))


def open_requests(measurement_pages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Requests a backfill of ``sensors`` (``sensor_id``) has still to make.

    ``reason`` is ``failed`` for a request that was made but never answered, with
    its ``attempts`` and ``last_status``, and ``never_requested`` for a sensor
    without any page; its period is for the caller to choose, so it is null.
    An answer without items is an answer.
    """
    sensors = sensors.select("sensor_id").distinct()
    newest = F.max_by("status", F.struct("fetched_at", "page_id"))
    failed = (
        measurement_pages.join(sensors, "sensor_id", "left_semi")
        .groupBy(*REQUEST)
        .agg(F.bool_or(answered()).alias("answered"), F.count("*").alias("attempts"), newest.alias("last_status"))
        .where("not answered")
        .select(*REQUEST, F.lit("failed").alias("reason"), "attempts", "last_status")
    )
    untouched = sensors.where("sensor_id is not null").join(measurement_pages, "sensor_id", "left_anti")
    none = F.lit(None)
    return failed.union(
        untouched.select(
            "sensor_id",
            none.cast("string").alias("date_from"),
            none.cast("string").alias("date_to"),
            F.lit(1).alias("page_no"),
            F.lit("never_requested").alias("reason"),
            F.lit(0).cast("long").alias("attempts"),
            none.cast("int").alias("last_status"),
        )
    )


def repeated_answers(measurement_pages: DataFrame) -> DataFrame:
    """Pages whose request an earlier page had answered, and how many of their items were new.

    An item, its time and value, is new if no earlier page of the same sensor and
    period has it, on whatever page number; so items that only moved from one page
    to the next are not. Each distinct item is attributed to the page that had it
    first, which takes one aggregation and never pairs pages with each other.
    """
    pages = measurement_pages.where(answered())
    earlier = F.row_number().over(Window.partitionBy(*REQUEST).orderBy("fetched_at", "page_id")) - 1
    repeated = pages.select("page_id", *REQUEST, "fetched_at", earlier.cast("long").alias("earlier_fetches")).where("earlier_fetches > 0")

    time = parse_instant(first_present("item.datetime.utc", "item.datetime.local", "item.date")).alias("time")
    period = pages.select("page_id", "date_from", "date_to")
    items = P.measurement_items(pages).select("page_id", "sensor_id", "fetched_at", time, F.col("item.value").alias("value"))
    per_page = items.groupBy("page_id", "sensor_id", "fetched_at", "time", "value").agg(F.count("*").alias("n")).join(period, "page_id")
    firsts = per_page.groupBy("sensor_id", "date_from", "date_to", "time", "value").agg(F.min(F.struct("fetched_at", "page_id", "n")).alias("first"))
    new = firsts.groupBy(F.col("first.page_id").alias("page_id")).agg(F.sum("first.n").alias("differing_items"))
    sizes = per_page.groupBy("page_id").agg(F.sum("n").alias("items"))
    counted = repeated.join(sizes, "page_id", "left").join(new, "page_id", "left")
    return counted.select(
        "page_id", *REQUEST, "fetched_at", "earlier_fetches", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("items", "differing_items")]
    )
