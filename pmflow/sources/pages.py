"""Landed API responses: one row per fetched page, body kept as JSON text.

Each reader keeps successful pages (status 200) whose body parses as a JSON
object with the item schema, and explodes ``results`` to one row per item. A
body that is not JSON, an error page or a missing ``results`` array yields no
items; a mistyped field inside an item is null while the item's other fields
keep their values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pmflow.functions import schemas
from pmflow.functions.columns import json_number


def page_items(
    pages: DataFrame,
    item_schema: T.StructType,
    keep: Sequence[str | F.Column],
    with_position: bool = False,
) -> DataFrame:
    """Explode ``results`` of good pages to rows of ``keep`` columns plus ``item``."""
    parsed = pages.where(F.col("status") == 200).select(
        *keep, F.from_json("body", schemas.page_schema(item_schema)).alias("page")
    )
    names = [c for c in parsed.columns if c != "page"]
    if with_position:
        return parsed.select(*names, F.posexplode("page.results").alias("item_no", "item"))
    return parsed.select(*names, F.explode("page.results").alias("item"))


def with_number(items: DataFrame) -> DataFrame:
    """Items with ``value`` as a double, null where the page has anything but a number."""
    return items.withColumn("item", F.col("item").withField("value", json_number(F.col("item.value"))))


def latest_items(pages: DataFrame) -> DataFrame:
    """Items of the latest-values endpoint with their page's request and fetch time."""
    return with_number(page_items(pages, schemas.LATEST_ITEM, ["page_id", "parameter_id", "fetched_at"]))


def location_items(pages: DataFrame, with_position: bool = False) -> DataFrame:
    """Items of location listings with their page's id and fetch time, and on request their place on the page."""
    return page_items(pages, schemas.LOCATION_ITEM, ["page_id", "fetched_at"], with_position)


def sensor_items(pages: DataFrame) -> DataFrame:
    """Items of per-location sensor listings with the requested location."""
    return page_items(
        pages, schemas.SENSOR_ITEM, ["page_id", "fetched_at", F.col("location_id").alias("page_location_id")]
    )


def measurement_items(pages: DataFrame) -> DataFrame:
    """Items of per-sensor measurement history with the requested sensor."""
    return with_number(page_items(pages, schemas.MEASUREMENT_ITEM, ["page_id", "sensor_id", "fetched_at"]))


def coordinates_present(c: str) -> F.Column:
    """A coordinates object counts only if it has a non-null field."""
    return F.col(f"{c}.latitude").isNotNull() | F.col(f"{c}.longitude").isNotNull()
