"""Reading the landed tables and reading or writing the Parquet layers."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Location of one landed table under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Scan a bronze, silver or gold layer, discovering its date partitions."""
    return spark.read.parquet(path)


@contextmanager
def spread_over_cores(spark: SparkSession) -> Iterator[None]:
    """While writing, let adaptive execution size rebalanced partitions by core
    count rather than by its 1 MB floor, so a small date-partitioned write still
    uses every core (each task writes one file per date it holds)."""
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key)
    spark.conf.set(key, "1b")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_layer(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
) -> None:
    """Write a layer as Parquet.

    ``mode='overwrite'`` replaces the whole layer unless ``dynamic`` is set, in
    which case only the partitions present in ``df`` are replaced.

    Rows are rebalanced on the partition columns first: adaptive execution
    packs small dates into few tasks (few files per date) and splits a date
    too large for one task over several, so a hot day does not stall the write.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode(mode).option("compression", "snappy")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        with spread_over_cores(df.sparkSession):
            writer.parquet(path)
    else:
        writer.parquet(path)


def read_dates(spark: SparkSession, path: str, schema: T.StructType, days: list[dt.date]) -> DataFrame:
    """The rows a date-partitioned layer has for some dates; only those partitions are read."""
    return spark.read.schema(schema).parquet(path).where(F.col("event_date").isin(days))


def replace_dates(layer: DataFrame, path: str, days: list[dt.date]) -> None:
    """Replace these dates of a stored layer with ``layer``; dates that it lacks are emptied if they are there."""
    spark = layer.sparkSession
    made = {r[0] for r in layer.select("event_date").distinct().collect()}
    there = {r[0] for r in read_dates(spark, path, layer.schema, days).select("event_date").distinct().collect()}
    write_layer(layer, path, "overwrite", ("event_date",), dynamic=True)
    empty = layer.limit(0).drop("event_date")
    for day in there - made:
        empty.write.mode("overwrite").parquet(f"{path}/event_date={day.isoformat()}")
