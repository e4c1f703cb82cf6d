"""CSV exports for the dashboard: one header line, offset timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from pmflow.functions.columns import EXPORT_TIMESTAMP_FORMAT

# Reading accepts the written form with or without a fraction of a second.
EXPORT_TIMESTAMP_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]xxx"


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] = (),
    single_file: bool = False,
) -> None:
    """Replace the export at ``path`` with ``df`` as UTF-8 CSV with a header.

    The export is a folder of part files written in parallel, each with the
    header; with ``order_by`` the rows are range-partitioned by it, so reading
    the parts in name order gives the global order. ``single_file=True``
    funnels everything through one task into one file, for small exports only.
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", EXPORT_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed scan of an export, as the dashboard reads it; empty fields are null."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("timestampFormat", EXPORT_TIMESTAMP_READ_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )
