"""Order-dependent results over a whole table without a single-task window.

A window with an ORDER BY but no PARTITION BY sends every row to one task.
These helpers give the same results with the work spread out:

1. Approximate quantiles of the ordering column (a scalar subquery) cut the
   rows into ``buckets`` contiguous ranges of similar size.
2. Per-bucket row counts and sums form a table of at most ``buckets`` rows,
   whose running totals give each bucket its starting offset.
3. Windows partitioned by bucket finish the job inside each range.

The ordering column must be unique per row (a window start, a location id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

DEFAULT_BUCKETS = 64


def _ordering_key(c: str, df: DataFrame) -> F.Column:
    dtype = dict(df.dtypes)[c]
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(c))
    if dtype == "date":
        return F.unix_date(F.col(c)).cast("long")
    return F.col(c).cast("long")


def with_bucket(df: DataFrame, order_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_bucket``: which of ``buckets`` contiguous ranges of ``order_col`` a row falls in."""
    keyed = df.withColumn("_key", _ordering_key(order_col, df))
    if buckets <= 1:
        return keyed.withColumn("_bucket", F.lit(0))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = keyed.select(F.percentile_approx("_key", cuts, 10000)).scalar()
    with_bounds = keyed.withColumn("_bounds", bounds)
    counted = with_bounds.withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("_key"))))
    return counted.drop("_bounds")


def _bucket_offsets(bucketed: DataFrame, value_col: str | None) -> DataFrame:
    """Rows and sums before each bucket; one row per bucket."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value_col is not None:
        aggs.append(F.sum(value_col).alias("_s"))
    per_bucket = bucketed.groupBy("_bucket").agg(*aggs)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before")]
    if value_col is not None:
        cols.append(F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum_before"))
    return per_bucket.select("_bucket", *cols)


def running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over this row and all rows before it."""
    bucketed = with_bucket(df, order_col, buckets)
    offsets = _bucket_offsets(bucketed, value_col)
    inside = Window.partitionBy("_bucket").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = bucketed.join(F.broadcast(offsets), "_bucket")
    out = joined.withColumn(out_col, F.col("_sum_before") + F.sum(value_col).over(inside))
    return out.drop("_bucket", "_key", "_rows_before", "_sum_before")


def with_row_index(df: DataFrame, order_col: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_idx``: the row's 1-based position in ``order_col`` order."""
    bucketed = with_bucket(df, order_col, buckets)
    offsets = _bucket_offsets(bucketed, None)
    inside = Window.partitionBy("_bucket").orderBy("_key")
    joined = bucketed.join(F.broadcast(offsets), "_bucket")
    out = joined.withColumn("_idx", F.col("_rows_before") + F.row_number().over(inside))
    return out.drop("_bucket", "_key", "_rows_before")


def trailing_row_mean(
    df: DataFrame, order_col: str, value_col: str, k: int, out_col: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add ``out_col``: the mean of ``value_col`` over this row and the ``k - 1`` rows before it.

    Each row is copied to the ``k`` positions whose frame contains it, and the
    copies are averaged per position: at most ``k`` times the rows, grouped by
    position, with no single-task step.
    """
    indexed = with_row_index(df, order_col, buckets)
    spread = indexed.select(
        F.explode(F.sequence(F.col("_idx"), F.col("_idx") + (k - 1))).alias("_idx"), F.col(value_col).alias("_v")
    )
    means = spread.groupBy("_idx").agg(F.avg("_v").alias(out_col))
    return indexed.join(means, "_idx").drop("_idx")
