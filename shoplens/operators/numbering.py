"""Consecutive numbering in a sort order, without a single-task window.

A window with no ``partitionBy`` puts every row in one task. Instead the rows
are range-partitioned on the sort key (Spark samples the bounds, so buckets
come out about equal even when one group key is hot), numbered inside each
bucket, and shifted by the running total of the sizes of the earlier buckets.
The size table has one row per (group, bucket) that holds rows, so the prefix
sum over it stays small. The bucketed rows are checkpointed once, which also
cuts the lineage before the two passes over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.workspace import checkpoint_root


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_in_order(
    df: DataFrame,
    order_cols: Sequence[str],
    index_col: str,
    partition_cols: Sequence[str] = (),
    start: int = 0,
    buckets: int | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Add ``index_col`` = start, start+1, ... in ``order_cols`` order within
    each ``partition_cols`` group (over the whole frame when there is none).

    Rows that tie on every order column get distinct numbers in an arbitrary
    order among themselves. ``size_col`` also gives every row the number of rows
    of its group.
    """
    n = _bucket_count(df, buckets)
    keys = [*partition_cols, *order_cols]
    # The bucket of a row depends on sampled range bounds, so it is fixed once
    # by a reliable checkpoint and both the numbering and the size table read
    # the same assignment.
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *keys)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy(*partition_cols, "_bucket").orderBy(*order_cols)),
    )
    sizes = ranged.groupBy(*partition_cols, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = [F.sum("_size").over(Window.partitionBy(*partition_cols)).alias(size_col)] if size_col else []
    offsets = sizes.select(
        *partition_cols, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"), *whole
    )
    return (
        local.join(offsets, [*partition_cols, "_bucket"])
        .withColumn(index_col, F.col("_offset") + F.col("_local") - 1 + F.lit(start))
        .drop("_bucket", "_local", "_offset")
    )


def dense_index(df: DataFrame, order_col: str, index_col: str, buckets: int | None = None) -> DataFrame:
    """0-based int index over rows with unique ``order_col`` values."""
    out = number_in_order(df, [order_col], index_col, buckets=buckets)
    return out.withColumn(index_col, F.col(index_col).cast("int"))
