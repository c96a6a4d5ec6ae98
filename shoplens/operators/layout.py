"""Placing rows into partitions by key, and reporting how they land.

``place_by_key`` moves rows so that integer key ``k`` lands in partition
``k mod n``. ``partition_layout`` reports the sizes that placement produces
without moving the rows: it aggregates on the computed partition id, so the
report costs one small aggregation instead of a shuffle of every row into
``n`` partitions (which at ``n = 7`` would give seven enormous tasks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_partition(key: Column | str, n: int) -> Column:
    """Partition of a decimal integer key (given as text or number): key mod n, in 0..n-1."""
    c = F.col(key) if isinstance(key, str) else key
    text = c.cast("string")
    # More digits than a decimal holds are folded one by one.
    digits = F.filter(F.split(text, ""), lambda d: d != "")
    folded = F.aggregate(digits, F.lit(0), lambda rest, d: (rest * 10 + d.cast("int")) % n)
    return F.when((F.length(text) > 38) & text.rlike("^[0-9]+$"), folded).otherwise(
        F.pmod(c.try_cast("decimal(38,0)"), F.lit(n)).cast("int")
    )


def place_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Repartition so that each row sits in partition ``key mod n``."""
    return df.repartitionById(n, key_partition(key, n))


def partition_layout(df: DataFrame, key: str, n: int) -> DataFrame:
    """``partition_id, n_rows, n_keys`` for partitions 0..n-1, empty ones included."""
    spark = df.sparkSession
    per_key = df.groupBy(key_partition(key, n).alias("partition_id"), F.col(key)).agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_part = per_key.groupBy("partition_id").agg(
        F.sum("rows").alias("n_rows"), F.count(F.lit(1)).alias("n_keys")
    )
    slots = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return slots.join(per_part, "partition_id", "left").select(
        "partition_id",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
    )


def partition_contents(df: DataFrame, n: int) -> DataFrame:
    """Actual ``partition_id, n_rows`` of a frame with ``n`` partitions, empty ones included."""
    spark = df.sparkSession
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    slots = spark.range(n).select(F.col("id").cast("int").alias("partition_id"))
    return slots.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
