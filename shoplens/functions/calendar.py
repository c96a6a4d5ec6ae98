"""The calendar dimension of the sales schema, generated instead of shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and order of the calendar table.
CALENDAR_COLUMNS = [
    "dateid", "years", "theyear", "month", "day", "weekday", "week", "quarter", "period", "halfmonth",
]


def calendar_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` (``yyyy-MM-dd``, inclusive).

    ``dateid`` is the unpadded ``yyyy-M-d`` text the order headers use as a join
    key; ``years`` is ``yyyyMM``; ``weekday`` and ``week`` follow ISO 8601
    (Monday = 1); ``period`` is the ten-day period (days 21-31 are period 3) and
    ``halfmonth`` is 1 for days 1-15. Spark expands the day sequence on an
    executor, so the driver only sends the two bounds.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("d")
    )
    return days.select(
        F.date_format("d", "yyyy-M-d").alias("dateid"),
        (F.year("d") * 100 + F.month("d")).cast("int").alias("years"),
        F.year("d").cast("int").alias("theyear"),
        F.month("d").cast("int").alias("month"),
        F.dayofmonth("d").cast("int").alias("day"),
        (F.weekday("d") + 1).cast("int").alias("weekday"),
        F.weekofyear("d").cast("int").alias("week"),
        F.quarter("d").cast("int").alias("quarter"),
        F.least(F.lit(3), F.floor((F.dayofmonth("d") - 1) / 10) + 1).cast("int").alias("period"),
        F.when(F.dayofmonth("d") <= 15, 1).otherwise(2).cast("int").alias("halfmonth"),
    )
