"""Checking the stored calendar against a generated one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import calendar_dimension
from shoplens.sources.tables import read_named


def compare_calendars(generated: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per ``dateid`` of either side with ``status``: equal, different, missing or extra.

    Values are the generated ones, except for days that only the stored side has.
    """
    columns = [c for c in generated.columns if c != "dateid"]
    both = generated.select("dateid", F.struct(*columns).alias("g")).join(
        stored.select("dateid", F.struct(*columns).alias("s")), "dateid", "full"
    )
    status = F.when(F.col("s").isNull(), "missing").when(F.col("g").isNull(), "extra").when(F.col("g") == F.col("s"), "equal").otherwise("different")
    return both.select("dateid", F.coalesce("g", "s").alias("v"), status.alias("status")).select("dateid", "v.*", "status")


def calendar_check(spark: SparkSession, tables: str, start: str = "2016-01-01", end: str = "2023-12-31") -> DataFrame:
    """Generate the calendar of a range of days and compare it with the stored table."""
    return compare_calendars(calendar_dimension(spark, start, end), read_named(spark, tables, "calendar_days"))
