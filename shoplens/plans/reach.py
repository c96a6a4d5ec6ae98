"""How many different users each ad reached in any run of days.

Users who click on several days count once, so daily numbers can't be added up. Each ad
and day is therefore saved as a sketch of its users: at most some ten kilobytes,
however many there are. Sketches of several days merge into one, so any period is
answered from them without the clicks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.clicks import parse_click_lines, read_click_lines
from shoplens.sources.tables import table_path
from shoplens.workspace import fresh_dir

#: Base-2 logarithm of a sketch's registers. The standard error is about 0.7 percent.
PRECISION = 14


def daily_clicks(clicks: DataFrame, start: date, end: date) -> DataFrame:
    """``ad, day, user`` of the clicks from ``start`` to ``end`` (UTC days, both included)."""
    day = F.timestamp_millis("ts").cast("date")
    return clicks.select("ad", day.alias("day"), "user").where(F.col("day").between(F.lit(start), F.lit(end)))


def daily_sketches(days: DataFrame) -> DataFrame:
    """``ad, day, users``: a sketch of the different users of each ad and day."""
    return days.groupBy("ad", "day").agg(F.hll_sketch_agg("user", F.lit(PRECISION)).alias("users"))


def _periods(rows: DataFrame, earliest: Column, end: date) -> DataFrame:
    """``rows`` once for every period that begins between ``earliest`` and their ``day`` and ends on it or later."""
    begun = rows.withColumn("first_day", F.explode(F.sequence(earliest, F.col("day"))))
    return begun.withColumn("last_day", F.explode(F.sequence(F.col("day"), F.lit(end))))


def reach(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """``ad, first_day, last_day, users``: estimated different users of each ad with a click in the period.

    Periods are all runs of days from ``start`` to ``end``.
    """
    merged = _periods(sketches, F.lit(start), end).groupBy("ad", "first_day", "last_day").agg(F.hll_union_agg("users").alias("users"))
    return merged.select("ad", "first_day", "last_day", F.hll_sketch_estimate("users").cast("double").alias("users"))


def exact_reach(days: DataFrame, start: date, end: date) -> DataFrame:
    """``ad, first_day, last_day, exact``: what ``reach`` estimates, counted from the clicks.

    In a period a user counts on the first of their days in it, so each day stands for the
    periods that begin after the user's previous one.
    """
    previous = F.lag("day").over(Window.partitionBy("ad", "user").orderBy("day"))
    earliest = F.coalesce(F.date_add(previous, 1), F.lit(start))
    users = days.distinct().withColumn("earliest", earliest).groupBy("ad", "earliest", "day").agg(F.count(F.lit(1)).alias("n"))
    return _periods(users, F.col("earliest"), end).groupBy("ad", "first_day", "last_day").agg(F.sum("n").alias("exact"))


def ad_reach_any_period(
    spark: SparkSession, tables: str, target: str | None = None, start: date = date(2024, 3, 1), end: date = date(2024, 3, 7)
) -> DataFrame:
    """Different users that each ad reached in every run of days from ``start`` to ``end``.

    Under ``target`` are written ``sketches``, one per ad and day, and ``error``, the largest
    relative error of any ad and period.
    """
    out = target or fresh_dir(spark, "ad-reach")
    days = daily_clicks(parse_click_lines(read_click_lines(spark, table_path(tables, "ad_click_lines"))), start, end)
    daily_sketches(days).write.parquet(f"{out}/sketches")
    answers = reach(spark.read.parquet(f"{out}/sketches"), start, end)
    both = answers.join(exact_reach(days, start, end), ["ad", "first_day", "last_day"])
    both.agg(F.max(F.abs(F.col("users") / F.col("exact") - 1)).alias("largest_error")).write.parquet(f"{out}/error")
    return answers
