"""Daily clicks of each ad that may be charged for, without those of users who click one ad too often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.sources.clicks import parse_click_lines, read_click_lines
from shoplens.sources.tables import table_path
from shoplens.workspace import fresh_dir


def barred_users(clicks: DataFrame, limit: int = 10) -> DataFrame:
    """``user, barred_at``: the first moment at which a user has over ``limit`` clicks on one ad within a UTC day."""
    day = F.timestamp_millis("ts").cast("date")
    by_time = Window.partitionBy("user", "ad", "_day").orderBy("ts")
    # Spark keeps only the first limit + 1 clicks of a group in each task before it shuffles them.
    over = clicks.withColumn("_day", day).withColumn("_n", F.row_number().over(by_time)).where(F.col("_n") == limit + 1)
    return over.groupBy("user").agg(F.min("ts").alias("barred_at"))


def chargeable_clicks(clicks: DataFrame, barred: DataFrame) -> DataFrame:
    """``day, ad, accepted, refused``: clicks later than their user's ``barred_at`` are refused, on every ad and day."""
    late = F.coalesce(F.col("ts") > F.col("barred_at"), F.lit(False))
    known = clicks.join(barred, "user", "left").select(F.timestamp_millis("ts").cast("date").alias("day"), "ad", late.alias("late"))
    return known.groupBy("day", "ad").agg(F.count_if(~F.col("late")).alias("accepted"), F.count_if("late").alias("refused"))


def ad_clicks_without_abuse(spark: SparkSession, tables: str, target: str | None = None, limit: int = 10) -> DataFrame:
    """Accepted and refused clicks per day and ad; the barred users are written to ``target``."""
    out = target or fresh_dir(spark, "barred-users")
    clicks = parse_click_lines(read_click_lines(spark, table_path(tables, "ad_click_lines")))
    barred_users(clicks, limit).write.parquet(out)
    return chargeable_clicks(clicks, spark.read.parquet(out))
