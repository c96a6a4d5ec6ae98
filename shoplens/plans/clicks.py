"""Ad-click reports: counts, per-province rankings, layouts and samples.

All reports count valid click lines, repeated lines included (clicks, not
distinct users). Counting goes through ``groupBy(province, ad).count()``:
partial aggregation inside each map task collapses a hot ad (one ad holds
about a tenth of the log) to a single row per task before the shuffle, so the
skew never reaches a reducer.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.layout import partition_layout
from shoplens.operators.ranking import top_k_per_group
from shoplens.operators.sampling import sample_bernoulli, sample_by_key, sample_poisson
from shoplens.sources.clicks import (
    invalid_click_lines,
    is_click_line,
    parse_click_lines,
    read_click_lines,
    scan_click_log,
)
from shoplens.sources.tables import table_path, write_quarantine
from shoplens.workspace import fresh_dir


def click_counts(clicks: DataFrame) -> DataFrame:
    """``province, ad, clicks`` over typed click rows."""
    return clicks.groupBy("province", "ad").agg(F.count(F.lit(1)).alias("clicks"))


def top_ads_by_province(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-clicked ads per province; ties cut by ad text ascending."""
    ranked = top_k_per_group(
        counts, ["province"], [F.col("clicks").desc(), F.col("ad").asc()], k, "rank"
    )
    return ranked.select("province", F.col("rank").cast("int").alias("rank"), "ad", "clicks")


def ad_lists_by_province(counts: DataFrame) -> DataFrame:
    """Per province, every ad with its clicks as one list, most clicked first."""
    entries = F.collect_list(F.struct((-F.col("clicks")).alias("neg"), "ad", "clicks"))
    return counts.groupBy("province").agg(
        F.transform(
            F.array_sort(entries),
            lambda e: F.struct(e["ad"].alias("ad"), e["clicks"].alias("clicks")),
        ).alias("ads")
    )


# Jobs over a folder holding the shop's tables ---------------------------------


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_click_lines(spark, table_path(tables, "ad_click_lines"))


def scan_click_log_job(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Typed click rows; malformed lines are written to a quarantine folder."""
    return scan_click_log(
        spark, table_path(tables, "ad_click_lines"), quarantine or fresh_dir(spark, "click-quarantine")
    )


def ad_click_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of clicks per province and ad."""
    return click_counts(parse_click_lines(_lines(spark, tables)))


def ad_top3_by_province(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """The three most-clicked ads of each province; bad lines to quarantine."""
    lines = _lines(spark, tables)
    write_quarantine(invalid_click_lines(lines), quarantine or fresh_dir(spark, "click-quarantine"))
    return top_ads_by_province(click_counts(parse_click_lines(lines)), 3)


def ad_click_lists_by_province(spark: SparkSession, tables: str) -> DataFrame:
    """Per province, the ordered list of (ad, clicks)."""
    return ad_lists_by_province(click_counts(parse_click_lines(_lines(spark, tables))))


def ad_click_partition_layout(spark: SparkSession, tables: str, n: int = 7) -> DataFrame:
    """Rows and distinct provinces landing in each of ``n`` province partitions."""
    return partition_layout(parse_click_lines(_lines(spark, tables)), "province", n)


def ad_click_sample_half(spark: SparkSession, tables: str, seed: int | None = 17) -> DataFrame:
    """Raw click lines sampled without replacement with probability one half."""
    return sample_bernoulli(_lines(spark, tables), 0.5, seed)


def ad_click_sample_poisson(spark: SparkSession, tables: str, seed: int = 2) -> DataFrame:
    """Raw click lines sampled with replacement, two expected copies per line."""
    return sample_poisson(_lines(spark, tables), 2.0, seed)


def keyed_click_sample(spark: SparkSession, tables: str, fraction: float = 0.5, seed: int = 2) -> DataFrame:
    """The valid click lines of a repeatable share of the users, text unchanged."""
    lines = read_click_lines(spark, table_path(tables, "ad_click_lines")).where(is_click_line())
    return sample_by_key(lines, F.get(F.split("line", " ", 6), 3), fraction, seed)


def clicks_by_user(spark: SparkSession, tables: str, lines_per_task: int = 500_000) -> DataFrame:
    """Typed clicks with all of a user's in one task; the tasks grow in number with the log, not in size."""
    lines = _lines(spark, tables)
    tasks = max(spark.sparkContext.defaultParallelism, ceil(lines.count() / lines_per_task))
    return parse_click_lines(lines).repartition(tasks, "user")


def with_session(clicks: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """``clicks`` with ``_session``, which numbers each user's visits: a new one begins after more than ``gap_ms`` without a click."""
    by_time = Window.partitionBy("user").orderBy("ts")
    starts = F.coalesce((F.col("ts") - F.lag("ts").over(by_time) > gap_ms).cast("int"), F.lit(0))
    return clicks.withColumn("_new", starts).withColumn("_session", F.sum("_new").over(by_time)).drop("_new")


def sessions(clicks: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Each user's clicks cut into visits where more than ``gap_ms`` passes without one."""
    return with_session(clicks, gap_ms).groupBy("user", "_session").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_clicks"), F.count_distinct("ad").alias("n_ads"),
    ).drop("_session")


def click_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Visits of every user: start, end, clicks and distinct ads."""
    return sessions(clicks_by_user(spark, tables))
