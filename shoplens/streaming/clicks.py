"""Click-log streams: sliding event-time windows, running top-3, bucket histogram.

Click lines are parsed exactly as in the batch reports. Event time is ``ts``
(epoch milliseconds, UTC). Windows are aligned to the epoch, so the results do
not depend on how the log is cut into micro-batches, and late lines are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.clicks import click_counts, top_ads_by_province
from shoplens.sources.clicks import parse_click_lines
from shoplens.sources.tables import CLICK_LINES_SCHEMA
from shoplens.streaming.runner import (
    SnapshotSink,
    count_by_batch,
    latest_snapshot,
    run_to_end,
    start_stream,
    stream_table,
)
from shoplens.workspace import fresh_dir


def timed_clicks(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    """Valid clicks with ``event_time`` from ``ts``; optional watermark on it."""
    clicks = parse_click_lines(lines).withColumn("event_time", F.timestamp_millis("ts"))
    return clicks.withWatermark("event_time", watermark) if watermark else clicks


def windowed_ad_clicks(clicks: DataFrame, length: int = 6, slide: int = 3) -> DataFrame:
    """``window_start, window_end, ad, clicks`` over sliding event-time windows."""
    return clicks.groupBy(
        F.window("event_time", f"{length} seconds", f"{slide} seconds").alias("w"), "ad"
    ).agg(F.count(F.lit(1)).alias("clicks")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ad", "clicks"
    )


def ad_bucket_histogram(clicks: DataFrame, seconds: int = 2, buckets: int = 10) -> DataFrame:
    """``batch_start, bucket, n``: clicks per ``seconds`` interval and ad mod ``buckets``."""
    bucket = F.pmod(F.col("ad").try_cast("decimal(38,0)"), F.lit(buckets)).cast("int")
    return clicks.groupBy(
        F.window("event_time", f"{seconds} seconds").alias("w"), bucket.alias("bucket")
    ).agg(F.count(F.lit(1)).alias("n")).select(F.col("w.start").alias("batch_start"), "bucket", "n")


# Jobs over a folder holding the shop's tables ---------------------------------


def _clicks(spark: SparkSession, tables: str) -> DataFrame:
    return timed_clicks(stream_table(spark, tables, "ad_click_lines", CLICK_LINES_SCHEMA))


def stream_ad_click_windows(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Clicks per ad over 6-second event-time windows sliding by 3 seconds."""
    return count_by_batch(_clicks(spark, tables), windowed_ad_clicks, work or fresh_dir(spark, "stream-ad-windows"), "clicks")


def stream_ad_bucket_histogram(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Clicks per 2-second interval of click time and ad bucket modulo ten."""
    return count_by_batch(_clicks(spark, tables), ad_bucket_histogram, work or fresh_dir(spark, "stream-ad-buckets"), "n")


def stream_ad_top3_by_province(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Running top three ads per province, written after every batch.

    The counts per (province, ad) live in the state store (complete mode
    emits them all, one row per pair seen); each batch ranks that snapshot.
    """
    root = work or fresh_dir(spark, "stream-ad-top3")
    counts = click_counts(_clicks(spark, tables))
    sink = SnapshotSink(f"{root}/out", transform=lambda snapshot: top_ads_by_province(snapshot, 3))
    run_to_end(start_stream(counts, sink, f"{root}/checkpoint", "complete"))
    return latest_snapshot(spark, f"{root}/out")
