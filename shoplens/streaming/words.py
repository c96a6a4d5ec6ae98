"""Word counts over the text feed read as a stream.

Four kinds of count, easy to confuse:

* per batch   - counts per 5-second interval of arrival time, reset each interval;
* running     - totals over everything so far, the whole table after each batch;
* per record  - for every occurrence, the count of its word up to and including it;
* sliding     - counts per 6-second window starting every 3 seconds.

Intervals and windows are taken on ``received_at`` (arrival time), aligned to
the epoch, so results do not depend on how the input is cut into micro-batches.
The jobs store partial counts per micro-batch, so late rows are never dropped and no
window stays in memory. The counting functions also run on a stream itself; there a
watermark bounds the state of old windows, and rows later than it are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import split_keep_inner
from shoplens.operators.numbering import number_in_order
from shoplens.sources.tables import TEXT_LINES_SCHEMA
from shoplens.streaming.runner import (
    FILES_PER_BATCH,
    AppendSink,
    SnapshotSink,
    all_batches,
    count_by_batch,
    latest_snapshot,
    run_to_end,
    start_or_reuse,
    start_stream,
    stream_table,
)
from shoplens.workspace import fresh_dir


def timed_words(lines: DataFrame) -> DataFrame:
    """``received_at, file_name, line_no, position, word`` per token occurrence."""
    return lines.select(
        "received_at", "file_name", "line_no",
        F.posexplode(split_keep_inner("line", " ")).alias("position", "word"),
    ).withColumn("position", F.col("position").cast("int"))


def _watermarked(df: DataFrame, watermark: str | None) -> DataFrame:
    return df.withWatermark("received_at", watermark) if watermark else df


def interval_word_counts(lines: DataFrame, seconds: int = 5, watermark: str | None = None) -> DataFrame:
    """``batch_start, word, n`` per ``seconds``-long interval of arrival time."""
    words = _watermarked(timed_words(lines), watermark)
    return words.groupBy(F.window("received_at", f"{seconds} seconds").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("w.start").alias("batch_start"), "word", "n")


def sliding_word_counts(lines: DataFrame, length: int = 6, slide: int = 3, watermark: str | None = None) -> DataFrame:
    """``window_start, window_end, word, n`` over sliding arrival-time windows."""
    words = _watermarked(timed_words(lines), watermark)
    return words.groupBy(
        F.window("received_at", f"{length} seconds", f"{slide} seconds").alias("w"), "word"
    ).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"
    )


def running_totals(lines: DataFrame) -> DataFrame:
    """``word, total`` over the whole stream so far (use complete mode)."""
    return timed_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def rank_within_batch(counts: DataFrame) -> DataFrame:
    """Number each interval's words from 1 by count descending, then word."""
    ranked = number_in_order(counts.withColumn("_less", -F.col("n")), ["_less", "word"], "rank", ["batch_start"], start=1)
    return ranked.select("batch_start", F.col("rank").cast("int").alias("rank"), "word", "n")


def preview_rows(counts: DataFrame, n: int = 10) -> DataFrame:
    """At most ``n`` rows of each interval's word count."""
    w = Window.partitionBy("batch_start").orderBy(F.col("n").desc(), F.col("word"))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def number_occurrences(occurrences: DataFrame) -> DataFrame:
    """``running_n``: how often a word had occurred up to and including each occurrence.

    Order is by arrival time, then file, line and position, so a line that was
    read late still counts at the time it arrived.
    """
    order = ["received_at", "file_name", "line_no", "position"]
    return number_in_order(occurrences, order, "running_n", ["word"], start=1).select(
        "file_name", "line_no", "position", "word", F.col("running_n").cast("bigint").alias("running_n")
    )


def console_preview(counts_stream: DataFrame, n: int = 10, checkpoint: str | None = None):
    """Print the first ``n`` rows of every micro-batch on the console."""
    writer = counts_stream.writeStream.outputMode("update").format("console").option("numRows", n)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.option("truncate", False).start()


# Jobs over a folder holding the shop's tables ---------------------------------


def _feed(spark: SparkSession, tables: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    return stream_table(spark, tables, "text_lines", TEXT_LINES_SCHEMA, max_files_per_trigger)


def stream_batch_word_count(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Word counts per 5-second interval of arrival, each interval on its own."""
    return count_by_batch(_feed(spark, tables), interval_word_counts, work or fresh_dir(spark, "stream-batch-words"), "n")


def stream_batch_sorted_word_count(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The per-interval word count, ranked within each interval."""
    return rank_within_batch(stream_batch_word_count(spark, tables, work))


def stream_preview(spark: SparkSession, tables: str, work: str | None = None, n: int = 10) -> DataFrame:
    """The first rows of each interval's word count."""
    return preview_rows(stream_batch_word_count(spark, tables, work), n)


def stream_sliding_word_counts(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Word counts over 6-second windows sliding by 3 seconds."""
    return count_by_batch(_feed(spark, tables), sliding_word_counts, work or fresh_dir(spark, "stream-sliding-words"), "n")


def stream_running_totals(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Running word totals; every batch writes the totals of all words so far."""
    root = work or fresh_dir(spark, "stream-running-totals")
    query = start_stream(
        running_totals(_feed(spark, tables)), SnapshotSink(f"{root}/out"), f"{root}/checkpoint", "complete"
    )
    run_to_end(query)
    return latest_snapshot(spark, f"{root}/out")


def stream_running_per_record(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Every word occurrence with the running count of its word."""
    root = work or fresh_dir(spark, "stream-per-record")
    run_to_end(start_stream(timed_words(_feed(spark, tables)), AppendSink(f"{root}/out"), f"{root}/checkpoint", "append"))
    return number_occurrences(all_batches(spark, f"{root}/out"))


def resumable_word_totals(
    spark: SparkSession,
    source: str,
    work: str,
    name: str = "word_totals",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run (or resume) the running word totals over the files under ``source``.

    The query keeps its state and read position in ``work/checkpoint``; calling
    this again after more files arrive continues from there, and a query of
    the same name that is still running is reused instead of started twice.
    Returns the latest totals.
    """
    from shoplens.streaming.runner import stream_files

    def start():
        lines = stream_files(spark, source, TEXT_LINES_SCHEMA, "parquet", glob, max_files_per_trigger)
        return start_stream(
            running_totals(lines), SnapshotSink(f"{work}/out"), f"{work}/checkpoint", "complete", name=name
        )

    run_to_end(start_or_reuse(spark, name, start))
    return latest_snapshot(spark, f"{work}/out")


def spaced_and_han_words(line: Column) -> Column:
    """Words between white space; each Han character is a word and parts the others."""
    return F.regexp_extract_all(line, F.lit(r"(?U)[\u4E00-\u9FFF]|[^\s\u4E00-\u9FFF]+"), F.lit(0))


def stream_word_frequencies(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Word frequencies of the feed, kept up to date batch by batch."""
    counts = lambda batch: batch.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    found = _feed(spark, tables).select(F.explode(spaced_and_han_words(F.col("line"))).alias("word"))
    return count_by_batch(found, counts, work or fresh_dir(spark, "word-frequencies"), "n")
