"""Window and interval counts over several arrivals and restarts; previews, envelopes and running queries."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shoplens.plans.segmentation import json_envelope
from shoplens.sources.tables import CLICK_LINES_SCHEMA, TEXT_LINES_SCHEMA
from shoplens.streaming import clicks, words
from shoplens.streaming.runner import AppendSink, start_or_reuse, start_stream, stream_files

NOON = dt.datetime(2024, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def _click_parts(spark):
    at = int(NOON.timestamp() * 1000)
    lines = [f"{at + 700 * k} 1 1 {k} {k % 3}" for k in range(30)]
    return [spark.createDataFrame([(line,) for line in part], CLICK_LINES_SCHEMA) for part in (lines[20:], lines[:10] + ["broken"], lines[10:20])]


def _feed_parts(spark):
    rows = [("f", k, "b a  a" if k % 2 else "c", NOON + dt.timedelta(seconds=k)) for k in range(12)]
    return [spark.createDataFrame(part, TEXT_LINES_SCHEMA) for part in (rows[6:], rows[:3], rows[3:6])]


JOBS = {
    "ad_click_lines": (clicks.stream_ad_click_windows, clicks.stream_ad_bucket_histogram, clicks.stream_ad_top3_by_province),
    "text_lines": (words.stream_batch_word_count, words.stream_sliding_word_counts, words.stream_word_frequencies, words.stream_batch_sorted_word_count),
}


@pytest.mark.parametrize("table, parts", [("ad_click_lines", _click_parts), ("text_lines", _feed_parts)])
def test_counts_are_the_same_in_one_arrival_or_many(spark, scratch, table, parts):
    parts = parts(spark)
    for k, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/whole/{table}.parquet")
    for job in JOBS[table]:
        want = _rows(job(spark, f"{scratch}/whole"))
        for part in parts:  # the latest first, and a new run for each
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/{job.__name__}/{table}.parquet")
            got = _rows(job(spark, f"{scratch}/{job.__name__}", f"{scratch}/{job.__name__}-work"))
        assert got == want, job.__name__


def test_windows_and_ranks_of_a_small_feed(spark, scratch):
    rows = [("f", 1, "b a a", NOON), ("f", 2, "b", NOON + dt.timedelta(seconds=4)), ("f", 3, "c", NOON + dt.timedelta(seconds=5))]
    spark.createDataFrame(rows, TEXT_LINES_SCHEMA).write.parquet(f"{scratch}/text_lines.parquet")
    ranked = words.stream_batch_sorted_word_count(spark, scratch).collect()
    assert sorted((r.batch_start.second, r["rank"], r.word, r.n) for r in ranked) == [(0, 1, "a", 2), (0, 2, "b", 2), (5, 1, "c", 1)]
    shown = words.stream_preview(spark, scratch, n=1).collect()
    assert sorted((r.batch_start.second, r.word, r.n) for r in shown) == [(0, "a", 2), (5, "c", 1)]


def test_envelopes_hold_the_terms(spark):
    terms = 'a "b"\t语'
    row = json_envelope(spark.createDataFrame([("f", 1, terms)], "file_name string, line_no bigint, terms string")).first()
    assert (row.file_name, row.line_no, row.envelope) == ("f", 1, json.dumps({"ret": 0, "msg": "OK", "terms": terms}, ensure_ascii=False, separators=(",", ":")))


def test_a_running_query_is_reused(spark, scratch):
    spark.createDataFrame([("x",)], CLICK_LINES_SCHEMA).write.parquet(f"{scratch}/in/a")

    def start():
        lines = stream_files(spark, f"{scratch}/in/*", CLICK_LINES_SCHEMA)
        return start_stream(lines, AppendSink(f"{scratch}/out"), f"{scratch}/checkpoint", "append", "reused", available_now=False, processing_time="1 second")

    first = start_or_reuse(spark, "reused", start)
    try:
        assert start_or_reuse(spark, "reused", start).runId == first.runId
    finally:
        first.stop()
    again = start_or_reuse(spark, "reused", start)
    again.stop()
    assert again.runId != first.runId
