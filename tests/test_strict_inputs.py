"""Malformed input, offset commits, segmentation, keyed samples and the calendar check."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from shoplens.functions.calendar import calendar_dimension
from shoplens.operators.layout import key_partition
from shoplens.operators.sampling import sample_by_key
from shoplens.plans import members, recommender
from shoplens.plans.calendar import compare_calendars
from shoplens.plans.segmentation import mine_dictionary, segment
from shoplens.sources.order_files import failed_files, order_lines_strict_scan, parse_strict
from shoplens.sources.ratings import invalid_rating_lines, parse_rating_lines


def test_only_decimal_numbers_are_ratings(spark):
    bad = ["5d", "4f", "0x1p3", "Infinity", "NaN", "", "1 2"]
    good = ["4", "3.5", "-1.", ".5", " 2 "]
    lines = spark.createDataFrame([(i, f"u::i::{r}::0") for i, r in enumerate(bad + good)], "seq bigint, line string")
    assert [r["seq"] for r in invalid_rating_lines(lines).orderBy("seq").collect()] == list(range(len(bad)))
    assert [r["rating"] for r in parse_rating_lines(lines).orderBy("seq").collect()] == [4.0, 3.5, -1.0, 0.5, 2.0]


def test_one_bad_line_refuses_its_file_only(spark, scratch):
    # Made-up order lines.
    rows = [
        ("a", 1, "SO1, 0 ,\tx 1,+2,1.5,3"), ("a", 2, "SO1,1,02,-1,2.,-2,more,,"), ("b", 1, "SO2,0,x,1,1,1"), ("b", 2, "SO2,1,x,1,1,,"),
        ("b", 3, ""), ("c", 1, "SO3,0,x,1.0,1,1"), ("d", 1, "SO4,0,x,3000000000,1,1"), ("e", 1, "SO5,0,x,1,NaN,1"), ("f", 1, None),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert sorted(map(tuple, failed_files(parse_strict(lines)).collect())) == [("b", 2), ("c", 1), ("d", 1), ("e", 1), ("f", 1)]
    lines.write.parquet(f"{scratch}/stock_line_files.parquet")
    got = order_lines_strict_scan(spark, scratch).orderBy("line_no").collect()
    assert [tuple(r) for r in got] == [("a", 1, "SO1", 0, "x 1", 2, 1.5, 3.0), ("a", 2, "SO1", 1, "02", -1, 2.0, -2.0)]


def test_the_longest_known_word_wins_from_the_left(spark):
    words = spark.createDataFrame([("甲乙",), ("乙丙丁",), ("甲乙丙",), ("丁戊",)], "word string")
    lines = spark.createDataFrame([("f", 1, "甲乙丙丁戊 abc1,己"), ("f", 1, "甲乙丙丁戊 abc1,己"), ("f", 2, "a-b"), ("f", 3, None), ("f", 4, "己庚"), ("f", 5, "")], "file_name string, line_no bigint, line string")
    got = segment(lines, words).orderBy("line_no").collect()
    assert [r["terms"] for r in got] == ["甲乙丙 丁戊 abc1 , 己"] * 2 + ["a - b", "己 庚", ""]


def test_every_frequent_word_is_kept(spark):
    # 3,000 made-up two-character words, each seen twice.
    pairs = [chr(0x4E00 + i) + chr(0x6E00 + i) for i in range(3000)]
    lines = spark.createDataFrame([("f", i, p + " " + p) for i, p in enumerate(pairs)], "file_name string, line_no bigint, line string")
    words = mine_dictionary(lines)
    assert words.count() == len(pairs)
    assert [r["terms"] for r in segment(lines, words).orderBy("line_no").collect()] == [f"{p} {p}" for p in pairs]


def test_keyed_samples_keep_whole_keys_and_grow_with_the_fraction(spark):
    rows = spark.createDataFrame([(str(i % 50), i) for i in range(500)], "user string, n int")
    small, large = (sorted(map(tuple, sample_by_key(rows.repartition(k), F.col("user"), f).collect())) for k, f in ((3, 0.3), (7, 0.5)))
    want = {str(u) for u in range(50) if int(hashlib.md5(f"2:{u}".encode()).hexdigest()[:8], 16) / 2**32 < 0.5}
    assert {u for u, _ in large} == want and len(large) == 10 * len(want)
    assert set(small) < set(large)


def test_calendar_differences_are_named(spark):
    made = calendar_dimension(spark, "2020-01-01", "2020-01-03")
    stored = made.where("day < 3").withColumn("week", F.when(F.col("day") == 2, 9).otherwise(F.col("week"))).unionByName(calendar_dimension(spark, "2021-01-01", "2021-01-01"))
    got = {r["dateid"]: (r["status"], r["week"]) for r in compare_calendars(made, stored).collect()}
    assert got == {"2020-1-1": ("equal", 1), "2020-1-2": ("different", 1), "2020-1-3": ("missing", 1), "2021-1-1": ("extra", 53)}


def test_items_with_text_builds_no_index(spark, sf001, monkeypatch):
    monkeypatch.setattr(recommender, "dense_index", lambda *a, **k: pytest.fail("an index was built"))
    assert recommender.items_with_text_job(spark, sf001).count() > 0


def test_the_age_filter_is_the_same_in_sql(spark):
    rows = spark.createDataFrame([("a", 21), ("b", 22), ("c", None)], "name string, age bigint")
    want = [("b", 22)]
    assert [tuple(r) for r in members.members_older_than(rows).collect()] == want
    assert [tuple(r) for r in members.members_older_than_sql(spark, rows).collect()] == want


def test_keys_of_any_length_have_a_partition(spark):
    keys = ["7", "-3", "9" * 38, "123456789" * 6, "x", None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select(key_partition("k", 7)).collect()
    assert [r[0] for r in rows] == [int(k) % 7 if k and k != "x" else None for k in keys]
