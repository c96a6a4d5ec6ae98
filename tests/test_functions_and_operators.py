from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.functions.binary import be_bytes_to_int, be_bytes_to_long, int_to_be_bytes, utf8_text
from shoplens.functions.calendar import CALENDAR_COLUMNS, calendar_dimension
from shoplens.functions.text import split_keep_inner, vocab_tokens, whitespace_tokens
from shoplens.operators.aggregates import nan_average, nan_average_sql, register_nan_average, observe_count
from shoplens.operators.layout import partition_contents, partition_layout, place_by_key
from shoplens.operators.numbering import dense_index, number_in_order
from shoplens.operators.sampling import sample_bernoulli, sample_poisson
from shoplens.sources.tables import read_named


def test_split_follows_java_rules(spark):
    rows = [("a,,b,",), (",a",), ("",), (",,,",), (None,), ("x",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(split_keep_inner("v", ",")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], None, ["x"]]


def test_space_split_keeps_tabs_and_inner_empties(spark):
    df = spark.createDataFrame([("a\tb  c ",), ("   ",), (" x",)], "v string")
    got = [r[0] for r in df.select(split_keep_inner("v", " ")).collect()]
    assert got == [["a\tb", "", "c"], [], ["", "x"]]


def test_tokenizers(spark):
    df = spark.createDataFrame([("Red fox, the\tden  é",)], "v string")
    ws, vocab = df.select(whitespace_tokens("v"), vocab_tokens("v")).first()
    assert ws == ["Red", "fox,", "the", "den", "é"]
    assert vocab == ["red", "fox", "the", "den"]


def test_byte_codecs_round_trip(spark):
    df = spark.createDataFrame([(1001,), (-1,), (0,), (2**31 - 1,), (-(2**31),)], "k bigint")
    out = df.select(
        "k",
        F.hex(int_to_be_bytes("k", 4)).alias("h4"),
        be_bytes_to_int(int_to_be_bytes("k", 4)).alias("back4"),
        be_bytes_to_long(int_to_be_bytes("k", 8)).alias("back8"),
    ).collect()
    assert out[0]["h4"] == "000003E9" and out[1]["h4"] == "FFFFFFFF"
    for r in out:
        assert r["back4"] == r["k"] and r["back8"] == r["k"]


def test_invalid_utf8_is_replaced(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),)], "b binary")
    assert df.select(utf8_text("b")).first()[0] == "a�b"


def test_calendar_matches_the_shipped_calendar(spark, sf001):
    got = calendar_dimension(spark, "2016-01-01", "2022-12-31")
    want = read_named(spark, sf001, "calendar_days")
    assert got.columns == CALENDAR_COLUMNS
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_calendar_periods(spark):
    cal = calendar_dimension(spark, "2007-01-01", "2007-01-31").where(F.col("day").isin(10, 11, 15, 16, 21, 31))
    rows = cal.orderBy("day").select("period", "halfmonth").collect()
    assert [r[0] for r in rows] == [1, 2, 2, 2, 3, 3]
    assert [r[1] for r in rows] == [1, 1, 1, 2, 2, 2]


def test_numbering_with_a_hot_key_matches_brute_force(spark):
    rng = random.Random(5)
    # One key holds about a third of the rows; order values repeat within keys.
    rows = [("hot" if rng.random() < 0.34 else f"k{rng.randrange(40)}", rng.randrange(500), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, o int, id int")
    got = number_in_order(df, ["o", "id"], "n", ["key"], start=1, buckets=7).collect()
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for n, r in enumerate(ordered, 1):
            expected[r[2]] = n
    assert {r["id"]: r["n"] for r in got} == expected


def test_dense_index_is_dense_and_ordered(spark):
    seqs = random.Random(1).sample(range(10**6), 777)
    df = spark.createDataFrame([(f"u{s}", s) for s in seqs], "user string, first_seq long")
    got = dense_index(df, "first_seq", "idx", buckets=5).collect()
    ranks = {s: i for i, s in enumerate(sorted(seqs))}
    assert sorted(r["idx"] for r in got) == list(range(777))
    assert all(r["idx"] == ranks[r["first_seq"]] for r in got)


def test_samples_stay_within_bounds(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("line"))
    n = 20000
    half = sample_bernoulli(df, 0.5, seed=3)
    assert abs(half.count() - n / 2) <= 2 * math.sqrt(n) + 1
    assert sorted(r[0] for r in half.collect()) == sorted(r[0] for r in sample_bernoulli(df, 0.5, seed=3).collect())
    assert max(Counter(r[0] for r in half.collect()).values()) == 1
    pois = sample_poisson(df, 2.0, seed=2)
    copies = Counter(r[0] for r in pois.collect())
    assert abs(sum(copies.values()) - 2 * n) <= 4 * math.sqrt(2 * n) + 1
    assert abs((n - len(copies)) / n - math.exp(-2)) <= 4 / math.sqrt(n)


def test_partition_layout_matches_actual_placement(spark):
    rows = [(str(p), i) for i, p in enumerate([1, 2, 3, 8, 8, 15, 22, 0, 7, 14])]
    df = spark.createDataFrame(rows, "province string, v int")
    report = {r[0]: (r[1], r[2]) for r in partition_layout(df, "province", 7).collect()}
    actual = {r[0]: r[1] for r in partition_contents(place_by_key(df, "province", 7), 7).collect()}
    assert {k: v[0] for k, v in report.items()} == actual
    assert report[1] == (5, 4) and report[0] == (3, 3) and report[4] == (0, 0)


@pytest.mark.parametrize(
    "values,expected", [([1, 2, None], 1.5), ([None], float("nan")), ([], float("nan")), ([2.9], 2.0), ([-2.9, 5.0], 1.5)]
)
def test_nan_average(spark, values, expected):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "salary double")
    got = df.agg(nan_average("salary")).first()[0]
    df.createOrReplaceTempView("members")
    register_nan_average(spark)
    via_sql = spark.sql(nan_average_sql("members", "salary")).first()[0]
    for value in (got, via_sql):
        assert (math.isnan(value) and math.isnan(expected)) or value == expected


def test_observed_count_counts_written_rows(spark, scratch):
    df = spark.range(1234).repartition(5)
    observed, obs = observe_count(df)
    observed.write.parquet(f"{scratch}/out")
    assert obs.get["n"] == 1234
