"""Member profiles, stores' monthly sales and streamed word frequencies on small made-up rows."""

from __future__ import annotations

from collections import Counter

from shoplens.plans.baskets import monthly_sales
from shoplens.plans.profiles import conflicting_members, updated_profiles
from shoplens.streaming import words


def test_profiles_take_the_newest_address_and_phone(spark):
    # Names, cities and numbers are made up for this test.
    members = spark.createDataFrame(
        [("a", 30, 1.5, "X", "1", "9"), ("a", 30, 1.5, "X", "1", "9"), ("b", 1, 2.0, "Y", None, "8"), ("c", 1, None, "Z", "3", None), ("c", 2, None, "Z", "3", None), (None, 1, None, None, None, None)],
        "name string, age bigint, salary double, city string, postcode string, phone string",
    )
    contacts = spark.createDataFrame(
        [("a", 0, 5, 0, "N", None, None), ("a", 0, 4, 9, "O", "7", None), ("b", 1, 3, 0, None, None, "11"), ("b", 1, 3, 1, None, None, "12"), ("z", 1, 3, 1, None, None, "1")],
        "name string, tag int, log_offset bigint, partition_id int, city string, postcode string, phone string",
    )
    got = {r["name"]: tuple(r)[1:] for r in updated_profiles(members, contacts).collect()}
    assert got == {"a": (30, 1.5, "N", None, "9", True, False), "b": (1, 2.0, "Y", None, "12", False, True)}
    assert sorted(r["age"] for r in conflicting_members(members).collect()) == [1, 2]


def test_months_stand_beside_the_same_month_a_year_before(spark):
    orders = spark.createDataFrame([("o1", "s", "d1"), ("o2", "s", "d2"), ("o3", "", "d2"), ("o4", "s", "none")], "ordernumber string, locationid string, dateid string")
    lines = spark.createDataFrame([("o1", 0.1), ("o1", 0.2), ("o2", 5.0), ("o3", 1.0), ("o4", 9.0)], "ordernumber string, amount double")
    calendar = spark.createDataFrame([("d1", 202001), ("d2", 202101)], "dateid string, years int")
    got = sorted(map(tuple, monthly_sales(orders, lines, calendar).collect()))
    assert got == [("", 202101, 1, 1.0, None), ("s", 202001, 1, 0.3, None), ("s", 202101, 1, 5.0, 0.3)]


def test_streamed_frequencies_count_every_character(spark, sf001):
    got = {r["word"]: r["n"] for r in words.stream_word_frequencies(spark, sf001).collect()}
    want = Counter()
    for (line,) in spark.read.parquet(f"{sf001}/text_lines.parquet").select("line").collect():
        for piece in (line or "").split():
            run = ""
            for char in piece + "\u4e00":
                if "\u4e00" <= char <= "\u9fff":
                    want.update([run] if run else [])
                    want[char] += 1
                    run = ""
                else:
                    run += char
            want["\u4e00"] -= 1
    assert got == {w: n for w, n in want.items() if n}
