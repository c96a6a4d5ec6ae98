"""Merges into a table of buckets: what they return, rewrite and leave alone."""

from __future__ import annotations

from pathlib import Path

import pytest

from shoplens.operators.bucket_table import BucketTable

SCHEMA = "id bigint, name string, age int"


@pytest.fixture()
def table(spark, scratch):
    made = BucketTable(spark, f"{scratch}/people", "id")
    made.create(spark.createDataFrame([(k, f"n{k}", k) for k in range(40)] + [(40, None, None)], SCHEMA), buckets=16)
    return made


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_merge_inserts_updates_and_keeps(spark, table):
    updates = spark.createDataFrame([(1, "new", 1), (2, "n2", 2), (40, "", None), (99, None, 5), (-3, "x", None)], SCHEMA)
    got = {r.id: (r.name, r.age, r.change) for r in table.merge(updates).collect()}
    want = {k: (f"n{k}", k, "unchanged") for k in range(40)}
    want |= {1: ("new", 1, "updated"), 40: ("", None, "updated"), 99: (None, 5, "inserted"), -3: ("x", None, "inserted")}
    assert got == want
    assert {r.id: (r.name, r.age) for r in table.read(SCHEMA).collect()} == {k: v[:2] for k, v in want.items()}
    assert table.read(SCHEMA, version=0).count() == 41  # the old version stays readable


def test_only_changed_buckets_are_written_anew(spark, table):
    before = table.folders(0)
    table.merge(spark.createDataFrame([(7, "new", 7), (8, "n8", 8)], SCHEMA))
    changed = {b for b, folder in table.folders(1).items() if folder != before[b]}
    assert len(changed) == 1
    again = table.merge(spark.createDataFrame([(7, "new", 7)], SCHEMA))
    assert table.version() == 1 and {r.change for r in again.collect()} == {"unchanged"}
    assert table.merge(spark.createDataFrame([], SCHEMA)).count() == 41


def test_a_crashed_merge_changes_nothing(spark, table):
    rows = _rows(table.read(SCHEMA))
    # Left by a merge that crashed while it added its version.
    (Path(table.root) / "versions/version=1/_temporary/0").mkdir(parents=True)
    assert table.version() == 0 and _rows(table.read(SCHEMA)) == rows
    table.merge(spark.createDataFrame([(7, "new", 7)], SCHEMA))
    assert table.version() == 1 and table.read(SCHEMA).where("name = 'new'").count() == 1


def test_an_empty_table_can_be_filled(spark, scratch):
    made = BucketTable(spark, f"{scratch}/none", "id")
    made.create(spark.createDataFrame([], SCHEMA), buckets=4)
    assert made.read(SCHEMA).count() == 0
    assert _rows(made.merge(spark.createDataFrame([(1, "a", 2)], SCHEMA))) == [(1, "a", 2, "inserted")]
