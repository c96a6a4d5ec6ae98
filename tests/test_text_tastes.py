"""Ratings of unseen items predicted from their texts."""

from __future__ import annotations

import math
import random

import pytest

from shoplens.plans import text_tastes
from shoplens.sources.tables import FILE_LINES_SCHEMA


def _files(spark, folder, new_rating=None):
    """A made-up catalogue of two kinds of texts; even users like the first kind, odd ones the second."""
    rng = random.Random(7)
    words = [[f"a{k}" for k in range(15)], [f"b{k}" for k in range(15)]]
    docs = [f"{i}::" + "|".join(rng.choices(words[i % 2 if i % 10 else i // 10 % 2], k=12)) for i in range(100)] + ["777:: | ", "5"]
    kind = lambda i: i % 2 if i % 10 else i // 10 % 2
    ratings = []
    for user in range(20):
        for i in rng.sample(range(100), 40):
            own = 5 if kind(i) == user % 2 else 1
            ratings.append(f"u{user}::{i}::{new_rating if new_rating and i % 10 == 0 else own}")
    ratings += ["u1::777::5", "u1::888880::5", "fresh::20::4", "u2::20::3", "u2::20::2"]
    rows = [("media-docs-0.txt", k, line) for k, line in enumerate(docs)] + [("media-ratings-0.txt", k, line) for k, line in enumerate(ratings)]
    spark.createDataFrame(rows, FILE_LINES_SCHEMA).write.parquet(f"{folder}/import_files.parquet")
    return folder


@pytest.fixture(scope="module")
def first(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalogue"))
    rows = text_tastes.rate_new_items(spark, _files(spark, folder), f"{folder}/out").collect()
    return folder, {(r.user, r.item): r for r in rows}


def test_unseen_items_are_rated_by_their_texts(spark, first):
    folder, got = first
    assert all(item.endswith("0") for _, item in got) and ("u1", "888880") not in got and got["u2", "20"].rating == 2
    assert all(math.isfinite(r.predicted) for r in got.values())
    error = spark.read.parquet(f"{folder}/out/error").first()
    assert error.error < 0.5 * error.error_of_means
    assert 2 < got["fresh", "20"].predicted < 4  # nothing is known about this user


def test_new_ratings_take_no_part_in_training(spark, first, scratch):
    changed = text_tastes.rate_new_items(spark, _files(spark, scratch, new_rating=3)).collect()
    assert {(r.user, r.item): round(r.predicted, 6) for r in changed} == {k: round(r.predicted, 6) for k, r in first[1].items()}


def test_a_saved_model_predicts_the_same(spark, first):
    folder, got = first
    model = text_tastes.load_text_tastes(spark, f"{folder}/out/model")
    texts = spark.createDataFrame([("x", "a1 a2 a3 a4"), ("y", "b1 b2 b3 b4")], "item string, text string")
    pairs = spark.createDataFrame([("u0", "x"), ("u0", "y"), ("u0", "z"), ("nobody", "x")], "user string, item string")
    predicted = {(r.user, r.item): r.predicted for r in model.predict(pairs, texts).collect()}
    assert predicted["u0", "x"] > 4 > 2 > predicted["u0", "y"]
    assert predicted["u0", "z"] == predicted["nobody", "x"] == model.mean
