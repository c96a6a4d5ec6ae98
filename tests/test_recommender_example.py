"""A small hand-traced rating file and document file through every step."""

from __future__ import annotations

import math

import pytest

from shoplens.plans import recommender as rec
from shoplens.sources.ratings import parse_item_doc_lines, parse_rating_lines

DOCS = ["A::old text", "B::Red fox|the den extra", "C::the english owl", "D::|hidden", "E::lone item", "A::the red red hen"]
RATINGS = [
    "u2::D::5", "u1::B::4", "u3::E::1", "u1::A::3", "u2::A::2", "u2::C::1",
    "u1::B::1", "u2::B::5", "u3::D::2", "u3::A::4", "bad line", "u9::A::x",
]


@pytest.fixture(scope="module")
def prepared(spark):
    ratings = parse_rating_lines(spark.createDataFrame(list(enumerate(RATINGS)), "seq bigint, line string"))
    docs = parse_item_doc_lines(spark.createDataFrame(list(enumerate(DOCS)), "seq bigint, line string"))
    items = rec.items_with_text(docs)
    users = rec.active_users(ratings, items)
    uidx = rec.user_index(ratings, users)
    iidx = rec.item_index(ratings, users, items)
    texts = rec.truncated_documents(docs, iidx)
    vocab = rec.vocabulary(texts)
    return dict(ratings=ratings, docs=docs, items=items, users=users, uidx=uidx, iidx=iidx, texts=texts, vocab=vocab)


def _pairs(df):
    return {tuple(r)[0]: tuple(r)[1] for r in df.collect()}


def test_items_users_and_indexes(prepared):
    assert sorted(r[0] for r in prepared["items"].collect()) == ["A", "B", "C", "E"]
    assert _pairs(prepared["users"]) == {"u1": 3, "u2": 3}
    assert _pairs(prepared["uidx"]) == {"u2": 0, "u1": 1}
    assert _pairs(prepared["iidx"]) == {"B": 0, "A": 1, "C": 2}


def test_matrix_and_stats(prepared):
    m = rec.rating_matrix(prepared["ratings"], prepared["uidx"], prepared["iidx"])
    assert {(r[0], r[1]): r[2] for r in m.collect()} == {(0, 0): 5, (0, 1): 2, (0, 2): 1, (1, 0): 5, (1, 1): 3}
    assert tuple(rec.matrix_stats(m).first()) == (2, 3, 5)


def test_texts_vocabulary_and_features(prepared):
    texts, vocab = prepared["texts"], prepared["vocab"]
    assert _pairs(texts) == {0: "Red fox the den", 1: "the red red hen", 2: "the english owl"}
    assert _pairs(vocab) == {"den": 0, "fox": 1, "hen": 2, "owl": 3, "red": 4}
    idf = _pairs(rec.term_idf(texts, vocab))
    assert math.isclose(idf["red"], math.log(4 / 3) + 1)
    assert all(math.isclose(idf[t], math.log(2) + 1) for t in ("den", "fox", "hen", "owl"))
    assert _pairs(rec.token_sequences(texts, vocab)) == {0: [2, 1], 1: [5, 5, 3], 2: [4]}
    counts = {(r[0], r[1]): r[2] for r in rec.document_term_counts(texts, vocab).collect()}
    assert counts == {(0, 0): 1, (0, 1): 1, (0, 4): 1, (1, 2): 1, (1, 4): 2, (2, 3): 1}
