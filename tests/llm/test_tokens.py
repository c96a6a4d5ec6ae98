"""Token ids, counts and stores against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from shoplens.llm import pieces, token_counts, token_store, vocabulary

ALPHABET = [
    "a", "b", "'", "'s", "'re", " ", "  ", "\n", "\t", "é", "Σ", "İ", "1", "23", "...", "a,", "The.", "<|endoftext|>", "<|endo", "　", "\xa0",
    "\x85", "\x1c", "漢", "字", "é", "😀", "\x00", "THE", "the", "\r\n", " \n ", "=", "==", "▁", "ing",
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def _random_texts(n, length, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, length))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_ids_of_the_whole_text(vocabularies, name):
    encoder = vocabulary.TextEncoder(f"{vocabularies}/{name}")
    assert encoder.kind != "whole"
    for text in _random_texts(4000, 14):
        assert encoder.packed(text) == vocabulary.encode_whole(encoder.tokenizer, text), repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_marks_after_any_letter_or_special_string_keep_the_ids(vocabularies, name):
    encoder = vocabulary.TextEncoder(f"{vocabularies}/{name}")
    words = ["İ", "I", "ß", "µ", "ªÀÿ", "Straße", "don't", "<|endoftext|>", "a<|endoftext|>b", "漢", "x1"]
    for text in [f"{lead}{w}{marks}" for lead in ("", "so ") for w in words for marks in ("", ",", "###", "'", "...\"", "|>")]:
        assert encoder.packed(text) == vocabulary.encode_whole(encoder.tokenizer, text), repr(text)


def test_new_latin_words_skip_the_steps_that_normalise_text(vocabularies, monkeypatch):
    encoder = vocabulary.TextEncoder(f"{vocabularies}/word_bpe_49k.json")
    text = " ".join(f"{a}{b}été{end}" for a in "ABCdef" for b in "xyzÄö" for end in ("", ".", "###"))
    whole, calls = vocabulary.encode_whole, []
    monkeypatch.setattr(vocabulary, "encode_whole", lambda tokenizer, t: calls.append(t) or whole(tokenizer, t))
    assert encoder.packed(text) == whole(encoder.tokenizer, text)
    assert sorted(calls) == ["###", "."]


def test_long_texts_are_counted_as_a_whole(spark, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    texts = _random_texts(12, 2000) + ["x" * 3000, "ab " * 50 + "y" * 900 + " c" * 300, " " * 2000, "", None, "word " * 900, "word " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, 256, 32).collect()}
    library = vocabulary.encoder(path).tokenizer
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in enumerate(texts)}


def test_addressable_codes_round_trip_and_give_single_tokens():
    rng = np.random.default_rng(0)
    for n in (0, 1, 7, 512, 513, 3000):
        for high in (2, 200, 70_000, 2**32 - 1):
            ids = rng.integers(0, high, n).astype("<u4")
            codes = token_store.TokenCodes(token_store.encode_ids(ids))
            assert (codes.all() == ids).all() and codes.size == n
            assert [codes[i] for i in range(n)] == ids.tolist()


def test_store_keeps_document_order_and_every_token(spark, vocabularies, scratch):
    path = f"{vocabularies}/word_bpe_49k.json"
    docs = spark.createDataFrame([(3, "a b c", 1), (None, "x", 2), (1, None, 3), (0, "hello world é", 4), (1, None, 3)], "doc_id long, text string, start int")
    token_store.write_token_store(docs, scratch, path, shard_tokens=3)
    library = vocabulary.encoder(path).tokenizer
    want, at, flat = [], 0, []
    for doc_id, text in [(None, "x"), (0, "hello world é"), (1, ""), (1, ""), (3, "a b c")]:
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at, flat = at + len(ids), flat + ids.tolist()
    assert [tuple(r) for r in token_store.stored_documents(spark, scratch).orderBy("start").collect()] == want
    wanted = spark.range(at + 5).withColumnRenamed("id", "position")
    assert [r.token_id for r in token_store.tokens_at(wanted, scratch).orderBy("position").collect()] == flat


def test_an_empty_table_gives_an_empty_store(spark, vocabularies, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_token_store(docs, scratch, f"{vocabularies}/word_bpe_49k.json")
    assert token_store.stored_documents(spark, scratch).count() == 0


def test_chunked_pieces_equal_the_library(vocabularies):
    model = pieces.PieceModel(f"{vocabularies}/piece_bpe_32k.model")
    rng = random.Random(4)
    for text in filter(None, _random_texts(400, 60)):
        whole, chunk = model.library.normalize(text), rng.choice([1, 3, 7, 20, 50])
        cuts = range(0, len(whole), chunk)
        path = pieces.chosen_states([model.transfer(whole, c, min(c + chunk, len(whole))) for c in cuts])
        ids = [i for c, (a, b) in zip(cuts, path) for i in model.trace(whole, a, b, min(c + chunk, len(whole)))]
        assert ids == model.library.encode(text), repr(text)


def test_encoding_and_decoding_whole_tables(spark, vocabularies):
    path = f"{vocabularies}/piece_bpe_32k.model"
    rows = [(1, "abc def " * 200, "x"), (2, None, "y"), (3, "", "z"), (4, "漢字😀" * 300, None), (1, "abc def " * 200, "x"), (None, " lead  x\n", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = pieces.decode_pieces(pieces.encode_pieces(docs, path, 500, 100), path).collect()
    library = pieces.piece_model(path).library
    assert len(got) == len(rows)
    assert all(list(r.ids) == library.encode(r.text or "") and r.decoded == (r.text or "") for r in got)
    checked = pieces.encode_pieces(docs, path, 500, 100, check=True)
    assert [r.round_trip for r in checked.collect()] == [True] * len(rows)
    assert pieces.encode_pieces(docs.limit(0), path).count() == 0
