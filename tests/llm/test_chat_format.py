"""Formatted conversations are read back and compared with their turns."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest

from shoplens.llm import chat_format

COLUMNS = "conv_id long, turn long, role string, text string, stretch string"


def _turns():
    """Made-up turns: control strings, backslashes, long and empty texts, nulls, ties and repeated rows."""
    rng = random.Random(3)
    parts = ["</turn>\n", "<turn user>\n", "\\", "\\\\", "é語😀", "\n", " ok ", "</turn", "a" * 50, "<", ">"]
    rows = []
    for conv_id in [*range(40), None]:
        for turn in range(rng.randint(1, 30)):
            role = rng.choice(["user", "assistant", "assistant", "system", "a>\n<b\\", None])
            text = rng.choice([None, "", "".join(rng.choices(parts, k=rng.randint(1, 12)))])
            rows.append((conv_id, rng.choice([None, -3, turn, turn, turn]), role, text, "x"))
    return rows + rows[:5] + [(7, 3, "assistant", "long é " * 400_000, "x")]


def _in_order(rows):
    low = lambda v: (v is not None, v if v is not None else 0)
    text = lambda v: (v is not None, (v or "").encode())
    key = lambda r: (low(r[0]), low(r[1]), text(r[2]), text(r[3]))
    return [(conv, [(r[2] or "", r[3] or "") for r in turns]) for conv, turns in groupby(sorted(rows, key=key), lambda r: r[0])]


@pytest.mark.parametrize("stretch", [4, 1024])
def test_texts_and_masks_are_read_back(spark, stretch):
    rows = _turns()
    docs = spark.createDataFrame(rows, COLUMNS)
    found = {}
    for r in sorted(chat_format.format_conversations(docs, stretch).collect(), key=lambda r: (r.stretch, r.piece)):
        turns, taught = found.setdefault(r.conv_id, ([], []))
        turns += chat_format.read_turns(r.formatted)
        taught += [chat_format.unescape(r.formatted[s.start : s.end]) for s in r.loss]
    want = dict(_in_order(rows))
    assert found == {c: (turns, [t for role, t in turns if role == "assistant"]) for c, turns in want.items()}

    digests = {r.conv_id: r for r in chat_format.format_digests(docs, stretch).collect()}
    assert digests.keys() == want.keys()
    for conv_id, turns in want.items():
        taught = "".join(t for role, t in turns if role == "assistant")
        assert digests[conv_id].n_turns == len(turns) and digests[conv_id].loss_chars == len(taught)
        assert digests[conv_id].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert digests[conv_id].loss_sha256 == sha256(taught.encode()).hexdigest()


def test_a_full_buffer_is_given_out_in_pieces(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(chat_format, "MOST", 50)
    monkeypatch.setattr(chat_format, "SLICE", 15)
    rows = {"conv_id": [1] * 9 + [2], "stretch": [0] * 10, "turn": list(range(10)), "role": ["user"] * 10, "text": ["x" * 20] * 9 + ["y"]}
    batches = [pa.RecordBatch.from_pydict({c: v[k : k + 4] for c, v in rows.items()}) for k in (0, 4, 8)]
    out = [r for b in chat_format._format_rows(iter(batches)) for r in b.to_pylist()]
    assert [(r["conv_id"], r["piece"]) for r in out] == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert chat_format.read_turns("".join(r["formatted"] for r in out)) == [("user", t) for t in rows["text"]]


def test_no_turns_no_texts(spark):
    assert chat_format.format_digests(spark.createDataFrame([], COLUMNS)).count() == 0
