r"""Conversations as training texts, with a mask over what the assistant says.

A turn becomes ``<turn ROLE>``, a line feed, its text, a line feed and ``</turn>``
with a line feed. A backslash is put before every backslash and control string
inside a text, so no text can open or close a turn, and ``unescape`` gives the
text back.

Texts are assembled by columns: numpy computes each segment's length, place and
scatter indices, and copies headers and contents into one buffer, which becomes
an Arrow column without further copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.workspace import fresh_dir, ship_package

OPEN, MIDDLE, CLOSE = b"<turn ", b">\n", b"\n</turn>\n"
TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>\n(.*?)\n</turn>\n", re.DOTALL)
#: Turn numbers that one row of formatted text covers; only longer conversations take several rows.
STRETCH = 1024
#: Bytes that are assembled at once, and that a row may gather before it is given out.
SLICE, MOST = 2 << 20, 16 << 20

DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
FORMATTED = "conv_id bigint, stretch bigint, piece int, formatted string, loss array<struct<start:bigint,end:bigint>>"


def unescape(text: str) -> str:
    """The text as it was before it was formatted."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and data of a string column without nulls."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return at, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def _scatter(out: np.ndarray, places: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> None:
    """Copy each value of a column to its place in ``out``."""
    lengths = np.diff(offsets)
    for k in np.flatnonzero(lengths > SLICE):
        out[places[k] : places[k] + lengths[k]] = data[offsets[k] : offsets[k + 1]]
    lengths = np.where(lengths > SLICE, 0, lengths)
    part = np.cumsum(lengths) // SLICE
    for rows in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(part)) + 1):
        n = lengths[rows]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        out[np.repeat(places[rows], n) + within] = data[np.repeat(offsets[rows], n) + within]


def _assemble(rows: pa.RecordBatch, starts: np.ndarray, piece: int) -> pa.RecordBatch:
    """One formatted text for every run of rows that begins at ``starts``; ``piece`` numbers the first one."""
    escaped = lambda name, what: pc.replace_substring_regex(pc.fill_null(rows[name], ""), what, r"\\\1")
    texts, roles = _bytes_of(escaped("text", r"(\\|</?turn)")), _bytes_of(escaped("role", r"([\\<>])"))
    n_role, n_text = np.diff(roles[0]), np.diff(texts[0])
    total = len(OPEN) + n_role + len(MIDDLE) + n_text + len(CLOSE)
    ends = np.cumsum(total)
    begin = ends - total
    out = np.empty(int(ends[-1]), np.uint8)
    text_at = begin + len(OPEN) + n_role + len(MIDDLE)
    _scatter(out, begin + len(OPEN), *roles)
    _scatter(out, text_at, *texts)
    for mark, places in ((OPEN, begin), (MIDDLE, text_at - len(MIDDLE)), (CLOSE, text_at + n_text)):
        out[places[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)

    bounds = np.append(begin[starts], len(out))
    taught = np.flatnonzero(pc.fill_null(pc.equal(rows["role"], "assistant"), False).to_numpy(zero_copy_only=False))
    run = np.searchsorted(starts, taught, "right") - 1
    # Places in characters: bytes that don't continue a character, counted from the start of the run.
    marks = np.concatenate([bounds[:-1], text_at[taught], text_at[taught] + n_text[taught]])
    order = np.argsort(marks, kind="stable")
    pieces = np.add.reduceat(np.append((out & 0xC0) != 0x80, False), marks[order], dtype=np.int64)
    pieces[np.append(np.diff(marks[order]) == 0, False)] = 0
    chars = np.empty(len(marks), np.int64)
    chars[order] = np.cumsum(pieces) - pieces
    first, start, end = np.split(chars, [len(starts), len(starts) + len(taught)])
    spans = pa.StructArray.from_arrays([pa.array(start - first[run]), pa.array(end - first[run])], ["start", "end"])
    per_run = np.searchsorted(run, np.arange(len(starts) + 1)).astype(np.int32)
    numbers = np.zeros(len(starts), np.int32)
    numbers[0] = piece
    text = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out))
    heads = rows.select(["conv_id", "stretch"]).take(pa.array(starts))
    return pa.RecordBatch.from_arrays(
        [*heads.columns, pa.array(numbers), text.cast(pa.string()), pa.ListArray.from_arrays(pa.array(per_run), spans)],
        ["conv_id", "stretch", "piece", "formatted", "loss"],
    )


def _starts(rows: pa.RecordBatch) -> np.ndarray:
    """Where a new conversation or stretch begins."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for name in ("conv_id", "stretch"):
        value, null = pc.fill_null(rows[name], 0).to_numpy(), rows[name].is_null().to_numpy(zero_copy_only=False)
        new[1:] |= (value[1:] != value[:-1]) | (null[1:] != null[:-1])
    return np.flatnonzero(new)


def _format_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Formatted texts of rows that come sorted; the last run waits for the next batch."""
    held, piece = None, 0
    for batch in batches:
        rows = pa.concat_batches([held, batch]) if held is not None else batch
        while len(rows):
            starts = _starts(rows)
            # As many rows as fit into one buffer, up to the end of a run if there is one.
            fit = int(np.searchsorted(np.cumsum(pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy()), MOST)) + 1
            whole = starts[starts <= fit][-1]
            if whole == 0 and fit >= len(rows):
                break
            cut = whole or fit
            yield _assemble(rows.slice(0, cut), starts[starts < cut], piece)
            piece = 0 if whole else piece + 1
            rows = rows.slice(cut)
        held = rows if len(rows) else None
    if held is not None:
        yield _assemble(held, np.zeros(1, np.int64), piece)


def format_conversations(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``conv_id, stretch, piece, formatted, loss`` from rows of ``conv_id, turn, role, text``.

    ``loss`` holds the places of the assistant's texts in ``formatted``, in
    characters, end exclusive. A conversation is one row unless its turn numbers
    span several stretches, or a stretch has more text than one buffer; its rows
    then follow each other by ``stretch`` and ``piece``. So a conversation of any
    length is spread over tasks.

    Turns go by number, null first; equal numbers by role, then text. A null role
    or text counts as empty, a null ``conv_id`` as a conversation of its own. Repeated rows
    stay, other columns are ignored, and no turns give no rows.
    """
    ship_package(turns.sparkSession)
    part = F.greatest(F.floor(F.col("turn") / stretch), F.lit(0)).cast("bigint").alias("stretch")
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), part, "turn", "role", "text")
    ordered = rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
    return ordered.mapInArrow(_format_rows, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of digests per conversation; its rows follow each other."""
    names = [field.split()[0] for field in DIGESTS.split(", ")]
    last, said, taught, counts = None, None, None, [0, 0, 0]

    def row():
        return [last[0], counts[0], said.hexdigest(), counts[1], taught.hexdigest(), counts[2]]

    for batch in batches:
        done = []
        for conv_id, formatted, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss"))):
            if last != (conv_id,):
                if last:
                    done.append(row())
                last, said, taught, counts = (conv_id,), sha256(), sha256(), [0, 0, 0]
            turns = read_turns(formatted)
            said.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
            texts = [unescape(formatted[span["start"] : span["end"]]) for span in loss]
            taught.update("".join(texts).encode())
            counts = [counts[0] + len(turns), counts[1] + sum(map(len, texts)), counts[2] + len(formatted)]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], _DIGEST_TYPES)
    if last:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row()))], _DIGEST_TYPES)


_DIGEST_TYPES = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in DIGESTS.split(", ")])


def format_digests(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Digests of what the formatted conversations say, to compare them with their source.

    One row per conversation: ``turns_sha256`` covers role and text of each turn, both followed
    by a line feed; ``loss_sha256`` the texts under the loss mask. Both are read
    back from the formatted texts. Only conversations of several stretches are
    shuffled once more, to bring their rows together in order.
    """
    spark = turns.sparkSession
    folder = fresh_dir(spark, "long-conversations")
    turns.where(F.col("turn") >= stretch).select(F.col("conv_id").alias("_long")).distinct().write.parquet(folder)
    longer = spark.read.parquet(folder)  # Spark knows its size and broadcasts it only if small
    is_long = turns["conv_id"].eqNullSafe(longer["_long"])
    short = format_conversations(turns.join(longer, is_long, "left_anti"), stretch)
    rest = format_conversations(turns.join(longer, is_long, "left_semi"), stretch)
    rest = rest.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "piece")
    return short.mapInArrow(_digest_rows, DIGESTS).unionByName(rest.mapInArrow(_digest_rows, DIGESTS))
