"""SentencePiece encoding and decoding of whole texts, with very long texts in parallel.

Ordinary texts go to the library. A text beyond ``LONG_CHARS`` is cut into chunks
that are encoded apart and give exactly the library's ids:

A sequence of pieces is the byte-pair encoding of its text if and only if every two
neighbours are the encoding of their own text. So encoding is a best-path search in
which a step scores 0 if the neighbours fit and minus infinity if not. The state at a
cut is the piece that reaches or crosses it. Each chunk yields the matrix of states
that it can lead from and to; neighbouring matrices are multiplied in rounds, which
fixes the states at all cuts, and each chunk is then traced back on its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.columns import read_table
from shoplens.workspace import fresh_dir, ship_package

LONG_CHARS = 65_536
CHUNK_CHARS = 16_384
#: Texts that are encoded and sent on together.
ROWS_AT_ONCE = 500
_TEXT, _DIGEST = "_whole_text", "_text_digest"
State = tuple[int, int]


class PieceModel:
    """A byte-pair SentencePiece model: the library's encoder and its table of pieces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = m = SentencePieceProcessor(model_file=path)
        special = lambda i: m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)
        self._ids = {m.id_to_piece(i): i for i in range(m.get_piece_size()) if not special(i)}
        self._scores = {p: m.get_score(i) for p, i in self._ids.items()}
        self.longest = max(map(len, self._ids))
        self._fits: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: the best-scored pair merges first, the leftmost of equals."""
        parts = list(text)
        while True:
            best = max(((self._scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def fits(self, before: str, piece: str) -> bool:
        """Whether two neighbouring pieces are the encoding of their text; nothing comes before the first one."""
        key = (before, piece)
        if key not in self._fits:
            if len(self._fits) > 100_000:
                self._fits.clear()
            self._fits[key] = self.merged(before + piece) == [p for p in key if p]
        return self._fits[key]

    def is_piece(self, text: str) -> bool:
        return len(text) == 1 or text in self._ids

    def ids_of(self, piece: str) -> list[int]:
        """The id of a piece; a character outside the table becomes its bytes."""
        if piece in self._ids:
            return [self._ids[piece]]
        return [self.library.piece_to_id(f"<0x{b:02X}>") for b in piece.encode("utf-8")]

    def states(self, text: str, cut: int) -> list[State]:
        """Pieces (start, end) that start before ``cut`` and reach or cross it."""
        if cut == 0:
            return [(0, 0)]
        spans = ((s, e) for s in range(max(0, cut - self.longest), cut) for e in range(cut, min(len(text), s + self.longest) + 1))
        return [(s, e) for s, e in spans if self.is_piece(text[s:e]) and self.fits("", text[s:e])]

    def walk(self, text: str, state: State, stop: int, known: dict[int, int] | None = None) -> dict[int, int]:
        """From a state, the start of the last piece by its end, for pieces that start before ``stop``.

        Each end has one last piece at most. Once ``known``, the walk from another
        state, has agreed for the length of a piece, both go on alike.
        """
        last, newest, alike = {state[1]: state[0]}, state[1], 0
        for end in range(state[1] + 1, min(len(text), stop + self.longest) + 1):
            if end - newest > self.longest:
                break
            for start in range(max(state[1], end - self.longest), min(end, stop)):
                if start in last and self.is_piece(text[start:end]) and self.fits(text[last[start] : start], text[start:end]):
                    last[end], newest = start, end
                    break
            if known is not None:
                alike = alike + 1 if known.get(end) == last.get(end) else 0
                if alike > 2 * self.longest:
                    return last | {e: s for e, s in known.items() if e > end}
        return last

    def transfer(self, text: str, cut: int, stop: int) -> list[tuple[State, State]]:
        """The states at ``cut`` and ``stop`` that a path connects."""
        known, pairs, goals = None, [], self.states(text, stop)
        for state in self.states(text, cut):
            last = self.walk(text, state, stop, known)
            known = last if known is None or len(last) > len(known) else known
            pairs += [(state, g) for g in goals if g == state or (last.get(g[1]) == g[0] and g[0] >= state[1])]
        return pairs

    def trace(self, text: str, state: State, goal: State, stop: int) -> list[int]:
        """The ids of the pieces after ``state`` up to and with ``goal``."""
        last, end, pieces = self.walk(text, state, stop), goal[1], []
        while end > state[1]:
            pieces.append(text[last[end] : end])
            end = last[end]
        return [i for p in reversed(pieces) for i in self.ids_of(p)]


def _product(left: dict, right: dict) -> dict:
    """The states that two neighbouring matrices connect, each pair with the state between them."""
    onward: dict[State, list[State]] = {}
    for middle, goal in right:
        onward.setdefault(middle, []).append(goal)
    return {(start, goal): middle for start, middle in left for goal in onward.get(middle, ())}


def chosen_states(matrices: list[list[tuple[State, State]]]) -> list[tuple[State, State]]:
    """The one path through the matrices of a text's chunks: a state before and after each.

    Neighbours are multiplied until one matrix is left, in as many rounds as its number of
    chunks has bits. Its only entry is then split the same way back.
    """
    rounds = [[dict.fromkeys(m) for m in matrices]]
    while len(rounds[-1]) > 1:
        last = rounds[-1]
        rounds.append([_product(*last[k : k + 2]) if k + 1 < len(last) else last[k] for k in range(0, len(last), 2)])
    (whole,) = rounds[-1]
    (entry,) = whole
    path = [entry]
    for above, below in zip(rounds[:0:-1], rounds[-2::-1]):
        halves = []
        for k, (start, goal) in enumerate(path):
            middle = above[k][start, goal]
            halves += [(start, middle), (middle, goal)] if 2 * k + 1 < len(below) else [(start, goal)]
        path = halves
    return path


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The worker's model, kept between tasks."""
    return PieceModel(path)


def _encode_short(path: str, check: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_model(path).library
        for b in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, len(b), ROWS_AT_ONCE)):
            ids, same = [], []
            for text in b[_TEXT].to_pylist():
                found = library.encode(text)
                ids.append(np.array(found, np.int32))
                if check:
                    same.append(library.decode(found) == text)
            ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            columns = b.drop_columns([_TEXT]).append_column("ids", lists)
            yield columns.append_column("round_trip", pa.array(same)) if check else columns

    return run


def _cut_texts(path: str, chunk: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = piece_model(path)
        for b in batches:
            for digest, text in zip(b["digest"], b["text"]):
                whole, margin = model.library.normalize(text), model.longest
                for k, cut in enumerate(range(0, len(whole), chunk)):
                    left, stop = max(0, cut - 2 * margin), min(cut + chunk, len(whole))
                    yield pd.DataFrame({"digest": [digest], "k": [k], "left": [left], "cut": [cut - left], "stop": [stop - left], "chunk": [whole[left : stop + margin]]})

    return run


_STATES = "array<struct<a:int,b:int,c:int,d:int>>"


def _matrices(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transfer = piece_model(path).transfer
        for b in batches:
            found = [
                [{"a": x[0] + left, "b": x[1] + left, "c": y[0] + left, "d": y[1] + left} for x, y in transfer(text, cut, stop)]
                for text, left, cut, stop in zip(b["chunk"], b["left"], b["cut"], b["stop"])
            ]
            yield pd.DataFrame({"digest": b["digest"], "k": b["k"], "states": found})

    return run


def _choose(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("k")
    path = chosen_states([[((s["a"], s["b"]), (s["c"], s["d"])) for s in m] for m in rows["states"]])
    return pd.DataFrame([(d, k, *a, *b) for d, k, (a, b) in zip(rows["digest"], rows["k"], path)], columns=["digest", "k", "a", "b", "c", "d"])


def _traces(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trace = piece_model(path).trace
        for b in batches:
            ids = [
                np.array(trace(r.chunk, (r.a - r.left, r.b - r.left), (r.c - r.left, r.d - r.left), r.stop), np.int32)
                for r in b.itertuples()
            ]
            yield pd.DataFrame({"digest": b["digest"], "k": b["k"], "ids": ids})

    return run


def encode_pieces(docs: DataFrame, model: str, long_chars: int = LONG_CHARS, chunk_chars: int = CHUNK_CHARS, check: bool = False) -> DataFrame:
    """``docs`` with ``ids`` (array of int), the library's ids of each whole text, in place of any column of that name.

    ``model`` is the file of a byte-pair model with byte fallback. Null and empty
    texts have no ids. Repeated rows stay. Equal long texts are encoded once. With
    ``check``, ``round_trip`` tells whether the ids decode to the text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = ["ids", "round_trip"] if check else ["ids"]
    texts = docs.drop(*added).withColumn(_TEXT, F.coalesce("text", F.lit("")))
    is_long = F.length(_TEXT) > long_chars
    schema = texts.drop(_TEXT).schema.add("ids", T.ArrayType(T.IntegerType()))
    encoded = texts.where(~is_long).mapInArrow(_encode_short(model, check), schema.add("round_trip", T.BooleanType()) if check else schema)

    long = texts.where(is_long).withColumn(_DIGEST, F.sha2(_TEXT, 256))
    chunks_dir, states_dir = fresh_dir(spark, "piece-chunks"), fresh_dir(spark, "piece-states")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    long.select(F.col(_DIGEST).alias("digest"), F.col(_TEXT).alias("text")).dropDuplicates(["digest"]).mapInPandas(
        _cut_texts(model, chunk_chars), "digest string, k int, left int, cut int, stop int, chunk string"
    ).write.parquet(chunks_dir)
    # With their number given, Spark does not merge the few small chunks into one task.
    chunks = spark.read.parquet(chunks_dir).repartition(parts, "digest", "k")
    chunks.mapInPandas(_matrices(model), f"digest string, k int, states {_STATES}").write.parquet(states_dir)
    chosen = spark.read.parquet(states_dir).groupBy("digest").applyInPandas(_choose, "digest string, k int, a int, b int, c int, d int")
    traced = chunks.join(chosen, ["digest", "k"]).mapInPandas(_traces(model), "digest string, k int, ids array<int>")
    whole = traced.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("c")).select(F.col("digest").alias(_DIGEST), F.flatten("c.ids").alias("ids"))
    found = long.join(whole, _DIGEST)
    if check:
        found = decode_pieces(found, model).withColumn("round_trip", F.col("decoded") == F.col(_TEXT))
    return encoded.unionByName(found.select(*encoded.columns))


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``ids``."""
    ship_package(encoded.sparkSession)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        decode = piece_model(model).library.decode
        return pd.Series([decode(i.tolist()) if i is not None and len(i) else "" for i in ids], dtype=object)

    return encoded.withColumn("decoded", decoded("ids"))


def piece_report(spark: SparkSession, folder: str, model: str = "") -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = encode_pieces(docs, path, check=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trip")
