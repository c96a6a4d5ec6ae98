"""Removing long passages that occur anywhere else, by distributed prefix doubling.

A string of ``LENGTH`` bytes that starts at two places is removed at both. Sorting
all suffixes of a corpus would move many times its size, so suffixes are thinned
out first without losing a repeat: of the starts in the first half of a window, the
one with the lowest hash is its anchor, and equal windows have equal anchors.

1. Suffixes at anchors are ranked by their first 50 bytes. Spark brings equal ones
   together; there the ranks are paired with those of the next 50, then 100 bytes
   and ranked anew. Suffixes that become unique are dropped at once.
2. Whole windows are compared only at anchors that still have a twin at 200 bytes.

Strings are compared by 64-bit hashes. Repeats within one batch are settled there
and sent on once, so a passage that very many documents share stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.binary import utf8_text
from shoplens.llm.columns import read_table
from shoplens.llm.shingles import mix, powers, prefix_sums
from shoplens.workspace import fresh_dir, ship_package

LENGTH = 400
#: Bytes of the first ranks. Doubling twice gives half a window, which starts at any anchor still fit.
FIRST = LENGTH // 8
_HALF = LENGTH // 2


class _Text:
    """Hashes of substrings of one text (as bytes)."""

    def __init__(self, text: str):
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        self.size, self._sums, self._down = len(data), prefix_sums(data), powers(len(data))[1]

    def names(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self._sums[starts + length] - self._sums[starts]) * self._down[starts])

    def anchors(self) -> np.ndarray:
        """For every start of a window, the position of its anchor."""
        n = self.size - LENGTH + 1
        h = self.names(np.arange(self.size - _HALF), FIRST)
        best, width = np.arange(len(h)), 1
        lower = lambda a, b: np.where(h[b] < h[a], b, a)  # ties go to the first
        while 2 * width <= _HALF:
            best, width = lower(best[:-width], best[width:]), 2 * width
        gap = _HALF - width
        return lower(best[: len(best) - gap], best[gap:])[:n] if gap else best[:n]


def _anchor_suffixes(buckets: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys, places, ranks = [], [], []
            for key, text in dict(zip(b["text_key"], b["text"])).items():
                t = _Text(text)
                if t.size >= LENGTH:
                    at = np.unique(t.anchors())
                    keys.append(np.full(len(at), key, np.int64))
                    places.append(at.astype(np.int32))
                    ranks.append(np.stack([t.names(at, FIRST), t.names(at + FIRST, FIRST), t.names(at + 2 * FIRST, 2 * FIRST)], 1))
            if keys:
                keys, places, ranks = np.concatenate(keys), np.concatenate(places), np.concatenate(ranks)
                yield from _dealt((ranks[:, 0] >> np.uint64(20)) % np.uint64(buckets), buckets, keys=keys, places=places, ranks=ranks)

    return run


def _dealt(bucket: np.ndarray, buckets: int, **arrays: np.ndarray) -> Iterator[pd.DataFrame]:
    """One row per bucket, each array packed in the order of its rows."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    some = [k for k in range(buckets) if cuts[k] < cuts[k + 1]]
    yield pd.DataFrame({"bucket": np.array(some, np.int32)} | {c: [a[order[cuts[k] : cuts[k + 1]]].tobytes() for k in some] for c, a in arrays.items()})


def _gathered(rows: pd.DataFrame, column: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column]), dtype)


def _ranked(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense ranks, and how many rows hold each row's rank."""
    _, dense, held = np.unique(ranks, return_inverse=True, return_counts=True)
    return dense, held[dense]


def _double(rows: pd.DataFrame) -> pd.DataFrame:
    """Anchors of a bucket whose suffixes have a twin after every doubling."""
    keys, places = _gathered(rows, "keys", np.int64), _gathered(rows, "places", np.int32)
    parts = _gathered(rows, "ranks", np.uint64).reshape(-1, 3)
    # A text that several batches hold is one text.
    _, first = np.unique(np.stack([keys, places.astype(np.int64)], 1), axis=0, return_index=True) if len(keys) else (None, np.empty(0, int))
    left, (rank, held) = first, _ranked(parts[first, 0])
    for step in (1, 2):
        left, rank = left[held > 1], rank[held > 1]
        following, _ = _ranked(parts[left, step])
        rank, held = _ranked(rank.astype(np.int64) * (len(left) + 1) + following)
    left = left[held > 1]
    order = left[np.argsort(keys[left], kind="stable")]
    found, cuts = np.unique(keys[order], return_index=True)
    groups = np.split(order, cuts[1:]) if len(found) else []
    return pd.DataFrame({"text_key": found, "anchors": pd.Series([places[g] for g in groups], dtype=object)})


_WINDOWS = "bucket int, keys binary, places binary, names binary, twice binary"


def _windows(buckets: int):
    """Windows at the anchors that are left, one per name and batch; ``twice`` marks settled ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys, places, names, groups = [], [], [], []
            for key, text, left in zip(b["text_key"], b["text"], b["anchors"]):
                t = _Text(text)
                anchors = t.anchors()
                at = np.flatnonzero(np.isin(anchors, left))
                keys.append(np.full(len(at), key, np.int64))
                places.append(at.astype(np.int32))
                names.append(t.names(at, LENGTH))
                groups.append(mix(t.names(anchors[at], _HALF) + ((anchors[at] - at) // 16).astype(np.uint64)))
            if keys:
                keys, places, names, groups = map(np.concatenate, (keys, places, names, groups))
                _, first, dense, held = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
                lead = np.zeros(len(names), bool)
                lead[first] = True
                twice = held[dense] > 1
                settled = twice & ~lead
                bucket = (groups >> np.uint64(20)) % np.uint64(buckets)
                yield from _dealt(bucket[lead], buckets, keys=keys[lead], places=places[lead], names=names[lead], twice=twice[lead])
                if settled.any():  # their answer is known; only the places travel on
                    runs = _runs(keys[settled], places[settled])
                    part = np.arange(len(runs[0])) % buckets
                    yield from _dealt(part, buckets, keys=runs[0], places=np.stack(runs[1:], 1).astype(np.int32), names=np.empty((len(part), 0), np.uint64), twice=np.ones(len(part), bool))

    return run


def _runs(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first, last) of each run of neighbouring places."""
    order = np.lexsort((places, keys))
    keys, places = keys[order], places[order].astype(np.int64)
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (places[1:] != places[:-1] + 1)
    starts = np.flatnonzero(new)
    return keys[starts], places[starts], places[np.append(starts[1:], len(keys)) - 1] if len(starts) else places[:0]


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of window starts that repeat elsewhere, of one bucket."""
    known = rows["names"].map(len) == 0
    ask, told = rows[~known], rows[known]
    keys, places, names = _gathered(ask, "keys", np.int64), _gathered(ask, "places", np.int32), _gathered(ask, "names", np.uint64)
    _, held = _ranked(names)
    yes = (held > 1) | _gathered(ask, "twice", bool)
    found = _runs(keys[yes], places[yes])
    pairs = _gathered(told, "places", np.int32).reshape(-1, 2)
    return pd.DataFrame({
        "text_key": np.concatenate([found[0], _gathered(told, "keys", np.int64)]),
        "first": np.concatenate([found[1], pairs[:, 0]]),
        "last": np.concatenate([found[2], pairs[:, 1]]),
    })


def cut_passages(text: str, firsts: np.ndarray, lasts: np.ndarray) -> tuple[bytes, int, int]:
    """The bytes of ``text`` without the windows that start in the given runs; bytes and runs removed."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    depth = np.zeros(len(data) + 1, np.int64)
    np.add.at(depth, firsts, 1)
    np.add.at(depth, lasts + LENGTH, -1)
    gone = np.cumsum(depth[:-1]) > 0
    return data[~gone].tobytes(), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for text, runs in zip(b["text"], b["runs"]):
            kept, removed, spans = cut_passages(text, np.array([r["first"] for r in runs], np.int64), np.array([r["last"] for r in runs], np.int64))
            rows.append((kept, removed, spans, hashlib.sha256(kept).hexdigest()))
        yield pd.DataFrame({"doc_id": b["doc_id"], "n_bytes": b["n_bytes"]} | dict(zip(("kept", "n_removed", "n_spans", "kept_sha256"), map(list, zip(*rows)))))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without the bytes of any ``LENGTH``-byte string that also starts elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``kept`` (binary; a cut may fall inside a character),
    ``n_removed``, ``n_spans`` and ``kept_sha256``. Repeated rows and equal texts of
    ``LENGTH`` bytes or more lose everything. Shorter, empty and null texts stay whole.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("text").alias("text_key")
    )
    long = texts.where(F.col("n_bytes") >= LENGTH).select("text_key", "text")

    suffixes = long.mapInPandas(_anchor_suffixes(buckets), "bucket int, keys binary, places binary, ranks binary")
    left = suffixes.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(_double, "text_key long, anchors array<int>")
    anchors_dir = fresh_dir(spark, "repeat-anchors")
    left.groupBy("text_key").agg(F.flatten(F.collect_list("anchors")).alias("anchors")).write.parquet(anchors_dir)

    again = long.join(spark.read.parquet(anchors_dir), "text_key").dropDuplicates(["text_key"])
    windows = again.mapInPandas(_windows(buckets), _WINDOWS).repartition(buckets, "bucket")
    runs = windows.groupBy("bucket").applyInPandas(_repeated, "text_key long, first int, last int")
    copies = texts.where(F.col("n_bytes") >= LENGTH).groupBy("text_key", "n_bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "text_key", F.lit(0).alias("first"), (F.col("n_bytes") - LENGTH).cast("int").alias("last")
    )
    runs_dir = fresh_dir(spark, "repeat-runs")
    runs.unionByName(copies).groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("runs")).write.parquet(runs_dir)

    none = F.array().cast("array<struct<first:int,last:int>>")
    marked = texts.join(spark.read.parquet(runs_dir), "text_key", "left").select("doc_id", "n_bytes", "text", F.coalesce("runs", none).alias("runs"))
    return marked.mapInPandas(_cut, "doc_id long, n_bytes long, kept binary, n_removed long, n_spans long, kept_sha256 string")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere, and what remains of it.

    ``kept_text`` is the remaining text; a character that a cut went through is replaced.
    """
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.withColumn("kept_text", utf8_text("kept")).drop("kept")
