"""Exact Jaccard join of documents on word shingles, with two token orders.

Two sets that share three quarters of their shingles must share some near the
front of any order that both follow. The join uses two orders one after the other:

1. By hash. Only the front three quarters of each set are exchanged. Similar sets
   share at least ``_quota`` shingles of these fronts.
2. By how many sets hold a shingle, rarest first, within the shared part of the
   fronts. All but the last ``_quota`` - 1 can point to partners, and passages that
   very many documents share come last, so they point to nobody.

Pairs that pass both are compared in full. Texts with equal sets are one node from
the start. Links are first sought to one set per shingle, its head; other pairs are
compared only where that has left them in different groups, so a group of n near
copies costs about n comparisons and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import read_table
from shoplens.llm.components import connected_components
from shoplens.llm.shingles import set_digest, shingle_sets
from shoplens.workspace import fresh_dir, ship_package

#: Ways to choose heads. More ways tie more near copies together before the rest is compared.
HEAD_CHOICES = 4
#: Two sets link when 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 75
#: 64-bit words of parity bits per set, by which most pairs are ruled out unread.
PARITY_WORDS = 16
#: Shingles that are packed together, that one bucket should hold, and sets that are sent on together.
PACKED_AT_ONCE, PER_BUCKET, SETS_AT_ONCE = 1 << 20, 1 << 20, 500


def _least_common(n: np.ndarray | int):
    """Shingles that a set of ``n`` shares at least with any similar set."""
    return -(-MIN_PERCENT * n // 100)


def _quota(n: np.ndarray | int):
    """Shared shingles asked of the fronts of two sets, the smaller of size ``n``."""
    return np.maximum(1, n // 2)


def _front(n: int) -> int:
    """Length of the front of a set of ``n``, such that similar sets share ``_quota`` there."""
    return int(min(n, n - _least_common(n) + _quota(n)))


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        sets = [(len(s), set_digest(s)) for s in shingle_sets(b["text"])]
        yield pd.DataFrame({"doc_id": b["doc_id"], "text_key": b["text_key"], "n_shingles": [n for n, _ in sets], "set_id": [d for _, d in sets]})


def _deal_fronts(buckets: int):
    """Fronts of the sets, packed by the bucket of each shingle; sets met before in the task are left out."""

    def pack(ids: list[int], sizes: list[int], fronts: list[np.ndarray]) -> pd.DataFrame:
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), [len(f) for f in fronts])
        return _packed(np.concatenate(fronts), owner, np.array(ids), np.array(sizes), buckets)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: set[int] = set()
        ids, sizes, fronts, held = [], [], [], 0
        for b in batches:
            for s in shingle_sets(b["text"]):
                if len(s) and (d := set_digest(s)) not in met:
                    met.add(d)
                    ids.append(d)
                    sizes.append(len(s))
                    fronts.append(s[: _front(len(s))].copy())  # not the whole set
                    held += len(fronts[-1])
                    if held > PACKED_AT_ONCE:
                        yield pack(ids, sizes, fronts)
                        ids, sizes, fronts, held = [], [], [], 0
        if ids:
            yield pack(ids, sizes, fronts)

    return run


def _packed(tokens: np.ndarray, owner: np.ndarray, ids: np.ndarray, sizes: np.ndarray, buckets: int) -> pd.DataFrame:
    bucket = ((tokens >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    tokens, owner, cuts = tokens[order], owner[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for k in range(buckets):
        t, o = tokens[cuts[k] : cuts[k + 1]], owner[cuts[k] : cuts[k + 1]]
        if len(t):
            used, o = np.unique(o, return_inverse=True)
            rows.append((k, t.tobytes(), o.astype(np.int32).tobytes(), ids[used].astype(np.int64).tobytes(), sizes[used].astype(np.int32).tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "tokens", "owners", "ids", "sizes"])


_PACKED = "bucket int, tokens binary, owners binary, ids binary, sizes binary"


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket of shingles, those that several sets hold, with how many do."""
    tokens = np.concatenate([np.frombuffer(t, np.uint64) for t in rows["tokens"]])
    ids = np.concatenate([np.frombuffer(i, np.int64)[np.frombuffer(o, np.int32)] for i, o in zip(rows["ids"], rows["owners"])])
    sizes = np.concatenate([np.frombuffer(n, np.int32)[np.frombuffer(o, np.int32)] for n, o in zip(rows["sizes"], rows["owners"])])
    order = np.argsort(tokens)
    t = tokens[order]
    twin = np.zeros(len(t), bool)
    twin[1:] = t[1:] == t[:-1]
    twin[:-1] |= twin[1:]
    order = order[twin]
    order = order[np.lexsort((ids[order], tokens[order]))]
    t, i, n = tokens[order], ids[order], sizes[order]
    fresh = np.ones(len(t), bool)
    fresh[1:] = (t[1:] != t[:-1]) | (i[1:] != i[:-1])  # the same set may come from several tasks
    t, i, n = t[fresh], i[fresh], n[fresh]
    _, where, held = np.unique(t, return_inverse=True, return_counts=True)
    held = held[where] if len(t) else np.empty(0, np.int64)
    many = held > 1
    return pd.DataFrame({"token": t[many].view(np.int64), "set_id": i[many], "n": n[many], "held": held[many]})


def _pointers(shared: DataFrame) -> DataFrame:
    """``token`` and ``set_id`` for the shared shingles that can still point to a partner."""

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for set_id, n, tokens in zip(b["set_id"], b["n"], b["tokens"]):
                front, quota = _front(n), int(_quota(_least_common(n)))
                alone = front - len(tokens)  # held by this set only: they come first in the order
                keep = front - quota + 1 - alone
                rows += [(t["token"], set_id) for t in tokens[: max(keep, 0)]]
            yield pd.DataFrame(rows, columns=["token", "set_id"])

    per_set = shared.groupBy("set_id", "n").agg(F.sort_array(F.collect_list(F.struct("held", "token"))).alias("tokens"))
    return per_set.mapInPandas(choose, "token long, set_id long")


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in (b[k : k + SETS_AT_ONCE] for b in batches for k in range(0, len(b), SETS_AT_ONCE)):
        sets = list(shingle_sets(b["text"]))
        parity = [np.packbits(np.bincount((s % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1).view(np.int64) for s in sets]
        columns = {f"p{k}": [int(p[k]) for p in parity] for k in range(PARITY_WORDS)}
        yield pd.DataFrame({"set_id": b["set_id"], "size": [len(s) for s in sets], "hashes": [s.view(np.int64) for s in sets], **columns})


_FULL_SETS = "set_id long, size int, hashes array<long>, " + ", ".join(f"p{k} long" for k in range(PARITY_WORDS))


def _parities(sets: DataFrame, side: str) -> DataFrame:
    """Size and parity bits of each set, for one side of a pair."""
    return sets.select(F.col("set_id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("size", *(f"p{k}" for k in range(PARITY_WORDS)))])


def _may_be_similar() -> Column:
    """False only for pairs that cannot be similar.

    Each shingle flips one of the parity bits of its set, so two sets differ in
    at least as many shingles as bits.
    """
    differing = reduce(add, [F.bit_count(F.col(f"a_p{k}").bitwiseXOR(F.col(f"b_p{k}"))) for k in range(PARITY_WORDS)])
    return differing * (100 + MIN_PERCENT) <= (100 - MIN_PERCENT) * (F.col("a_size") + F.col("b_size"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar."""
    likely = pairs.join(_parities(sets, "a"), "a").join(_parities(sets, "b"), "b").where(_may_be_similar()).select("a", "b")
    left, right = (sets.select(F.col("set_id").alias(c), F.col("hashes").alias(f"{c}_set")) for c in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    both = likely.join(left, "a").join(right, "b").select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("total"))
    return both.where(100 * F.col("common") >= MIN_PERCENT * (F.col("total") - F.col("common"))).select("a", "b")


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component, component_id`` of every row; ``component`` names the group."""
    spark = docs.sparkSession
    ship_package(spark)

    def saved(df: DataFrame, name: str) -> DataFrame:
        folder = fresh_dir(spark, name)
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    nodes = saved(texts.mapInPandas(_summaries, "doc_id long, text_key long, n_shingles long, set_id long"), "shingle-nodes")

    shingles = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-shingles // PER_BUCKET))
    fronts = texts.select("text").mapInPandas(_deal_fronts(buckets), _PACKED).repartition(buckets, "bucket")
    shared = fronts.groupBy("bucket").applyInPandas(_shared, "token long, set_id long, n int, held long")
    pointers = saved(_pointers(shared), "shingle-pointers")

    # One set per shingle first: enough to tie near copies together.
    draw = F.xxhash64("set_id", F.pmod("token", F.lit(HEAD_CHOICES)))
    first = pointers.groupBy("token").agg(F.min_by("set_id", draw).alias("head"), F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    to_head = pointers.join(first.select("token", "head"), "token").where("set_id != head")
    tried = saved(to_head.select(F.least("head", "set_id").alias("a"), F.greatest("head", "set_id").alias("b")).distinct(), "shingle-tried")
    wanted = pointers.join(first.select("token"), "token", "left_semi").select("set_id").distinct()
    owners = nodes.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("text_key").alias("text_key"))
    chosen = texts.select("text_key", "text").join(owners, "text_key").select("set_id", "text")
    sets = saved(chosen.mapInPandas(_full_sets, _FULL_SETS).dropDuplicates(["set_id"]), "shingle-sets")
    links = saved(_similar(tried, sets), "shingle-links")
    groups = connected_components(links)

    # Then every pair that a shingle suggests and that is still apart.
    placed = pointers.join(first.select("token"), "token", "left_semi").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "token", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
    apart = placed.join(mixed, "token", "left_semi")
    left, right = (apart.select("token", F.col("set_id").alias(c), F.col("component").alias(f"{c}_in")).join(_parities(sets, c), c) for c in "ab")
    rest = left.join(right, (left["token"] == right["token"]) & (F.col("a") < F.col("b")) & (F.col("a_in") != F.col("b_in")) & _may_be_similar())
    rest = rest.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti")
    late = saved(_similar(rest, sets), "shingle-late-links")
    if not late.isEmpty():
        groups = saved(connected_components(links.unionByName(late)), "shingle-groups")

    member = nodes.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    # Stored, so that Spark can split the rows of a large group when it joins them.
    lowest = saved(member.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "shingle-lowest")
    alone = F.col("n_shingles") == 0
    return member.join(lowest, "component", "left").withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that similar documents lead to.
    Texts without words link with nothing. Repeated rows stay and share a
    component. Rows without an id take part; alone, they have no component id.
    """
    return _grouped(docs).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group: the smallest id, of several texts with that id any one.

    Texts without words are groups of their own, repeated rows one row. Rows without an id stay.
    """
    known = _grouped(docs).where("doc_id = component_id")
    own = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_key"))  # the group of a text without words
    kept = known.groupBy("component", own.alias("own")).agg(F.min(F.struct("doc_id", "text_key")).alias("kept")).select("kept.*")
    kept = kept.select(F.col("doc_id").alias("_kept"), F.col("text_key").alias("_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    named = keyed.join(kept, (keyed["doc_id"] == kept["_kept"]) & (keyed["_text_key"] == kept["_key"]), "left_semi")
    return named.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key").unionByName(docs.where(F.col("doc_id").isNull()))


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(read_table(spark, folder, "documents"))
