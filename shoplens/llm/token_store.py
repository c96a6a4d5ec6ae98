"""Token ids on disk as directly addressable codes.

An id is split into chunks of ``CHUNK_BITS`` bits, lowest first. Level 0 holds
the first chunk of every id, level 1 the second chunk of the ids that have one,
and so on. A bitmap per level tells which ids go on, and a directory of bit
counts turns a position on one level into the position on the next. So any
token is read with one lookup per level, without decoding its neighbours, and
small ids take one byte.

A store is a folder: ``shards`` (Parquet; one row holds the encoded ids of many
documents in a row) and ``parts`` (how many tokens each part of it holds).
Shards follow each other in ascending ``doc_id`` order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import read_table
from shoplens.llm.vocabulary import encoder
from shoplens.workspace import fresh_dir, ship_package

CHUNK_BITS = 8
#: Tokens after which a shard is closed; a document is never split.
SHARD_TOKENS = 1 << 20
#: Positions per entry of the rank directory.
BLOCK = 512
_HEADER = struct.Struct("<4sQB")
_LEVEL = struct.Struct("<Q")
_MAGIC = b"DAC1"


def encode_ids(ids: np.ndarray) -> bytes:
    """Ids (unsigned 32-bit) in the addressable format; see the module text."""
    levels, rest = [], ids.astype("<u4")
    while True:
        more = rest >> CHUNK_BITS != 0
        bits = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64))]) if len(more) else np.zeros(1)
        levels.append(_LEVEL.pack(len(rest)) + (rest & (2**CHUNK_BITS - 1)).astype("u1").tobytes() + bits.tobytes() + ranks.astype("<u8").tobytes())
        if not more.any():
            break
        rest = rest[more] >> CHUNK_BITS
    return _HEADER.pack(_MAGIC, len(ids), len(levels)) + b"".join(levels)


class TokenCodes:
    """Reads the addressable format: any position alone, or everything."""

    def __init__(self, data: bytes):
        magic, self.size, n_levels = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not an addressable token file")
        at, self._levels = _HEADER.size, []
        for _ in range(n_levels):
            (n,) = _LEVEL.unpack_from(data, at)
            at += _LEVEL.size
            parts = []
            for kind, length in (("u1", n), ("u1", -(-n // 8)), ("<u8", -(-n // BLOCK) + 1)):
                parts.append(np.frombuffer(data, kind, length, at))
                at += length * parts[-1].itemsize
            self._levels.append(tuple(parts))

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for depth, (chunks, bits, ranks) in enumerate(self._levels):
            value |= int(chunks[position]) << (CHUNK_BITS * depth)
            byte, bit = divmod(position, 8)
            if not bits[byte] >> bit & 1:
                break
            block = position // BLOCK
            before = int.from_bytes(bits[block * BLOCK // 8 : byte].tobytes() + bytes([bits[byte] & (1 << bit) - 1]), "little")
            position = int(ranks[block]) + before.bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id in order."""
        value = None
        for chunks, bits, _ in reversed(self._levels):
            low = chunks.astype("<u4")
            if value is not None:
                low[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= value << CHUNK_BITS
            value = low
        return value


_SHARDS = "part int, shard int, n_tokens long, doc_ids array<long>, sizes array<long>, codes binary"


def _write_shards(tokenizer: str, end_id: int, shard_tokens: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part, shard, ids, docs, sizes, n = TaskContext.get().partitionId(), 0, [], [], [], 0
        end = np.array([end_id], "<u4").tobytes()
        packed = encoder(tokenizer).packed

        def close() -> pd.DataFrame:
            codes = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame({"part": [part], "shard": [shard], "n_tokens": [n], "doc_ids": [docs], "sizes": [sizes], "codes": [codes]})

        for b in batches:
            for doc_id, text in zip(b["doc_id"].astype(object), b["text"]):
                one = packed(text) + end
                ids.append(one)
                docs.append(None if pd.isna(doc_id) else int(doc_id))
                sizes.append(len(one) // 4)
                n += sizes[-1]
                if n >= shard_tokens:
                    yield close()
                    shard, ids, docs, sizes, n = shard + 1, [], [], [], 0
        if docs:
            yield close()

    return run


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text, append ``end_id`` to each and write them to ``folder`` in ``doc_id`` order.

    ``doc_id`` is an integer. Null ids come first; rows with the same id follow
    each other in text order. A null text counts as empty, so it holds only the
    end id. An empty table gives an empty store.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    (
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInPandas(_write_shards(tokenizer, end_id, shard_tokens), _SHARDS)
        .write.parquet(f"{folder}/shards")
    )
    sizes = docs.sparkSession.read.parquet(f"{folder}/shards").groupBy("part", "shard").agg(F.sum("n_tokens").alias("n_tokens"))
    # One row per shard of about a million tokens, numbered within its part; parts are few.
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    per_part = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = per_part.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    sizes.withColumn("before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(before, "part").select(
        "part", "shard", (F.col("base") + F.col("before")).alias("start"), "n_tokens"
    ).write.parquet(f"{folder}/parts")


def _shards(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    parts = spark.read.parquet(f"{folder}/parts").select("part", "shard", "start")
    return spark.read.parquet(f"{folder}/shards").select("part", "shard", *columns).join(parts, ["part", "shard"])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for start, docs, sizes, codes in zip(b["start"], b["doc_ids"], b["sizes"], b["codes"]):
            ids, ends = TokenCodes(codes).all(), np.cumsum(sizes)
            yield pd.DataFrame({
                "doc_id": pd.array([None if pd.isna(d) else int(d) for d in docs], dtype="Int64"),
                "start": start + ends - sizes,
                "n_tokens": sizes,
                "ids_crc32": [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, sizes)],
            })


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a store: ``start`` (tokens before it), ``n_tokens`` and the CRC-32 of its ids."""
    ship_package(spark)
    return _shards(spark, folder, "doc_ids", "sizes", "codes").mapInPandas(
        _digests, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _lookups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for start, codes, positions in zip(b["start"], b["codes"], b["positions"]):
            read = TokenCodes(codes)
            yield pd.DataFrame({"position": positions, "token_id": [read[int(p - start)] for p in positions]})


def tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """``token_id`` at each ``position`` (long, counted over the whole store); others are left out.

    Only the shards that hold a wanted position are read into Python.
    """
    spark = positions.sparkSession
    ship_package(spark)
    parts = spark.read.parquet(f"{folder}/parts")
    cell = lambda c: F.floor(F.col(c) / SHARD_TOKENS)
    ranges = parts.where("n_tokens > 0").select(
        "part", "shard", "start", "n_tokens", F.explode(F.sequence(cell("start"), F.floor((F.col("start") + F.col("n_tokens") - 1) / SHARD_TOKENS))).alias("cell")
    )
    wanted = (
        positions.select("position", cell("position").alias("cell")).distinct().join(ranges, "cell")
        .where("position >= start and position < start + n_tokens")
        .groupBy("part", "shard", "start").agg(F.collect_list("position").alias("positions"))
    )
    shards = spark.read.parquet(f"{folder}/shards").select("part", "shard", "codes")
    return shards.join(wanted, ["part", "shard"]).mapInPandas(_lookups, "position long, token_id long")


def token_store_report(spark: SparkSession, folder: str, tokenizer: str = "") -> DataFrame:
    """Write the token store of all documents and report each document as read back from it.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    store = fresh_dir(spark, "token-store")
    write_token_store(read_table(spark, folder, "documents"), store, path)
    return stored_documents(spark, store)
