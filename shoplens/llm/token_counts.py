"""Token counts of whole texts, with very long texts counted in pieces.

A text beyond ``PIECE_CHARS`` is cut into overlapping pieces that are encoded
apart, wherever there is a free core. Where two pieces overlap, a position at
which both start a pre-token is a safe splice: the pre-tokenizer never looks
back, so from there on both read alike. Where an overlap has no such position
(a very long unbroken run), the text is cut again with wider overlaps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import read_table
from shoplens.llm.vocabulary import counter, encoder
from shoplens.workspace import fresh_dir, ship_package

PIECE_CHARS = 65_536
OVERLAP_CHARS = 256
#: What a cut can disturb before it: a contraction of three characters.
_CONTRACTION = 3


def _count_texts(path: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(path).count
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_bytes": b["n_bytes"], "n_tokens": [count(t) for t in b["text"]]})

    return run


def piece_boundaries(tokenizer, text: str, overlap: int) -> tuple[list[int], list[int], list[int], list[int], int]:
    """Where pre-tokens start in the first and the last ``overlap`` characters of a piece,
    the number of tokens before each, and the number of tokens in all.

    Starts so close to the end that the cut may have made them are left out.
    """
    e = tokenizer.encode(text, add_special_tokens=False)
    specials = [len(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    safe = len(text) - max([_CONTRACTION, *specials])
    words = e.word_ids
    starts = [(at, k) for k, (at, _) in enumerate(e.offsets) if k == 0 or words[k] != words[k - 1]]
    head = [(at, k) for at, k in starts if at < overlap]
    tail = [(at, k) for at, k in starts if len(text) - overlap <= at <= safe]
    return [a for a, _ in head], [k for _, k in head], [a for a, _ in tail], [k for _, k in tail], len(e.ids)


def _read_pieces(path: str, overlap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoder(path).tokenizer
        for b in batches:
            rows = []
            for digest, start, text in zip(b["digest"], b["start"], b["piece"]):
                head, head_n, tail, tail_n, n = piece_boundaries(tokenizer, text, overlap)
                rows.append((digest, start, [start + a for a in head], head_n, [start + a for a in tail], tail_n, n))
            yield pd.DataFrame(rows, columns=["digest", "start", "head", "head_n", "tail", "tail_n", "n"])

    return run


def _spliced(texts: DataFrame, path: str, piece: int, overlap: int) -> DataFrame:
    """``digest`` and ``n_tokens``; null where two pieces have no start in common."""
    step = piece - overlap
    last = F.greatest(F.ceil((F.length("text") - overlap) / step), F.lit(1)) - 1
    pieces = texts.select("digest", "text", F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("k")).select(
        "digest", (F.col("k") * step).alias("start"), F.expr(f"substring(text, k * {step} + 1, {piece})").alias("piece")
    )
    # With their number given, Spark does not merge the few small pieces into one task.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read = pieces.repartition(parts, "digest", "start").mapInPandas(
        _read_pieces(path, overlap),
        "digest string, start int, head array<int>, head_n array<int>, tail array<int>, tail_n array<int>, n int",
    )
    in_order = F.sort_array(F.collect_list(F.struct("start", "head", "head_n", "tail", "tail_n", "n")))

    def between(p, i):  # tokens of piece i up to its splice with the next one, less those before its splice with the last
        nxt, prev = F.get(F.col("p"), i + 1), F.get(F.col("p"), F.greatest(i - 1, F.lit(0)))
        cut = lambda a, b: F.array_min(F.array_intersect(a["tail"], b["head"]))
        n_at = lambda starts, counts, at: F.get(counts, (F.array_position(starts, at) - 1).cast("int"))
        upto = F.when(i == F.size("p") - 1, p["n"]).otherwise(n_at(p["tail"], p["tail_n"], cut(p, nxt)))
        return upto - F.when(i == 0, F.lit(0)).otherwise(n_at(p["head"], p["head_n"], cut(prev, p)))

    return read.groupBy("digest").agg(in_order.alias("p")).select(
        "digest", F.aggregate(F.transform("p", between), F.lit(0).cast("long"), lambda a, x: a + x).alias("n_tokens")
    )


def count_tokens(
    docs: DataFrame, tokenizer: str, piece_chars: int = PIECE_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``tokenizer`` is a ``.json`` file of the tokenizers library or a SentencePiece
    ``.model``. Counts equal the library's for the whole text, without added begin
    or end tokens. Null and empty texts have no tokens; repeated rows stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long"
    if tokenizer.endswith(".model"):
        return texts.mapInPandas(_count_texts(tokenizer), schema)
    long_text = F.length("text") > piece_chars
    short = texts.where(~long_text).mapInPandas(_count_texts(tokenizer), schema)
    long = texts.where(long_text).withColumn("digest", F.sha2("text", 256))

    todo, counted, piece, overlap = long.dropDuplicates(["digest"]).select("digest", "text"), None, piece_chars, overlap_chars
    while True:
        folder = fresh_dir(spark, "token-counts")
        _spliced(todo, tokenizer, piece, overlap).write.parquet(folder)
        found = spark.read.parquet(folder)
        done = found.where("n_tokens is not null")
        counted = done if counted is None else counted.unionByName(done)
        if found.where("n_tokens is null").isEmpty():
            break
        todo = todo.join(found.where("n_tokens is null").select("digest"), "digest", "left_semi")
        piece, overlap = 4 * piece, 8 * overlap
    return short.unionByName(long.join(counted, "digest").select("doc_id", "n_bytes", "n_tokens"))


def token_report(spark: SparkSession, folder: str, tokenizer: str = "", limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
