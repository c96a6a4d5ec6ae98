"""Cutting unspaced Han text into its most probable words.

A dictionary says how often each word is used. All ways to cut a run of Han
characters form a lattice; the best path through it has the highest product of
word frequencies. Every distinct run is looked up once by a join, so the
dictionary may have any size, and its path is found from the end to the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import PY_WHITESPACE_CLASS
from shoplens.sources.tables import read_named
from shoplens.workspace import ship_package

HAN = r"\x{4E00}-\x{9FFF}"


def read_dictionary(files: DataFrame, file_name: str = "han-words.txt") -> DataFrame:
    """``word, freq`` of the file's ``word freq`` lines; those without a positive ``freq`` are no entries.

    Repeated lines (same ``line_no``) count once. A word on several lines is used as often as all of them say.
    """
    lines = files.where(F.col("file_name") == file_name).dropDuplicates(["line_no"])
    entries = lines.select(
        F.regexp_extract("line", r"^(\S+) ([0-9]+)\s*\z", 1).alias("word"),
        F.regexp_extract("line", r"^(\S+) ([0-9]+)\s*\z", 2).try_cast("bigint").alias("freq"),
    )
    return entries.where("freq > 0").groupBy("word").agg(F.sum("freq").alias("freq"))


def best_path(run: str, found: dict[tuple[int, int], int], total: int) -> tuple[list[str], float]:
    """Words of ``run`` with the highest product of frequencies, and its logarithm.

    ``found`` has the frequency of each dictionary word by start and length; a single
    character without one counts 1. Of equally probable cuts the one whose first
    differing word is longer wins. Logarithms that are too close to tell are
    compared as exact products.
    """
    options: list[list[tuple[int, int]]] = [[] for _ in run]
    for (start, size), freq in sorted(found.items(), reverse=True):
        options[start].append((size, freq))
    best, take, freqs = [0.0] * (len(run) + 1), [1] * len(run), [1] * len(run)

    def beats(at: int, size: int, freq: int) -> bool:
        """Whether the path over this word is truly more probable than the one taken so far."""
        ends, products, counts = [at + size, at + take[at]], [freq, freqs[at]], [1, 1]
        while ends[0] != ends[1]:
            k = 0 if ends[0] < ends[1] else 1
            products[k] *= freqs[ends[k]]
            counts[k] += 1
            ends[k] += take[ends[k]]
        return products[0] * total ** counts[1] > products[1] * total ** counts[0]

    for at in range(len(run) - 1, -1, -1):
        if not options[at] or options[at][-1][0] != 1:
            options[at].append((1, 1))
        best[at] = -math.inf
        for size, freq in options[at]:  # the longest first
            score = math.log(freq / total) + best[at + size]
            close = abs(score - best[at]) <= 1e-9 * max(1.0, abs(score))
            if beats(at, size, freq) if close else score > best[at]:
                best[at], take[at], freqs[at] = score, size, freq
    words, logs, at = [], [], 0
    while at < len(run):
        words.append(run[at : at + take[at]])
        logs.append(math.log(freqs[at] / total))
        at += take[at]
    return words, math.fsum(logs)


def cut_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """``run, words, log_prob`` of each distinct ``run`` by the dictionary ``word, freq``."""
    ship_package(runs.sparkSession)
    total, longest = words.agg(F.sum("freq"), F.max(F.length("word"))).first()
    total = total or 1
    distinct = runs.select("run").distinct()
    size_of = lambda n: F.posexplode(F.regexp_extract_all("run", F.lit(f"(?=(.{{{n}}}))"), F.lit(1))).alias("start", "word")
    pieces = None
    for n in range(1, (longest or 1) + 1):
        cut = distinct.select("run", F.lit(n).alias("size"), size_of(n))
        pieces = cut if pieces is None else pieces.unionByName(cut)
    known = pieces.join(words, "word").groupBy("run").agg(
        F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"), F.collect_list("freq").alias("freqs")
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            lists = [(() if a is None else a) for c in ("starts", "sizes", "freqs") for a in rows[c]]
            starts, sizes, freqs = (lists[k * len(rows) : (k + 1) * len(rows)] for k in range(3))
            cuts = [best_path(run, dict(zip(zip(map(int, a), map(int, b)), map(int, f))), total) for run, a, b, f in zip(rows["run"], starts, sizes, freqs)]
            yield pd.DataFrame({"run": rows["run"], "words": [c[0] for c in cuts], "log_prob": [c[1] for c in cuts]})

    return distinct.join(known, "run", "left").mapInPandas(solve, "run string, words array<string>, log_prob double")


def segment_lines(lines: DataFrame, words: DataFrame) -> DataFrame:
    """``file_name, line_no, words, log_prob`` of every line with a Han character.

    Unbroken runs of other characters stay whole; white space only separates. Repeated rows
    (same file and line number) give one.
    """
    tokens = F.regexp_extract_all("line", F.lit(f"[{HAN}]+|[^{HAN}{PY_WHITESPACE_CLASS}]+"), F.lit(0))
    han = lines.where(F.col("line").rlike(f"[{HAN}]")).dropDuplicates(["file_name", "line_no"])
    placed = han.select("file_name", "line_no", F.posexplode(tokens).alias("at", "run"))
    is_han = F.col("run").rlike(f"^[{HAN}]")
    cut = placed.join(cut_runs(placed.where(is_han), words), "run", "left")
    part = F.struct("at", F.coalesce("words", F.array("run")).alias("words"), F.coalesce("log_prob", F.lit(0.0)).alias("log_prob"))
    return cut.groupBy("file_name", "line_no").agg(F.sort_array(F.collect_list(part)).alias("parts")).select(
        "file_name", "line_no", F.flatten("parts.words").alias("words"),
        F.aggregate("parts.log_prob", F.lit(0.0), lambda a, b: a + b).alias("log_prob"),
    )


def segment_by_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """The feed's Han lines cut by the word frequencies of the imported dictionary."""
    dictionary = read_dictionary(read_named(spark, tables, "import_files"))
    return segment_lines(read_named(spark, tables, "text_lines"), dictionary)
