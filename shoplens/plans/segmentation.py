"""Cutting unspaced text (such as Han-character lines) into words.

Runs of Han characters are cut by forward longest match against a dictionary: at
each position the longest dictionary word wins, otherwise a single character is
taken. Runs of other letters and digits stay whole, and any other non-space
character is its own term.

The dictionary is a DataFrame of any size. ``mine_dictionary`` builds one from the
corpus itself: every character n-gram of its Han runs that occurs often enough.
Each distinct run is looked up once by a join, so the dictionary is never
collected, and lines without Han characters take no part in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_named

HAN_RUN = r"\p{IsHan}+"
OTHER_WORD = r"[\p{L}\p{N}_&&[^\p{IsHan}]]+"
MAX_WORD = 4


def _han_runs(lines: DataFrame, line: str) -> DataFrame:
    return lines.select(F.explode(F.regexp_extract_all(F.col(line), F.lit(HAN_RUN), F.lit(0))).alias("run"))


def _ngrams(run: Column, min_len: int, max_len: int) -> Column:
    """Every n-gram of a run as (start, length, term); starts count from 0."""
    none = F.array().cast("array<struct<start:int,size:int,term:string>>")

    def of_size(n: int) -> Column:
        cut = lambda i: F.struct(i.alias("start"), F.lit(n).alias("size"), F.substring(run, i + 1, F.lit(n)).alias("term"))
        return F.when(F.length(run) >= n, F.transform(F.sequence(F.lit(0), F.length(run) - n), cut)).otherwise(none)

    return F.concat(*map(of_size, range(min_len, max_len + 1)))


def mine_dictionary(lines: DataFrame, line: str = "line", min_count: int = 2, max_len: int = MAX_WORD) -> DataFrame:
    """``word, n``: every Han n-gram of 2 to ``max_len`` characters seen at least ``min_count`` times."""
    grams = _han_runs(lines, line).select(F.explode(_ngrams(F.col("run"), 2, max_len)).alias("g"))
    return grams.groupBy(F.col("g.term").alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def cut_runs(runs: DataFrame, words: DataFrame, max_len: int = MAX_WORD) -> DataFrame:
    """``run, terms`` for each distinct ``run`` that holds a dictionary word: its words and single characters, joined by spaces."""
    grams = runs.select("run").distinct().select("run", F.explode(_ngrams(F.col("run"), 2, max_len)).alias("g"))
    known = grams.select("run", "g.*").join(words.select(F.col("word").alias("term")).distinct(), "term", "left_semi")
    # By start, the longest word first.
    hits = F.sort_array(F.collect_list(F.struct("start", (-F.col("size")).alias("shorter"))))
    spaced = lambda text: F.regexp_replace(text, "(.)", "$1 ")

    def step(acc: Column, hit: Column) -> Column:
        size = -hit["shorter"]
        between = spaced(F.substring(F.col("run"), acc["at"] + 1, hit["start"] - acc["at"]))
        taken = F.struct(
            (hit["start"] + size).alias("at"),
            F.concat(acc["terms"], between, F.substring(F.col("run"), hit["start"] + 1, size), F.lit(" ")).alias("terms"),
        )
        return F.when(hit["start"] >= acc["at"], taken).otherwise(acc)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("terms"))
    finish = lambda acc: F.rtrim(F.concat(acc["terms"], spaced(F.substring(F.col("run"), acc["at"] + 1, F.length("run")))))
    return known.groupBy("run").agg(hits.alias("hits")).select("run", F.aggregate("hits", start, step, finish).alias("terms"))


def segment(lines: DataFrame, words: DataFrame, line: str = "line", keep=("file_name", "line_no"), max_len: int = MAX_WORD) -> DataFrame:
    """``keep..., terms``: each non-null text's terms joined by single spaces. Repeated lines stay."""
    tokens = F.regexp_extract_all(F.col(line), F.lit(f"{HAN_RUN}|{OTHER_WORD}|\\S"), F.lit(0))
    has_han = F.col(line).rlike(HAN_RUN)
    texts = lines.where(F.col(line).isNotNull())
    plain = texts.where(~has_han).select(*keep, F.array_join(tokens, " ").alias("terms"))
    han = texts.where(has_han)
    placed = han.select(line).distinct().select(F.col(line).alias("_text"), F.posexplode(tokens).alias("at", "run"))
    singles = F.when(F.col("run").rlike(HAN_RUN), F.rtrim(F.regexp_replace("run", "(.)", "$1 "))).otherwise(F.col("run"))
    cut = placed.join(cut_runs(_han_runs(han, line), words, max_len), "run", "left").groupBy("_text").agg(
        F.sort_array(F.collect_list(F.struct("at", F.coalesce("terms", singles).alias("t")))).alias("parts")
    )
    joined = han.join(cut, han[line] == cut["_text"]).select(*keep, F.array_join("parts.t", " ").alias("terms"))
    return plain.unionByName(joined)


def json_envelope(segmented: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """``keep..., envelope``: ``{"ret":0,"msg":"OK","terms":...}`` per text."""
    body = F.struct(F.lit(0).alias("ret"), F.lit("OK").alias("msg"), F.col("terms").alias("terms"))
    return segmented.select(*keep, F.to_json(body).alias("envelope"))


# Jobs over a folder holding the shop's tables ---------------------------------


def segment_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed line cut into terms joined by spaces, by the words of the feed itself."""
    feed = read_named(spark, tables, "text_lines")
    return segment(feed, mine_dictionary(feed))


def segment_json_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """Every cut feed line wrapped as ``{"ret":0,"msg":"OK","terms":...}``."""
    return json_envelope(segment_corpus(spark, tables))
