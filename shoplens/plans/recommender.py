"""Preparing ratings and item documents for a recommender.

From the raw rating file (``user::item::rating[::time]``) and item document
file (``item::text`` with ``|``-separated segments) this builds:

* the items that have text (non-empty first segment on some line),
* active users (at least ``min_ratings`` rating lines on such items),
* dense 0-based user and item indexes by first appearance in the rating file,
* the sparse user x item rating matrix (repeated pairs summed),
* each indexed item's document cut to its first ``max_length`` tokens,
* a vocabulary of at most ``size`` terms, numbered alphabetically, with its
  smoothed idf, the token-id sequence of every document and raw term counts.

Every step is a DataFrame plan. The indexes avoid a single-task window by
range-bucketed numbering; joins against the vocabulary broadcast it because
its size is capped by ``size``; joins against the indexes are left to adaptive
execution, which broadcasts a small index at run time and splits the skewed
partitions of very popular items.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import vocab_tokens, whitespace_tokens
from shoplens.operators.numbering import dense_index
from shoplens.sources.ratings import (
    invalid_rating_lines,
    parse_item_doc_lines,
    parse_rating_lines,
)
from shoplens.sources.tables import read_named, write_quarantine
from shoplens.workspace import fresh_dir

DEFAULT_STOP_WORDS = ("english",)


def items_with_text(docs: DataFrame) -> DataFrame:
    """Distinct items with a non-empty part before the first ``|`` on some line."""
    return docs.where(F.substring_index("text", "|", 1) != "").select("item").distinct()


def active_users(ratings: DataFrame, items: DataFrame, min_ratings: int = 3) -> DataFrame:
    """``user, n_ratings``: rating lines on items with text, at least ``min_ratings``."""
    return (
        ratings.join(items, "item", "left_semi")
        .groupBy("user")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .where(F.col("n_ratings") >= min_ratings)
    )


def user_index(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """``user, user_idx`` by the smallest ``seq`` of any of the user's ratings."""
    firsts = (
        ratings.join(users.select("user"), "user", "left_semi")
        .groupBy("user")
        .agg(F.min("seq").alias("first_seq"))
    )
    return dense_index(firsts, "first_seq", "user_idx").select("user", "user_idx")


def item_index(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """``item, item_idx`` of items with text rated by active users, by first rating."""
    # One row per item and task is left before anything is shuffled by item.
    firsts = (
        ratings.join(users.select("user"), "user", "left_semi")
        .groupBy("item")
        .agg(F.min("seq").alias("first_seq"))
        .join(items, "item", "left_semi")
    )
    return dense_index(firsts, "first_seq", "item_idx").select("item", "item_idx")


def rating_matrix(ratings: DataFrame, users: DataFrame, items: DataFrame, last_seq: bool = False) -> DataFrame:
    """Coordinate cells ``user_idx, item_idx, rating``; repeated pairs are summed.

    With ``last_seq`` each cell also has the ``seq`` of its last rating line.
    """
    last = [F.max("seq").alias("last_seq")] if last_seq else []
    return (
        ratings.join(users, "user")
        .join(items, "item")
        .groupBy("user_idx", "item_idx")
        .agg(F.sum("rating").alias("rating"), *last)
    )


def matrix_stats(matrix: DataFrame) -> DataFrame:
    """One row: ``n_users, n_items`` (largest index + 1) and ``nnz`` (cells)."""
    return matrix.agg(
        (F.max("user_idx") + 1).cast("bigint").alias("n_users"),
        (F.max("item_idx") + 1).cast("bigint").alias("n_items"),
        F.count(F.lit(1)).alias("nnz"),
    )


def truncated_documents(docs: DataFrame, items: DataFrame, max_length: int = 4) -> DataFrame:
    """``item_idx, text``: the item's last line, ``|`` as space, first tokens kept."""
    last = (
        docs.join(items.select("item"), "item", "left_semi")
        .groupBy("item")
        .agg(F.max_by("text", "seq").alias("text"))
    )
    tokens = whitespace_tokens(F.translate(F.coalesce(F.col("text"), F.lit("")), "|", " "))
    return last.join(items, "item").select(
        "item_idx", F.array_join(F.slice(tokens, 1, max_length), " ").alias("text")
    )


def _term_stats(texts: DataFrame) -> DataFrame:
    occurrences = texts.select("item_idx", F.explode(vocab_tokens("text")).alias("term"))
    per_doc = occurrences.groupBy("term", "item_idx").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("term").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("df")
    )


def _doc_count(texts: DataFrame):
    return texts.select(F.count(F.lit(1))).scalar()


def vocabulary(
    texts: DataFrame,
    max_df: float = 0.7,
    size: int = 100,
    stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """``term, term_idx``: at most ``size`` most frequent terms, numbered in
    code-point order, after dropping stop words and terms found in more than
    ``max_df`` of the documents (frequency ties broken by term)."""
    stats = _term_stats(texts)
    kept = stats.where(~F.col("term").isin(list(stop_words))).where(
        F.col("df") <= F.lit(float(max_df)) * _doc_count(texts)
    )
    top = kept.orderBy(F.col("occurrences").desc(), F.col("term")).limit(size)
    # At most ``size`` rows, so one ordered window over them is cheap.
    return top.select(
        "term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_idx")
    )


def term_idf(texts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``term, idf`` with idf = ln((1 + N) / (1 + df)) + 1 over all N texts."""
    n = _doc_count(texts)
    return (
        _term_stats(texts)
        .join(F.broadcast(vocab.select("term")), "term")
        .select("term", (F.log((F.lit(1) + n) / (F.lit(1) + F.col("df"))) + F.lit(1.0)).alias("idf"))
    )


def token_sequences(texts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``item_idx, ids``: whitespace tokens matching a term exactly become
    ``term_idx + 1`` in token order; others are dropped; empty lists stay."""
    tokens = texts.select(
        "item_idx", F.posexplode_outer(whitespace_tokens("text")).alias("pos", "term")
    )
    matched = tokens.join(F.broadcast(vocab), "term", "left")
    hits = F.collect_list(
        F.when(
            F.col("term_idx").isNotNull(),
            F.struct(F.col("pos"), (F.col("term_idx") + 1).cast("int").alias("id")),
        )
    )
    return matched.groupBy("item_idx").agg(
        F.transform(F.array_sort(hits), lambda h: h["id"]).alias("ids")
    )


def document_term_counts(texts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``item_idx, term_idx, n``: occurrences of vocabulary terms per text."""
    occurrences = texts.select("item_idx", F.explode(vocab_tokens("text")).alias("term"))
    return (
        occurrences.join(F.broadcast(vocab), "term")
        .groupBy("item_idx", "term_idx")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Jobs over a folder holding the shop's tables ---------------------------------


class Prepared:
    """The intermediate tables of one preparation run, built lazily."""

    def __init__(self, spark: SparkSession, tables: str, min_ratings: int = 3, max_length: int = 4):
        self.ratings = parse_rating_lines(read_named(spark, tables, "rating_lines"))
        self.docs = parse_item_doc_lines(read_named(spark, tables, "item_doc_lines"))
        self.items = items_with_text(self.docs)
        self.users = active_users(self.ratings, self.items, min_ratings)
        self.max_length = max_length

    @cached_property
    def user_idx(self) -> DataFrame:
        return user_index(self.ratings, self.users)

    @cached_property
    def item_idx(self) -> DataFrame:
        return item_index(self.ratings, self.users, self.items)

    def matrix(self) -> DataFrame:
        return rating_matrix(self.ratings, self.user_idx, self.item_idx)

    def texts(self) -> DataFrame:
        """The truncated documents, stored once because several steps read them."""
        folder = fresh_dir(self.docs.sparkSession, "truncated-documents")
        truncated_documents(self.docs, self.item_idx, self.max_length).write.parquet(folder)
        return self.docs.sparkSession.read.parquet(folder)


def scan_rating_lines_job(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Typed rating rows in file order; unreadable lines go to quarantine."""
    lines = read_named(spark, tables, "rating_lines")
    write_quarantine(invalid_rating_lines(lines), quarantine or fresh_dir(spark, "rating-quarantine"))
    return parse_rating_lines(lines)


def scan_item_docs_job(spark: SparkSession, tables: str) -> DataFrame:
    """Item and text rows of the document file, in file order."""
    return parse_item_doc_lines(read_named(spark, tables, "item_doc_lines"))


def items_with_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct items that have a document."""
    return Prepared(spark, tables).items


def active_users_job(spark: SparkSession, tables: str) -> DataFrame:
    """Users with at least three ratings on items with text."""
    return Prepared(spark, tables).users


def user_index_job(spark: SparkSession, tables: str) -> DataFrame:
    """Dense index of active users by first appearance."""
    return Prepared(spark, tables).user_idx


def item_index_job(spark: SparkSession, tables: str) -> DataFrame:
    """Dense index of items with text rated by active users."""
    return Prepared(spark, tables).item_idx


def rating_matrix_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sparse user-by-item rating cells."""
    return Prepared(spark, tables).matrix()


def rating_matrix_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Shape and stored-cell count of the rating matrix."""
    return matrix_stats(Prepared(spark, tables).matrix())


def document_truncate_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each indexed item's document cut to four tokens."""
    return Prepared(spark, tables).texts()


def vocabulary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Vocabulary of up to 100 terms over the truncated documents."""
    return vocabulary(Prepared(spark, tables).texts())


def term_idf_job(spark: SparkSession, tables: str) -> DataFrame:
    """Smoothed idf of each vocabulary term."""
    texts = Prepared(spark, tables).texts()
    return term_idf(texts, vocabulary(texts))


def token_sequences_job(spark: SparkSession, tables: str) -> DataFrame:
    """Token-id sequences of the truncated documents."""
    texts = Prepared(spark, tables).texts()
    return token_sequences(texts, vocabulary(texts))


def document_term_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw vocabulary term counts per truncated document."""
    texts = Prepared(spark, tables).texts()
    return document_term_counts(texts, vocabulary(texts))


def recommender_inputs(
    spark: SparkSession,
    tables: str,
    target: str | None = None,
    min_ratings: int = 3,
    max_length: int = 4,
    max_df: float = 0.7,
    size: int = 100,
    stop_words: Sequence[str] = DEFAULT_STOP_WORDS,
) -> DataFrame:
    """Run the whole preparation, save every output under ``target`` and
    return one row ``n_users, n_items, nnz, vocab_size``.

    Each saved table is read back before the next step uses it, which cuts
    the lineage: later steps start from stored indexes instead of re-running
    the parse, semi-joins and numbering.
    """
    out = target or fresh_dir(spark, "recommender-inputs")
    ratings = parse_rating_lines(read_named(spark, tables, "rating_lines"))
    write_quarantine(invalid_rating_lines(read_named(spark, tables, "rating_lines")), f"{out}/rating_quarantine")
    docs = parse_item_doc_lines(read_named(spark, tables, "item_doc_lines"))
    items = items_with_text(docs)
    users = active_users(ratings, items, min_ratings)

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    uidx = saved(user_index(ratings, users), "user_index")
    iidx = saved(item_index(ratings, users, items), "item_index")
    matrix = saved(rating_matrix(ratings, uidx, iidx), "rating_matrix")
    texts = saved(truncated_documents(docs, iidx, max_length), "documents")
    vocab = saved(vocabulary(texts, max_df, size, stop_words), "vocabulary")
    saved(term_idf(texts, vocab), "term_idf")
    saved(token_sequences(texts, vocab), "token_sequences")
    saved(document_term_counts(texts, vocab), "term_counts")
    vocab_size = vocab.select(F.count(F.lit(1))).scalar()
    return matrix_stats(matrix).withColumn("vocab_size", vocab_size)
