"""Raw rating and item document files, fields separated by ``::``.

Both files carry a ``seq`` column, the line order of the file, because the
preparation numbers users and items by first appearance and takes an item's
last document line; a DataFrame has no order of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import split_all, strip_py_whitespace
from shoplens.sources.tables import (
    ITEM_DOC_LINES_SCHEMA,
    RATING_LINES_SCHEMA,
    read_table,
    write_quarantine,
)

RATING_SCHEMA = "seq bigint, user string, item string, rating double"
ITEM_DOC_SCHEMA = "seq bigint, item string, text string"

FIELD_SEP = "::"
#: A cast alone would also take 5d, 0x1p3, NaN and Infinity.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def _rating_fields(lines: DataFrame) -> DataFrame:
    f = split_all("line", FIELD_SEP)
    rating = strip_py_whitespace(F.get(f, 2))
    return lines.select(
        "seq",
        "line",
        F.get(f, 0).alias("user"),
        F.get(f, 1).alias("item"),
        F.when(rating.rlike(DECIMAL_NUMBER), rating.try_cast("double")).alias("rating"),
        (F.size(f) >= 3).alias("_enough"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``user::item::rating[::...]`` lines as typed rows; later fields are ignored."""
    return (
        _rating_fields(lines)
        .where(F.col("_enough") & F.col("rating").isNotNull())
        .select("seq", "user", "item", "rating")
    )


def invalid_rating_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than three fields or an unreadable rating, unchanged."""
    return (
        _rating_fields(lines)
        .where(~(F.col("_enough") & F.col("rating").isNotNull()))
        .select("seq", "line")
    )


def parse_item_doc_lines(lines: DataFrame) -> DataFrame:
    """``item::text`` lines; the text is the part before any further ``::``.

    A line without any separator has no text (null); ``item::`` has empty text.
    """
    f = split_all("line", FIELD_SEP)
    return lines.select("seq", F.get(f, 0).alias("item"), F.get(f, 1).alias("text"))


def scan_rating_lines(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed ratings of a raw rating table; unreadable lines go to quarantine."""
    lines = read_table(spark, path, RATING_LINES_SCHEMA)
    if quarantine_path is not None:
        write_quarantine(invalid_rating_lines(lines), quarantine_path)
    return parse_rating_lines(lines)


def scan_item_docs(spark: SparkSession, path: str) -> DataFrame:
    """Item and text rows of a raw item document table."""
    return parse_item_doc_lines(read_table(spark, path, ITEM_DOC_LINES_SCHEMA))


def read_lines_with_order(spark: SparkSession, path: str) -> DataFrame:
    """A plain text file as ``seq, line`` rows, ``seq`` following the file order.

    The order column is built at the scan from the file path, the block start
    and a per-partition increasing id, which sort the same way as the lines.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
        F.col("value").alias("line"),
    )
    return raw.select(
        F.struct("_path", "_block", "_mono").alias("seq"), "line"
    )
