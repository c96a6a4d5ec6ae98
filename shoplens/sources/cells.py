"""A wide-column cell store kept as a table of versioned cells.

Each row is one cell version: ``row_key`` (bytes), ``family``, ``qualifier``,
``cell_value`` (bytes) and ``version`` (write time, epoch milliseconds). A
scan takes each requested column's newest version per row key; a put appends
new versions, so the newest write to a cell wins. The table can live in any
Spark format; reading a live HBase cluster would need its Spark connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.binary import be_bytes_to_int, int_to_be_bytes, utf8_bytes, utf8_text
from shoplens.sources.tables import CELL_STORE_SCHEMA


def latest_column(cells: DataFrame, family: str, qualifier: str, alias: str) -> DataFrame:
    """``row_key, <alias>``: newest value of ``family:qualifier`` per row key.

    Every row key of the store appears; a key without that column gets null.
    One aggregation over the cells, with partial aggregation per task.
    """
    hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return cells.groupBy("row_key").agg(
        F.max_by(F.when(hit, F.col("cell_value")), F.when(hit, F.col("version"))).alias(alias)
    )


def latest_names(cells: DataFrame) -> DataFrame:
    """``row_key, key_int, name``: the newest ``info:name`` of every row key."""
    latest = latest_column(cells, "info", "name", "value")
    return latest.select(
        "row_key", be_bytes_to_int("row_key").alias("key_int"), utf8_text("value").alias("name")
    )


def names_since(cells: DataFrame, since_ms: int) -> DataFrame:
    """``id, name``: the newest ``info:name`` of each key written at or after ``since_ms``."""
    fresh = cells.where((F.col("family") == "info") & (F.col("qualifier") == "name") & (F.col("version") >= since_ms))
    newest = fresh.groupBy("row_key").agg(F.max_by("cell_value", "version").alias("value"))
    return newest.select(be_bytes_to_int("row_key").cast("bigint").alias("id"), utf8_text("value").alias("name"))


def name_cells(rows: DataFrame, key: str = "id", value: str = "name", family: str = "info", qualifier: str = "name", key_width: int = 8) -> DataFrame:
    """Cells for ``family:qualifier`` from rows with a non-null value, keyed by
    the integer ``key`` as big-endian bytes of ``key_width``."""
    return rows.where(F.col(value).isNotNull()).select(
        int_to_be_bytes(key, key_width).alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        utf8_bytes(value).alias("cell_value"),
    )


def put_cells(spark: SparkSession, cells: DataFrame, store: str) -> None:
    """Append cells to the store with a version above every existing one.

    The version is the write time in milliseconds, raised past the store's
    current maximum so that two writes in the same millisecond still order.
    """
    try:
        top = spark.read.schema(CELL_STORE_SCHEMA).parquet(store).select(F.max("version")).scalar()
    except Exception as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        top = F.lit(None).cast("bigint")
    version = F.greatest(F.unix_millis(F.current_timestamp()), F.coalesce(top + 1, F.lit(0)))
    cells.select("row_key", "family", "qualifier", "cell_value", version.alias("version")).write.mode(
        "append"
    ).parquet(store)


def read_cells(spark: SparkSession, store: str) -> DataFrame:
    """The cell store table."""
    return spark.read.schema(CELL_STORE_SCHEMA).parquet(store)


def current_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell, without the version column."""
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("cell_value", "version").alias("cell_value")
    )
