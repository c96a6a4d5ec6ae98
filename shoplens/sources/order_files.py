"""Strict reading of raw comma-separated order-line files.

A file counts as a whole: one short row or unreadable number refuses all of it,
and the report names the first bad line. Files don't affect each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import write_quarantine
from shoplens.workspace import fresh_dir

LINE_FIELDS = (
    ("ordernumber", "string"), ("rownum", "int"), ("itemid", "string"),
    ("number", "int"), ("price", "double"), ("amount", "double"),
)
ORDER_FIELDS = (("ordernumber", "string"), ("locationid", "string"), ("dateid", "string"))
_PATTERNS = {"int": r"^[+-]?[0-9]+$", "double": r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"}
_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _field(fields: Column, i: int, kind: str) -> Column:
    text = F.regexp_replace(F.get(fields, F.lit(i)), _EDGES, "")
    return text if kind == "string" else F.when(text.rlike(_PATTERNS[kind]), text.try_cast(kind))


def parse_strict(lines: DataFrame, wanted: tuple[tuple[str, str], ...] = LINE_FIELDS) -> DataFrame:
    """``file_name, line_no``, the ``wanted`` fields and ``bad``: too few fields or an unreadable number.

    Trailing empty fields don't count, fields after the wanted ones are ignored.
    """
    fields = F.split(F.regexp_replace("line", ",+$", ""), ",", -1)
    typed = lines.select("file_name", "line_no", F.size(fields).alias("_n"), *[_field(fields, i, k).alias(c) for i, (c, k) in enumerate(wanted)])
    unreadable = F.lit(False)
    for name, kind in wanted:
        if kind != "string":
            unreadable = unreadable | F.col(name).isNull()
    return typed.withColumn("bad", F.coalesce(F.col("_n") < len(wanted), F.lit(True)) | unreadable).drop("_n")


def failed_files(parsed: DataFrame) -> DataFrame:
    """``file_name, first_bad_line`` of every file with an error."""
    return parsed.where("bad").groupBy("file_name").agg(F.min("line_no").alias("first_bad_line"))


def load_files(
    spark: SparkSession, tables: str, name: str, wanted: tuple[tuple[str, str], ...], report: str | None = None
) -> DataFrame:
    """Typed rows of all files of a table without an error; the failed files are written to ``report``."""
    parsed = parse_strict(spark.read.parquet(f"{tables}/{name}.parquet"), wanted)
    target = report or fresh_dir(spark, f"failed-{name}")
    write_quarantine(failed_files(parsed), target)
    failed = spark.read.schema("file_name string").parquet(target)
    return parsed.join(failed, "file_name", "left_anti").select("file_name", "line_no", *[c for c, _ in wanted])


def order_lines_strict_scan(spark: SparkSession, tables: str, report: str | None = None) -> DataFrame:
    """Typed order lines of all files without an error."""
    return load_files(spark, tables, "stock_line_files", LINE_FIELDS, report)
