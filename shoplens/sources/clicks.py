"""The raw ad-click log: one ``ts province city user ad`` line per click.

A line is cut at single spaces with trailing empty fields dropped. It is a
click when it has at least five fields and each of the first five is one or
more ASCII digits; later fields are ignored. That rule is one anchored regex,
so validity and field extraction stay JVM-side in a single pass over the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import CLICK_LINES_SCHEMA, read_table, write_quarantine

CLICK_SCHEMA = "ts bigint, province string, city string, user string, ad string"
CLICK_COLUMNS = ["ts", "province", "city", "user", "ad"]

# Five digit fields separated by single spaces, then either the end of the line
# or a space that starts the ignored remainder.
VALID_CLICK_LINE = r"^[0-9]+ [0-9]+ [0-9]+ [0-9]+ [0-9]+(?: |\z)"


def is_click_line(line: str = "line"):
    """Column: whether a raw line is a well-formed click."""
    return F.col(line).rlike(VALID_CLICK_LINE)


def parse_click_lines(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Typed click rows of the valid lines; ``keep`` carries extra columns along."""
    fields = F.split(F.col(line), " ", 6)
    extra = [F.col(c) for c in (keep or [])]
    return lines.where(is_click_line(line)).select(
        *extra,
        F.get(fields, 0).try_cast("bigint").alias("ts"),
        F.get(fields, 1).alias("province"),
        F.get(fields, 2).alias("city"),
        F.get(fields, 3).alias("user"),
        F.get(fields, 4).alias("ad"),
    )


def invalid_click_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The raw lines that are not clicks, unchanged."""
    return lines.where(~is_click_line(line) | F.col(line).isNull()).select(line)


def read_click_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw click log table (one ``line`` column)."""
    return read_table(spark, path, CLICK_LINES_SCHEMA)


def scan_click_log(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed clicks of a raw log; malformed lines go to ``quarantine_path``.

    The quarantine is written eagerly (it only holds the small share of bad
    lines); the typed clicks are returned lazily for the caller's plan.
    """
    lines = read_click_lines(spark, path)
    if quarantine_path is not None:
        write_quarantine(invalid_click_lines(lines), quarantine_path)
    return parse_click_lines(lines)
