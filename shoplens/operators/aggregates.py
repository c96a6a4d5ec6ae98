"""Mergeable aggregates: a NaN-on-empty average and counters gathered in passing.

The average is a (sum, count) pair: Spark's partial aggregation sums and
counts inside every map task and only the pairs travel, so a global average
over any amount of data moves one small row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

NAN_MEAN = "nan_mean"


def truncated_long(col: Column | str) -> Column:
    """A number truncated toward zero to a whole number (bigint)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("bigint")


def nan_average(col: Column | str) -> Column:
    """Aggregate: mean of ``col`` truncated to whole numbers, nulls skipped,
    NaN (not null) when there is no non-null value."""
    x = truncated_long(col)
    return F.coalesce(F.try_divide(F.sum(x), F.count(x)), F.lit(float("nan")))


def register_nan_average(spark: SparkSession, name: str = NAN_MEAN) -> str:
    """Register ``name(sum(x), count(x))`` for SQL: the mean, or NaN when nothing was counted.

    Spark's own ``sum`` and ``count`` do the aggregation, partly before the
    shuffle, and the function needs no Python.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(total BIGINT, n BIGINT) RETURNS DOUBLE "
        "RETURN coalesce(try_divide(total, n), double('NaN'))"
    )
    return name


def nan_average_sql(view: str, column: str, name: str = NAN_MEAN) -> str:
    """SQL text for the mean of ``column``, truncated to whole numbers, over ``view``."""
    whole = f"CAST({column} AS BIGINT)"
    return f"SELECT {name}(sum({whole}), count({whole})) AS avg_salary FROM {view}"


def observe_count(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in during the next action on the frame.

    The count comes from the tasks of that action, so a retried task's rows
    are counted once, and no second scan is needed.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs
