"""Sales reports over order headers, order lines and the calendar.

Joins are exact-text inner equi-joins: null, padded or uncalendared dates and
orders without lines drop out, and repeated header or line rows multiply as an
inner join does. Money is summed as exact cents (``decimal(18,2)``) and turned
back into double only at the end, so totals do not depend on summation order.

Plan shape: the calendar (one row per day, so its size is bounded by the days
it spans) is broadcast and joined to the headers first, which filters them
before the large join. Where the report does not need line detail, lines are
pre-aggregated per order before the join; the join then reuses the
aggregation's hash partitioning on ``ordernumber`` instead of shuffling lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.aggregates import observe_count
from shoplens.operators.ranking import argmax_with_ties

CENTS = "decimal(18,2)"

# Yearly totals as SQL text over the views stock_orders, stock_lines and
# calendar_days: lines are summed per order before the join, which gives the
# same sums and distinct-order counts as joining every line.
YEARLY_TOTALS_SQL = """
WITH order_sums AS (
  SELECT ordernumber, sum(CAST(amount AS DECIMAL(18,2))) AS amount
  FROM stock_lines
  GROUP BY ordernumber
)
SELECT /*+ BROADCAST(c) */
       c.theyear,
       count(DISTINCT o.ordernumber) AS order_count,
       CAST(sum(l.amount) AS DOUBLE) AS amount
FROM stock_orders o
JOIN calendar_days c ON o.dateid = c.dateid
JOIN order_sums l ON o.ordernumber = l.ordernumber
GROUP BY c.theyear
ORDER BY c.theyear
"""


def _cents(col: str = "amount"):
    return F.col(col).cast(CENTS)


def dated_orders(orders: DataFrame, calendar: DataFrame, calendar_cols=("theyear",)) -> DataFrame:
    """Order headers with their calendar columns; uncalendared dates drop out."""
    cal = calendar.select("dateid", *calendar_cols)
    return orders.join(F.broadcast(cal), "dateid")


def star_rows(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Order lines joined to their header and calendar day: the fact rows."""
    dated = dated_orders(orders, calendar, ("theyear", "month"))
    return dated.join(lines, "ordernumber").select(
        "ordernumber", "dateid", "locationid", "theyear", "month",
        "rownum", "itemid", "number", "price", "amount",
    )


def register_sales_views(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> None:
    """Expose the three tables to SQL under their own names."""
    orders.createOrReplaceTempView("stock_orders")
    lines.createOrReplaceTempView("stock_lines")
    calendar.createOrReplaceTempView("calendar_days")


def yearly_totals(spark: SparkSession, orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per year: distinct orders with lines and their summed line amount (SQL)."""
    register_sales_views(orders, lines, calendar)
    return spark.sql(YEARLY_TOTALS_SQL)


def order_amounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (dateid, ordernumber): summed line amount and joined line count."""
    per_order = lines.groupBy("ordernumber").agg(
        F.sum(_cents()).alias("amount"), F.count(F.lit(1)).alias("n_lines")
    )
    return (
        orders.select("ordernumber", "dateid")
        .join(per_order, "ordernumber")
        .groupBy("dateid", "ordernumber")
        .agg(F.sum("amount").alias("amount"), F.sum("n_lines").alias("n_lines"))
        .select(
            "dateid", "ordernumber",
            F.col("amount").cast("double").alias("amount"),
            F.col("n_lines").cast("bigint").alias("n_lines"),
        )
    )


def yearly_max_order(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per year, the largest total of any single order, newest year first."""
    per_order = lines.groupBy("ordernumber").agg(F.sum(_cents()).alias("amount"))
    totals = (
        dated_orders(orders.select("ordernumber", "dateid"), calendar)
        .join(per_order, "ordernumber")
        .groupBy("theyear", "dateid", "ordernumber")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        totals.groupBy("theyear")
        .agg(F.max("amount").cast("double").alias("max_amount"))
        .orderBy(F.col("theyear").desc())
    )


def item_yearly_amounts(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (year, item): summed amount and summed quantity; returns net off."""
    return (
        dated_orders(orders.select("ordernumber", "dateid"), calendar)
        .join(lines.select("ordernumber", "itemid", "number", "amount"), "ordernumber")
        .groupBy("theyear", "itemid")
        .agg(
            F.sum(_cents()).cast("double").alias("amount"),
            F.sum("number").cast("bigint").alias("quantity"),
        )
    )


def yearly_best_item(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per year, every item whose summed amount equals the year's highest."""
    sums = (
        dated_orders(orders.select("ordernumber", "dateid"), calendar)
        .join(lines.select("ordernumber", "itemid", "amount"), "ordernumber")
        .groupBy("theyear", "itemid")
        .agg(F.sum(_cents()).alias("max_amount"))
    )
    best = argmax_with_ties(sums, ["theyear"], "max_amount")
    return best.select(
        "theyear", "itemid", F.col("max_amount").cast("double").alias("max_amount")
    ).orderBy("theyear", "itemid")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeated rows removed (nulls equal nulls)."""
    return lines.distinct()


def order_item_concat(lines: DataFrame) -> DataFrame:
    """Per order: item codes concatenated in line order, and total quantity."""
    return lines.groupBy("ordernumber").agg(
        F.expr("listagg(itemid, '') WITHIN GROUP (ORDER BY rownum, itemid)").alias("items"),
        F.sum("number").cast("bigint").alias("quantity"),
    )


def total_quantity(lines: DataFrame) -> DataFrame:
    """One row: the sum of ``number`` over all lines, nulls skipped."""
    return lines.agg(F.sum("number").cast("bigint").alias("total"))


def write_counting(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write every row to a new folder and return how many were written,
    counted by the write's own tasks rather than by a second scan."""
    observed, obs = observe_count(df, "rows_written")
    observed.write.mode("errorifexists").format(fmt).save(path)
    return int(obs.get["n"])


# Jobs over a folder holding the shop's tables ---------------------------------


def _sales_tables(spark: SparkSession, tables: str):
    from shoplens.sources.tables import read_named

    return (
        read_named(spark, tables, "stock_orders"),
        read_named(spark, tables, "stock_lines"),
        read_named(spark, tables, "calendar_days"),
    )


def sales_yearly_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per calendar year: distinct orders with lines and total line amount."""
    return yearly_totals(spark, *_sales_tables(spark, tables))


def sales_yearly_max_order(spark: SparkSession, tables: str) -> DataFrame:
    """Per calendar year: the largest total of any single order."""
    return yearly_max_order(*_sales_tables(spark, tables))


def sales_yearly_best_item(spark: SparkSession, tables: str) -> DataFrame:
    """Per calendar year: the item or items with the highest summed amount."""
    return yearly_best_item(*_sales_tables(spark, tables))


def sales_star_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines enriched with their order day and calendar year."""
    return star_rows(*_sales_tables(spark, tables))


def sales_order_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Total line amount of each order per order day."""
    orders, lines, _ = _sales_tables(spark, tables)
    return order_amounts(orders, lines)


def sales_item_yearly_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Summed amount and quantity of every item in every calendar year."""
    return item_yearly_amounts(*_sales_tables(spark, tables))


def sales_distinct_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines without exact repeated rows."""
    return distinct_lines(_sales_tables(spark, tables)[1])


def sales_order_item_concat(spark: SparkSession, tables: str) -> DataFrame:
    """Per order: concatenated item codes in line order and total quantity."""
    return order_item_concat(_sales_tables(spark, tables)[1])


def sales_total_quantity(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of the quantity column over all order lines."""
    return total_quantity(_sales_tables(spark, tables)[1])


def sales_count_while_writing(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Write the order lines to a new folder; one row with the rows written."""
    from shoplens.workspace import fresh_dir

    lines = _sales_tables(spark, tables)[1]
    written = write_counting(lines, target or fresh_dir(spark, "stock-lines-copy"))
    return spark.createDataFrame([(written,)], "rows_written bigint")
