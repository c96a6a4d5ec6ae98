"""What is bought together, and how stores' months compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.order_files import LINE_FIELDS, ORDER_FIELDS, load_files
from shoplens.sources.tables import read_named


def bought_together(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of items purchased together in at least ``min_orders`` orders, with confidence and lift.

    Items in fewer orders can be in no such pair, so they leave before lines
    are paired within their order.
    """
    bought = lines.where(F.col("number") > 0).select("ordernumber", "itemid").distinct()
    all_orders = bought.select(F.count_distinct("ordernumber")).scalar()
    per_item = bought.groupBy("itemid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    often = bought.join(per_item.select("itemid"), "itemid", "left_semi")
    a, b = (often.select("ordernumber", F.col("itemid").alias(f"item_{x}")) for x in "ab")
    pairs = a.join(b, "ordernumber").where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_orders"))
    of_a, of_b = (per_item.select(F.col("itemid").alias(f"item_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    a_to_b = F.col("n_orders") / F.col("n_a")
    return (
        pairs.where(F.col("n_orders") >= min_orders).join(of_a, "item_a").join(of_b, "item_b")
        .select("item_a", "item_b", "n_orders", a_to_b.alias("a_to_b"), (F.col("n_orders") / F.col("n_b")).alias("b_to_a"), (a_to_b / (F.col("n_b") / all_orders)).alias("lift"))
    )


def monthly_sales(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per store and month: orders, amount, and the amount of the same month a year before."""
    months = (
        orders.join(calendar.select("dateid", "years"), "dateid")
        .join(lines.select("ordernumber", F.col("amount").cast("decimal(18,2)").alias("amount")), "ordernumber")
        .groupBy("locationid", "years")
        .agg(F.count_distinct("ordernumber").alias("order_count"), F.sum("amount").cast("double").alias("amount"))
    )
    before = months.select("locationid", (F.col("years") + 100).alias("years"), F.col("amount").alias("amount_year_before"))
    return months.join(before, ["locationid", "years"], "left")


# Jobs over a folder holding the shop's tables ---------------------------------


def items_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Items that are bought in the same orders and how strongly each predicts the other."""
    return bought_together(read_named(spark, tables, "stock_lines"))


def store_monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Each store's monthly sales from the raw order files; files that fail to load are reported."""
    orders = load_files(spark, tables, "stock_order_files", ORDER_FIELDS)
    lines = load_files(spark, tables, "stock_line_files", LINE_FIELDS)
    return monthly_sales(orders, lines, read_named(spark, tables, "calendar_days"))
