"""Member-export jobs: typed scan, age filter and the NaN-on-empty salary average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.aggregates import nan_average, nan_average_sql, register_nan_average
from shoplens.sources.members import parse_member_lines, read_member_lines, scan_member_json
from shoplens.sources.tables import table_path
from shoplens.workspace import fresh_dir


def members_older_than(members: DataFrame, age: int = 21) -> DataFrame:
    """``name, age`` of members strictly older than ``age``; null ages drop out."""
    return members.where(F.col("age") > age).select("name", "age")


def members_older_than_sql(spark: SparkSession, members: DataFrame, age: int = 21) -> DataFrame:
    """The same filter written as SQL text over a temporary view."""
    members.createOrReplaceTempView("members")
    return spark.sql(f"SELECT name, age FROM members WHERE age > {int(age)}")


def average_salary_of(members: DataFrame) -> DataFrame:
    """One row: mean of truncated salaries, NaN when there is none."""
    return members.agg(nan_average("salary").alias("avg_salary"))


def average_salary_by_sql(spark: SparkSession, members: DataFrame) -> DataFrame:
    """The same average through the registered SQL aggregate."""
    members.createOrReplaceTempView("members")
    name = register_nan_average(spark)
    return spark.sql(nan_average_sql("members", "salary", name))


# Jobs over a folder holding the shop's tables ---------------------------------


def _members(spark: SparkSession, tables: str) -> DataFrame:
    return parse_member_lines(read_member_lines(spark, table_path(tables, "member_json")))


def scan_member_json_job(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Typed member rows; lines that are not JSON objects go to quarantine."""
    return scan_member_json(
        spark, table_path(tables, "member_json"), quarantine or fresh_dir(spark, "member-quarantine")
    )


def members_over_21(spark: SparkSession, tables: str) -> DataFrame:
    """Members older than 21."""
    return members_older_than(_members(spark, tables), 21)


def average_salary(spark: SparkSession, tables: str) -> DataFrame:
    """Average member salary (truncated to whole numbers), NaN for no input."""
    return average_salary_of(_members(spark, tables))


def average_salary_sql(spark: SparkSession, tables: str) -> DataFrame:
    """The salary average computed by the named SQL aggregate."""
    return average_salary_by_sql(spark, _members(spark, tables))
