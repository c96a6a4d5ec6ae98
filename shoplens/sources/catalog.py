"""Managed catalog tables: create with declared schemas, list a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")


def create_tables(
    spark: SparkSession, database: str, schemas: dict[str, StructType | str], provider: str = "parquet"
) -> None:
    """Create one empty managed table per entry; an existing table is an error."""
    for name, schema in schemas.items():
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        spark.catalog.createTable(f"{database}.{name}", schema=schema, source=provider)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """``table_name`` (lower case) of the database's tables, views excluded."""
    shown = spark.sql(f"SHOW TABLES IN {database}")
    return shown.where(~F.col("isTemporary")).select(F.lower("tableName").alias("table_name"))
