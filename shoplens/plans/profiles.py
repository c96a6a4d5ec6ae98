"""Member profiles with the newest address and phone from the contacts log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.contacts import parse_contacts
from shoplens.sources.members import parse_member_lines, read_member_lines
from shoplens.sources.tables import read_named, table_path
from shoplens.workspace import fresh_dir


def conflicting_members(members: DataFrame) -> DataFrame:
    """The distinct records of every name that has more than one."""
    records = members.where(F.col("name").isNotNull()).distinct()
    names = records.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    return records.join(names, "name", "left_semi")


def updated_profiles(members: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per member without conflicts; address and phone come from the log where it has them."""
    records = members.where(F.col("name").isNotNull()).distinct()
    only = records.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct("age", "salary", "city", "postcode", "phone")).alias("r")).where("n = 1")
    newest = lambda tag, value: F.max_by(value, F.when(F.col("tag") == tag, F.struct("log_offset", "partition_id")))
    latest = contacts.groupBy("name").agg(
        newest(0, F.struct("city", "postcode")).alias("address"), newest(1, F.struct("phone")).alias("call")
    )
    pick = lambda found, field: F.when(F.col(found).isNotNull(), F.col(f"{found}.{field}")).otherwise(F.col(f"r.{field}")).alias(field)
    return only.join(latest, "name", "left").select(
        "name", "r.age", "r.salary", pick("address", "city"), pick("address", "postcode"), pick("call", "phone"),
        F.col("address").isNotNull().alias("address_from_log"), F.col("call").isNotNull().alias("phone_from_log"),
    )


def member_profiles(spark: SparkSession, tables: str, conflicts: str | None = None) -> DataFrame:
    """The member export brought up to date; conflicting records are written to ``conflicts``."""
    members = parse_member_lines(read_member_lines(spark, table_path(tables, "member_json")))
    conflicting_members(members).write.parquet(conflicts or fresh_dir(spark, "member-conflicts"))
    log = read_named(spark, tables, "message_log").where(F.col("topic") == "contacts")
    return updated_profiles(members, parse_contacts(log))
