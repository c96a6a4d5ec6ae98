"""Joining the stream of addresses with the stream of phone numbers.

An address and a phone number of one name belong together when they were sent within ten
minutes of each other, whichever arrives first. Both streams are kept as join
state; a name that sends very much is spread over tasks by the time of sending.

By default nothing is ever too late, so the state keeps every record. With
``lateness`` Spark forgets records that are older than the newest one by more than
that, and only pairs that come later still are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.contacts import parse_contacts
from shoplens.sources.tables import MESSAGE_LOG_SCHEMA
from shoplens.streaming.runner import AppendSink, all_batches, run_to_end, start_stream, stream_table
from shoplens.workspace import fresh_dir

PAIR_COLUMNS = ["name", "address_partition", "address_offset", "phone_partition", "phone_offset", "city", "postcode", "phone"]


def contact_pairs(log: DataFrame, topic: str = "contacts", minutes: int = 10, lateness: str | None = None) -> DataFrame:
    """``PAIR_COLUMNS`` of every address and phone of one name sent at most ``minutes`` apart.

    ``log`` may be a stream or a table. Every message counts, also one that repeats another.
    """
    contacts = parse_contacts(log.where(F.col("topic") == topic))
    if lateness:
        contacts = contacts.withWatermark("log_time", lateness)
    slot = F.floor(F.unix_seconds("log_time") / (60 * minutes))
    place = lambda kind: [F.col("partition_id").alias(f"{kind}_partition"), F.col("log_offset").alias(f"{kind}_offset")]
    addresses = contacts.where("tag = 0").select("name", slot.alias("slot"), F.col("log_time").alias("address_time"), *place("address"), "city", "postcode")
    phones = contacts.where("tag = 1").select(
        F.col("name").alias("_name"), F.explode(F.array(slot - 1, slot, slot + 1)).alias("_slot"), F.col("log_time").alias("phone_time"), *place("phone"), "phone"
    )
    gap = F.make_interval(mins=F.lit(minutes))
    near = (F.col("phone_time") >= F.col("address_time") - gap) & (F.col("phone_time") <= F.col("address_time") + gap)
    return addresses.join(phones, (F.col("name") == F.col("_name")) & (F.col("slot") == F.col("_slot")) & near).select(*PAIR_COLUMNS)


def pair_contacts(log: DataFrame, work: str, lateness: str | None = None) -> DataFrame:
    """Pair all that has arrived on the stream ``log`` since the last run with the same ``work`` folder.

    Returns the pairs of all runs. A restart goes on where the last run stopped; a
    batch that is repeated after a crash replaces what it had written.
    """
    run_to_end(start_stream(contact_pairs(log, lateness=lateness), AppendSink(f"{work}/out"), f"{work}/checkpoint", "append"))
    return all_batches(log.sparkSession, f"{work}/out")


def stream_contact_pairs(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Pairs of addresses and phone numbers in the stored message log, read as a stream."""
    log = stream_table(spark, tables, "message_log", MESSAGE_LOG_SCHEMA)
    return pair_contacts(log, work or fresh_dir(spark, "contact-pairs"))
