"""Resumable ingestion of contact records from a message log.

Where each partition starts is resolved once from the offset ledger and stored
with the job's files. Every micro-batch keeps the records at or after those
starts, writes the valid contacts and the quarantined records under its batch id,
and only then commits each partition's next offset, also under its batch id.

Spark's checkpoint sees to it that every log file is read once, so records that
arrive out of offset order are kept. A batch replayed after a crash overwrites
its own output and commits: nothing is lost and nothing is written twice. The
ledger is the queryable copy of the consumer positions and never moves back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.contacts import (
    commit_rows,
    invalid_contacts,
    latest_commits,
    parse_contacts,
)
from shoplens.sources.tables import MESSAGE_LOG_SCHEMA, OFFSET_LEDGER_SCHEMA, read_named
from shoplens.streaming.runner import run_to_end, start_stream, stream_table
from shoplens.workspace import fresh_dir, is_written


class ContactIngest:
    """``foreachBatch`` handler writing contacts, quarantine and ledger commits."""

    def __init__(
        self,
        initial_ledger: DataFrame,
        ledger_dir: str,
        contacts_dir: str,
        quarantine_dir: str,
        starts_dir: str,
        group: str = "ingest-main",
        topic: str = "contacts",
    ):
        self.initial_ledger = initial_ledger.select(
            "consumer_group", "topic", "partition_id", "next_offset", "commit_seq", "committed_at"
        )
        self.ledger_dir = ledger_dir.rstrip("/")
        self.contacts_dir = contacts_dir.rstrip("/")
        self.quarantine_dir = quarantine_dir.rstrip("/")
        self.starts_dir = starts_dir.rstrip("/")
        self.group = group
        self.topic = topic

    def starts(self, spark: SparkSession) -> DataFrame:
        """``partition_id, next_offset`` as the ledger stood when the job first ran."""
        if not is_written(spark, self.starts_dir):
            latest_commits(self.initial_ledger, self.group, self.topic).write.mode("overwrite").parquet(self.starts_dir)
        return spark.read.schema("partition_id int, next_offset bigint").parquet(self.starts_dir)

    def ledger_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The initial ledger plus this job's commits of earlier batches."""
        if batch_id == 0:
            return self.initial_ledger
        own = spark.read.schema(OFFSET_LEDGER_SCHEMA + ", batch_id bigint").parquet(self.ledger_dir)
        return self.initial_ledger.unionByName(own.where(F.col("batch_id") < batch_id).drop("batch_id"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ledger = self.ledger_before(spark, batch_id)
        fresh = (
            batch.where(F.col("topic") == self.topic)
            .join(self.starts(spark), "partition_id", "left")
            .where(F.col("log_offset") >= F.coalesce("next_offset", F.lit(0)))
            .drop("next_offset")
            .persist()
        )
        try:
            parse_contacts(fresh).write.mode("overwrite").parquet(f"{self.contacts_dir}/batch_id={batch_id}")
            invalid_contacts(fresh).write.mode("overwrite").parquet(
                f"{self.quarantine_dir}/batch_id={batch_id}"
            )
            next_seq = ledger.select(F.coalesce(F.max("commit_seq"), F.lit(0)) + 1).scalar()
            before = latest_commits(ledger, self.group, self.topic).withColumnRenamed("next_offset", "_before")
            commit_rows(fresh, self.group, self.topic).join(before, "partition_id", "left").select(
                "consumer_group", "topic", "partition_id",
                F.greatest("next_offset", "_before").alias("next_offset"),
                next_seq.alias("commit_seq"), F.current_timestamp().alias("committed_at"),
            ).write.mode("overwrite").parquet(f"{self.ledger_dir}/batch_id={batch_id}")
        finally:
            fresh.unpersist()


def start_contact_ingest(
    spark: SparkSession,
    log_stream: DataFrame,
    initial_ledger: DataFrame,
    work: str,
    group: str = "ingest-main",
    topic: str = "contacts",
    available_now: bool = True,
):
    """Start the ingestion of ``log_stream`` with its outputs under ``work``."""
    handler = ContactIngest(
        initial_ledger, f"{work}/ledger", f"{work}/contacts", f"{work}/quarantine", f"{work}/starts", group, topic
    )
    return start_stream(
        log_stream, handler, f"{work}/checkpoint", "append", name=None, available_now=available_now
    )


def ingested_contacts(spark: SparkSession, work: str) -> DataFrame:
    """All contact rows written by the ingestion under ``work``."""
    return spark.read.parquet(f"{work}/contacts").drop("batch_id")


def committed_ledger(spark: SparkSession, work: str) -> DataFrame:
    """The ledger commits made by the ingestion under ``work``."""
    return spark.read.parquet(f"{work}/ledger").drop("batch_id")


def contact_stream_ingest(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Ingest the contacts topic of the stored message log from saved offsets."""
    root = work or fresh_dir(spark, "contact-ingest")
    log = stream_table(spark, tables, "message_log", MESSAGE_LOG_SCHEMA)
    ledger = read_named(spark, tables, "offset_ledger")
    run_to_end(start_contact_ingest(spark, log, ledger, root))
    return ingested_contacts(spark, root)
