"""Running Structured Streaming jobs and reading back what they wrote.

Sinks are ``foreachBatch`` writers that store each micro-batch under
``<target>/batch_id=<n>`` with overwrite, so a micro-batch replayed after a
failure replaces its own output instead of adding to it: output is written
once per batch id, even across restarts from the checkpoint.

* ``UpsertSink`` suits ``update`` mode: a key may appear in several batches and
  ``latest_by_key`` keeps the row of the highest batch id.
* ``SnapshotSink`` suits ``complete`` mode: every batch holds the whole result
  and ``latest_snapshot`` returns the last one.
* ``AppendSink`` suits ``append`` mode: ``all_batches`` is the union.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.workspace import is_folder


#: Files that one micro-batch of a table's stream reads, at most.
FILES_PER_BATCH = 64


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files under ``path`` (a folder or glob) as a stream of rows.

    ``glob`` keeps only matching file names; ``max_files_per_trigger`` bounds
    how much one micro-batch reads, which bounds the work per batch.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """A named parquet table inside a folder of tables, read as a stream.

    The table may be a folder of part files or a single file. A file stream
    takes folders only, so a single file is picked by name from its parent.
    """
    path = f"{folder}/{name}.parquet"
    if is_folder(spark, path):
        return stream_files(spark, path, schema, "parquet", None, max_files_per_trigger)
    return stream_files(spark, folder, schema, "parquet", f"{name}.parquet", max_files_per_trigger)


class BatchSink:
    """A ``foreachBatch`` writer storing each micro-batch under its batch id."""

    def __init__(self, target: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.target = target.rstrip("/")
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        out.write.mode("overwrite").parquet(f"{self.target}/batch_id={batch_id}")


class UpsertSink(BatchSink):
    """Sink for update-mode aggregations; read back with ``latest_by_key``."""


class SnapshotSink(BatchSink):
    """Sink for complete-mode results; read back with ``latest_snapshot``."""


class AppendSink(BatchSink):
    """Sink for append-mode rows; read back with ``all_batches``."""


def start_stream(
    stream: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` into ``sink`` with a checkpoint.

    ``available_now`` processes what is there in bounded batches and stops;
    otherwise the query runs on ``processing_time`` triggers until stopped.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def active_query(spark: SparkSession, name: str) -> StreamingQuery | None:
    """The running query of that name in this session, if any."""
    for q in spark.streams.active:
        if q.name == name:
            return q
    return None


def start_or_reuse(spark: SparkSession, name: str, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Reuse an active query of the same name, otherwise start one.

    A new start with the same checkpoint restores the query's offsets and
    state, so it continues after the last committed batch.
    """
    return active_query(spark, name) or start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query to finish and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _batches(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)


def latest_by_key(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the highest batch id (update-mode sinks)."""
    rows = _batches(spark, target)
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    order = [c for c in rows.columns if c != "batch_id"]
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in order])


def latest_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the last batch (complete-mode sinks)."""
    rows = _batches(spark, target)
    last = rows.select(F.max("batch_id")).scalar()
    return rows.where(F.col("batch_id") == last).drop("batch_id")


def all_batches(spark: SparkSession, target: str) -> DataFrame:
    """Every row written by every batch (append-mode sinks)."""
    return _batches(spark, target).drop("batch_id")


def count_by_batch(
    stream: DataFrame, counts: Callable[[DataFrame], DataFrame], work: str, value: str
) -> DataFrame:
    """Run ``stream`` to its end and return ``counts`` of all that has arrived, also in earlier runs.

    Every micro-batch stores only its own counts under its id, and the column ``value``
    is summed per remaining columns when the result is read. So no state is kept or
    grows, nothing is too late, and a repeated batch replaces its own counts.
    """
    run_to_end(start_stream(stream, AppendSink(f"{work}/out", counts), f"{work}/checkpoint", "append"))
    stored = all_batches(stream.sparkSession, f"{work}/out")
    return stored.groupBy([c for c in stored.columns if c != value]).agg(F.sum(value).alias(value))
