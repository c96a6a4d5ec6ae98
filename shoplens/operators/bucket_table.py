"""A keyed table whose merges rewrite only the parts that change.

Rows lie in a fixed number of buckets by the hash of their key. A version of the table is a
list of bucket folders. A merge reads the buckets that get updates, writes them anew
beside the old ones, and then adds the next version, which points to the new
folders where something changed and to the old ones elsewhere. The list is one small
file that appears whole or not at all: until then readers see the old version,
and a crashed merge leaves nothing but unused folders.

One merge may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS_SCHEMA = "bucket int, folder string, version int"


class BucketTable:
    """The table under ``root`` with a unique ``key`` that is never null."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key

    def _bucket(self, buckets: int):
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _write_rows(self, rows: DataFrame, buckets: int) -> str:
        folder = f"{self.root}/rows-{uuid.uuid4().hex[:12]}"
        rows.withColumn("bucket", self._bucket(buckets)).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        return folder

    def _add_version(self, version: int, folders: dict[int, str]) -> None:
        rows = self.spark.createDataFrame(sorted(folders.items()), "bucket int, folder string")
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/versions/version={version}")  # a crash may have left the folder

    def version(self) -> int:
        """The newest complete version; the first one is 0."""
        versions = self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.root}/versions")
        return versions.agg(F.max("version")).first()[0]

    def folders(self, version: int) -> dict[int, str]:
        """Where each bucket of a version lies; null for an empty bucket."""
        versions = self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.root}/versions")
        return {r.bucket: r.folder for r in versions.where(F.col("version") == version).collect()}

    def create(self, rows: DataFrame, buckets: int = 64) -> None:
        """Write the first version. A bucket should fit a task, so large tables need many."""
        folder = self._write_rows(rows, buckets)
        full = {r.bucket for r in self.spark.read.schema("bucket int").parquet(folder).distinct().collect()}
        self._add_version(0, {b: f"{folder}/bucket={b}" if b in full else None for b in range(buckets)})

    def _read(self, folders: list[str | None], schema) -> DataFrame:
        found = [f for f in folders if f]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def read(self, schema, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the newest."""
        version = self.version() if version is None else version
        return self._read(list(self.folders(version).values()), schema)

    def merge(self, updates: DataFrame) -> DataFrame:
        """Insert or replace rows by key; returns the new version's rows with ``change``.

        ``updates`` has the table's columns and each key once. ``change`` is ``inserted``,
        ``updated`` (some value differs, null from everything else) or ``unchanged``.
        If nothing changes, there is no new version.
        """
        schema, values = updates.schema, [c for c in updates.columns if c != self.key]
        before = self.version()
        old = self.folders(before)
        touched = {r.bucket for r in updates.select(self._bucket(len(old)).alias("bucket")).distinct().collect()}
        known = self._read([old[b] for b in touched], schema).withColumn("_known", F.lit(True))
        new = updates.select(self.key, F.struct(*values).alias("_new"))
        both = known.join(new, self.key, "full_outer")
        same = F.struct(*values).eqNullSafe(F.col("_new"))
        change = F.when(F.col("_known").isNull(), "inserted").when(F.col("_new").isNull() | same, "unchanged").otherwise("updated")
        value = lambda c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c)
        merged = both.select(self.key, *map(value, values), change.alias("change"))
        # Only the newest rows say what became of them; later reads leave that column out.
        changed, rest = {}, list(old.values())
        if touched:
            folder = self._write_rows(merged, len(old))
            written = self.spark.read.schema("change string, bucket int").parquet(folder)
            changed = {r.bucket: f"{folder}/bucket={r.bucket}" for r in written.where("change <> 'unchanged'").select("bucket").distinct().collect()}
            rest = [f for b, f in old.items() if b not in changed]
        if changed:
            self._add_version(before + 1, old | changed)
        unchanged = self._read(rest, schema).withColumn("change", F.lit("unchanged"))
        if not changed:
            return unchanged
        return unchanged.unionByName(self.spark.read.schema(unchanged.schema).parquet(*changed.values()))
