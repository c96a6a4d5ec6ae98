"""Following the most-clicked ads of each province while click files arrive.

Every micro-batch is first summed up per file, province and ad. The totals of the earlier
batches are stored beside the output, so a batch reads only the newest of them and no
state grows with the log. Within a batch files are taken in the order of their names,
which makes the result independent of how arrivals fall into batches.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import nsmallest

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.clicks import parse_click_lines
from shoplens.sources.tables import FILE_LINES_SCHEMA
from shoplens.streaming.runner import all_batches, run_to_end, start_stream, stream_table
from shoplens.workspace import fresh_dir, ship_package

CHANGES_SCHEMA = "file_name string, province string, rank int, ad string, clicks bigint"
TOTALS_SCHEMA = "province string, ad string, clicks bigint"


def rank_changes(totals: DataFrame, counts: DataFrame, k: int = 3) -> DataFrame:
    """Ranks that change from ``totals`` on, file by file (``CHANGES_SCHEMA``).

    ``totals`` has the clicks per ``province, ad`` so far, ``counts`` those per ``file_name,
    province, ad`` of the new files. Ads rank by clicks, equal ones by ad.
    """
    ship_package(counts.sparkSession)

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        clicks, ranked, out = defaultdict(int), [], []
        for is_new, file in rows.groupby(["is_new", "file_name"], sort=True):
            for ad, n in zip(file["ad"], file["clicks"]):
                clicks[ad] += n
            top = nsmallest(k, clicks.items(), key=lambda ad: (-ad[1], ad[0]))
            if is_new[0]:
                was = [ad for ad, _ in ranked] + [None] * k
                out += [(is_new[1], rows["province"].iloc[0], at + 1, ad, n) for at, (ad, n) in enumerate(top) if ad != was[at]]
            ranked = top
        return pd.DataFrame(out, columns=["file_name", "province", "rank", "ad", "clicks"])

    before = totals.select(F.lit(False).alias("is_new"), F.lit("").alias("file_name"), "province", "ad", "clicks")
    both = before.unionByName(counts.select(F.lit(True).alias("is_new"), "file_name", "province", "ad", "clicks"))
    return both.groupBy("province").applyInPandas(changes, CHANGES_SCHEMA)


class RankChangeSink:
    """``foreachBatch`` handler that writes changed ranks and the totals after each batch, both by batch id."""

    def __init__(self, target: str, k: int = 3):
        self.target, self.k = target.rstrip("/"), k

    def totals_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], TOTALS_SCHEMA)
        return spark.read.schema(TOTALS_SCHEMA).parquet(f"{self.target}/totals/batch_id={batch_id - 1}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        clicks = parse_click_lines(batch, keep=["file_name"])
        counts = clicks.groupBy("file_name", "province", "ad").agg(F.count(F.lit(1)).alias("clicks")).persist()
        try:
            before = self.totals_before(batch.sparkSession, batch_id)
            rank_changes(before, counts, self.k).write.mode("overwrite").parquet(f"{self.target}/out/batch_id={batch_id}")
            after = before.unionByName(counts.drop("file_name")).groupBy("province", "ad").agg(F.sum("clicks").alias("clicks"))
            after.write.mode("overwrite").parquet(f"{self.target}/totals/batch_id={batch_id}")
        finally:
            counts.unpersist()


def follow_ranks(lines: DataFrame, work: str, k: int = 3) -> DataFrame:
    """Changed ranks of all click files that have arrived on the stream ``lines``, also in earlier runs.

    A restart with the same ``work`` folder goes on after the last finished batch; a
    batch that is repeated after a crash replaces what it had written.
    """
    run_to_end(start_stream(lines, RankChangeSink(work, k), f"{work}/checkpoint", "append"))
    return all_batches(lines.sparkSession, f"{work}/out")


def stream_ad_rank_changes(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The stored click files read as a stream: each province's changes in its three most-clicked ads."""
    # Without a limit, all that is there comes in one batch and so in the order of the names.
    lines = stream_table(spark, tables, "ad_click_files", FILE_LINES_SCHEMA, max_files_per_trigger=0)
    return follow_ranks(lines, work or fresh_dir(spark, "ad-rank-changes"))
