"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.workspace import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every end of a link (``a``, ``b``).

    Each round hangs all larger neighbours of a node on its smallest one, then
    all smaller ones, until nothing moves. Work per round is linear in the
    links and no node's neighbours are gathered. Rounds grow with the logarithm
    of the longest chain. Links are written after each round, so lost executors
    cost one round at most.
    """
    spark = links.sparkSession

    def saved(df: DataFrame) -> DataFrame:
        folder = fresh_dir(spark, "components")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:  # every node with all its neighbours
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:  # every node with its smaller neighbours
            edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = edges.join(lowest, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(lowest.select("a", F.col("m").alias("b"))).where("a != b").distinct()

    edges = saved(links.select("a", "b").where("a != b").distinct())
    state = None
    while True:
        edges = saved(hang(hang(edges, True), False))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
