"""Sequences of ads that users often click one after the other within a visit."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.clicks import clicks_by_user, with_session
from shoplens.workspace import fresh_dir


def visit_sequences(clicks: DataFrame) -> DataFrame:
    """``sequence`` of each visit: the ads clicked at each moment, in the order of time.

    Ads clicked in the same millisecond share a moment, as neither follows the other.
    """
    moments = with_session(clicks).groupBy("user", "_session", "ts").agg(F.array_sort(F.collect_set("ad")).alias("ads"))
    visits = moments.groupBy("user", "_session").agg(F.array_sort(F.collect_list(F.struct("ts", "ads"))).alias("moments"))
    return visits.select(F.col("moments.ads").alias("sequence"))


def frequent_paths(sequences: DataFrame, share: str = "0.002") -> DataFrame:
    """``path, sessions``: lists of two or more ads that at least ``share`` of all sequences contain in this order.

    Other clicks may lie in between, and an ad may recur. ``sequences`` is read several times.
    """
    least = max(1, ceil(Fraction(share) * sequences.count()))
    # A visit of one moment holds no path; it only counts towards the share.
    longer = sequences.where(F.size("sequence") > 1)
    n_longer = longer.count()
    if n_longer < least:
        return sequences.sparkSession.createDataFrame([], "path array<string>, sessions bigint")
    # Half a visit less, so that rounding can't ask for one more than the share does. With the smallest
    # local part, tasks count paths where the visits lie and shuffle these counts instead of the visits.
    miner = PrefixSpan(minSupport=(least - 0.5) / n_longer, maxPatternLength=2**31 - 1, maxLocalProjDBSize=1)
    found = miner.findFrequentSequentialPatterns(longer)
    one_by_one = F.forall("sequence", lambda moment: F.size(moment) == 1)
    return found.where((F.size("sequence") > 1) & one_by_one).select(F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"))


def frequent_ad_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of ads that at least 0.2 percent of all visits contain."""
    folder = fresh_dir(spark, "visits")
    visit_sequences(clicks_by_user(spark, tables)).write.parquet(folder)
    return frequent_paths(spark.read.parquet(folder))
