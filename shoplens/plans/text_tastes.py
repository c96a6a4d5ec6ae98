"""Predicting how users will rate items that nobody has rated yet, from what the items' texts say.

Words that occur together give each text a place in a few dimensions (weighted word
counts, reduced by their principal components). Every user gets a linear taste over these
dimensions, learnt from the items they rated and drawn towards the mean rating as long as
they rated few. A new item needs only a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, PCA, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import strip_py_whitespace, vocab_tokens
from shoplens.plans.related_items import last_texts
from shoplens.sources.ratings import parse_item_doc_lines, parse_rating_lines
from shoplens.sources.tables import read_named
from shoplens.workspace import fresh_dir


@dataclass
class TextTastes:
    """Places of texts, each user's taste over them, and the mean rating."""

    places: PipelineModel
    tastes: DataFrame
    mean: float

    def place(self, texts: DataFrame) -> DataFrame:
        """``item, place``: a constant and the text's dimensions."""
        placed = self.places.transform(texts.select("item", vocab_tokens("text").alias("words")))
        return placed.select("item", F.concat(F.array(F.lit(1.0)), vector_to_array("place")).alias("place"))

    def predict(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """``pairs`` (``user``, ``item`` and more) with ``predicted``; the mean for unknown users or items."""
        known = pairs.join(self.place(texts), "item", "left").join(self.tastes, "user", "left")
        liked = F.aggregate(F.zip_with("place", "taste", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        return known.select(*pairs.columns, (F.lit(self.mean) + F.coalesce(liked, F.lit(0.0))).alias("predicted"))

    def save(self, folder: str) -> None:
        """Write the model; ``load_text_tastes`` reads it."""
        self.places.save(f"{folder}/places")
        self.tastes.write.parquet(f"{folder}/tastes")
        self.tastes.sparkSession.createDataFrame([(self.mean,)], "mean double").write.parquet(f"{folder}/mean")


def load_text_tastes(spark: SparkSession, folder: str) -> TextTastes:
    return TextTastes(PipelineModel.load(f"{folder}/places"), spark.read.parquet(f"{folder}/tastes"), spark.read.parquet(f"{folder}/mean").first()[0])


def user_tastes(rated: DataFrame, damping: float = 1.0) -> DataFrame:
    """``user, taste`` by ridge regression of ``distance`` on ``place``.

    Each task first sums up what a user's ratings say, so a user with very many of
    them costs one small row a batch.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for user, own in rows.groupby("user"):
                x, y = np.stack(own["place"].to_numpy()), own["distance"].to_numpy()
                out.append((user, (x.T @ x).ravel(), x.T @ y))
            yield pd.DataFrame(out, columns=["user", "products", "answers"])

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        answers = rows["answers"].sum()
        products = rows["products"].sum().reshape(len(answers), -1)
        taste = np.linalg.solve(products + damping * np.eye(len(answers)), answers)
        return pd.DataFrame({"user": rows["user"].iloc[:1], "taste": [taste]})

    partial = rated.select("user", "place", "distance").mapInPandas(sums, "user string, products array<double>, answers array<double>")
    return partial.groupBy("user").applyInPandas(solve, "user string, taste array<double>")


def fit_text_tastes(ratings: DataFrame, texts: DataFrame, folder: str, dimensions: int = 12, features: int = 1024) -> TextTastes:
    """Learn from ``user, item, rating`` and ``item, text``, and save the model in ``folder``.

    Words share ``features`` hash buckets, which bounds the work of finding the dimensions.
    """
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=features), IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="even"), PCA(k=dimensions, inputCol="even", outputCol="reduced"),
        Normalizer(inputCol="reduced", outputCol="place"),
    ]
    places = Pipeline(stages=stages).fit(texts.select(vocab_tokens("text").alias("words")))
    mean = ratings.agg(F.coalesce(F.avg("rating"), F.lit(0.0))).first()[0]
    model = TextTastes(places, texts.sparkSession.createDataFrame([], "user string, taste array<double>"), mean)
    rated = ratings.join(model.place(texts), "item").select("user", "place", (F.col("rating") - mean).alias("distance"))
    TextTastes(places, user_tastes(rated), mean).save(folder)
    return load_text_tastes(texts.sparkSession, folder)


def rate_new_items(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """``user, item, rating, predicted`` for every rating of a new item, which are those whose id ends in 0.

    Ratings of new items take no part in training. Under ``target`` are written the ``model``, the
    ``predictions`` and ``error``: root mean square errors of the model and of each user's mean rating.
    """
    out = target or fresh_dir(spark, "text-tastes")
    files = read_named(spark, tables, "import_files").withColumn("seq", F.struct("file_name", "line_no"))
    docs = last_texts(parse_item_doc_lines(files.where(F.col("file_name").startswith("media-docs"))))
    docs = docs.where(strip_py_whitespace("text") != "")
    lines = parse_rating_lines(files.where(F.col("file_name").startswith("media-ratings")))
    last = lines.groupBy("user", "item").agg(F.max_by("rating", "seq").alias("rating")).join(docs.select("item"), "item", "left_semi")
    last.write.parquet(f"{out}/ratings")
    ratings, is_new = spark.read.parquet(f"{out}/ratings"), F.col("item").endswith("0")
    known = ratings.where(~is_new)
    model = fit_text_tastes(known, docs, f"{out}/model")
    model.predict(ratings.where(is_new), docs).select("user", "item", "rating", "predicted").write.parquet(f"{out}/predictions")
    tested = spark.read.parquet(f"{out}/predictions")
    means = known.groupBy("user").agg(F.avg("rating").alias("own"))
    off = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - guess, 2)))
    errors = tested.join(means, "user", "left").agg(off(F.col("predicted")).alias("error"), off(F.coalesce("own", F.lit(model.mean))).alias("error_of_means"))
    errors.write.parquet(f"{out}/error")
    return tested
