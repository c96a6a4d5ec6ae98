"""Preparing a text corpus for training: from raw documents to piece ids.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, with the same columns; the last one adds their SentencePiece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.columns import read_table
from shoplens.llm.credentials import redact_secrets
from shoplens.llm.decontamination import drop_contaminated
from shoplens.llm.pieces import encode_pieces
from shoplens.llm.quality_rules import keep_good
from shoplens.llm.shingle_join import keep_one_of_each_group
from shoplens.workspace import fresh_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents into which no benchmark question leaked."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    return redact_secrets(docs)


def pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their piece ids, by the model in the folder named by TOKENIZER_DIR."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("benchmark questions", benchmark),
    ("secrets", secrets),
    ("piece ids", pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        target = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
