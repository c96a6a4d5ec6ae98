"""Recognising known licences in documents by digests of canonical text.

Both sides are brought to one form (case, punctuation, copyright notices and
equivalent spellings), hashed and joined on the hash. A licence counts as found
when the whole document is it, however its lines are broken, or when each of its
paragraphs stands in the document as a paragraph or line of its own.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import let, read_table
from shoplens.llm.known_licenses import KNOWN_TEXTS

#: Spellings that mean the same, as (pattern over lower-case text, common form).
SPELLINGS = (
    (r"licence", "license"),
    (r"licensor's", "licensors"),
    (r"noninfringement", "non-infringement"),
    (r"https://", "http://"),
    (r"\bv(?:er)?\.?\x20?(?=\d)", "version "),
    (r"creative\s+commons\s+attribution", "cc by"),
    (r"copyright\s+owner", "copyright holder"),
    (r"neither the name of\s[\s\S]{1,200}?\snor\s[\s\S]{1,20}?names\s[\s\S]{1,20}?contributors", "neither the name of the copyright holder nor the names of its contributors"),
)
#: How licences go on after a copyright notice, which tells its end where it has no line of its own.
_AFTER_NOTICE = (
    r"permission (?:is hereby|is granted|to use)|redistribution and use|this (?:software|program|library) (?:is|comes)|"
    r"licensed under|everyone is permitted|all rights reserved|gnomovision comes"
).replace(" ", r"\s")
_COPYRIGHT_NOTICE = rf"\bcopyright\s(?:\(c\)|©|\d{{4}})[\s\S]{{0,200}}?(?=\b(?:{_AFTER_NOTICE}))(?:all rights reserved\.?)?"
_COPYRIGHT_LINE = r"(?m)^[^\n]{0,100}\bcopyright\x20(?:\(c\)|©|\d{4})[^\n]{0,200}$(?:\n[^\p{L}\n]*all rights reserved[^\p{L}\n]*$)?"


def canonical_text(text: Column) -> Column:
    """Lower-case words and numbers with single spaces; line breaks are kept."""
    out = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    without_notice = F.regexp_replace(F.regexp_replace(out, _COPYRIGHT_NOTICE, ""), _COPYRIGHT_LINE, "")
    out = F.when(out.contains("copyright"), without_notice).otherwise(out)
    for pattern, common in SPELLINGS:
        out = F.regexp_replace(out, pattern, common)
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def _digest(text: Column) -> Column:
    """A digest of the words alone, however they are spread over lines."""
    return F.sha2(F.btrim(F.regexp_replace(text, r"\s+", " ")), 256)


def _paragraphs(text: Column) -> Column:
    return F.filter(F.split(text, r"\n\x20*\n\s*"), lambda p: F.btrim(p, F.lit(" \n")) != "")


def license_digests(spark: SparkSession, known: Iterable[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """``license_id``, ``text_no``, ``whole`` (digest of the text), ``n_parts``, ``part`` (digest of a paragraph or of the whole text)
    and ``wider`` (numbers of other licences' texts that hold all its paragraphs and more)."""
    ids, texts = zip(*known)
    table = pa.table({"text_no": pa.array(range(len(ids)), pa.int32()), "license_id": ids, "text": texts})
    texts = spark.createDataFrame(table).select("text_no", "license_id", canonical_text(F.col("text")).alias("t"))
    parts = F.array_distinct(F.transform(_paragraphs(F.col("t")), _digest))
    made = texts.select("text_no", "license_id", _digest(F.col("t")).alias("whole"), parts.alias("parts"))
    other = made.select(F.col("text_no").alias("other_no"), F.col("license_id").alias("other_id"), F.col("parts").alias("other_parts"))
    holds_all = (F.size(F.array_except("parts", "other_parts")) == 0) & (F.size("other_parts") > F.size("parts"))
    wider = made.join(other, (F.col("license_id") != F.col("other_id")) & holds_all).groupBy("text_no").agg(F.collect_list("other_no").alias("wider"))
    return made.join(wider, "text_no", "left").select(
        "text_no", "license_id", "whole", F.size("parts").alias("n_parts"), F.explode(F.array_union("parts", F.array("whole"))).alias("part"), F.coalesce("wider", F.array().cast("array<int>")).alias("wider")
    )


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``license_id`` and ``whole_text`` (nothing but the licence) for every licence found.

    ``known`` comes from ``license_digests``. One row per id and licence, also
    for repeated rows. A licence all of whose paragraphs belong to a longer one that
    was found in the same text is not listed beside it. Null, empty and blank texts hold no licence.
    """

    def digests(t: Column) -> Column:
        pieces = F.filter(F.concat(F.split(t, "\n"), _paragraphs(t)), lambda p: F.btrim(p, F.lit(" \n")) != "")
        return F.array_distinct(F.concat(F.array(_digest(t)), F.transform(pieces, _digest)))

    text = canonical_text(F.coalesce("text", F.lit("")))
    # The first digest is that of the whole text.
    parts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(let(text, digests)).alias("at", "part"))
    return (
        parts.join(F.broadcast(known), "part")
        .groupBy("doc_id", "text_key", "license_id", "text_no", "n_parts", "wider")
        .agg(
            F.count_distinct(F.when(F.col("part") != F.col("whole"), F.col("part"))).alias("n"),
            F.max(F.col("part") == F.col("whole")).alias("at_once"), F.max((F.col("at") == 0) & (F.col("part") == F.col("whole"))).alias("whole_text"),
        )
        .where("n = n_parts OR at_once")
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("license_id", "text_no", "wider", "whole_text")).alias("found"))
        .select("doc_id", F.col("found.text_no").alias("all"), F.explode("found").alias("f"))
        .where(~F.arrays_overlap("f.wider", "all")).select("doc_id", "f.license_id", "f.whole_text")
        .groupBy("doc_id", "license_id").agg(F.max("whole_text").alias("whole_text"))
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every known licence found in the documents."""
    return find_licenses(read_table(spark, folder, "documents"), license_digests(spark))
