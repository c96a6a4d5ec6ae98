"""A manifest that proves which documents a dataset holds.

Every document is a leaf digest. Per language, leaves ascend by document id and
every ``fanout`` neighbours are hashed into a parent until one digest, the
language's subroot, remains; the subroots grow into the root in the same way.
A document together with the siblings met on its way up is enough to recompute
the root, so any change of it shows.

Levels are climbed inside blocks of neighbouring leaves. Over one sort of a
block, ``lag`` and ``lead`` at the fixed distance between the nodes of a level
reach the siblings, and the row of each first child hashes the parent. One more
round handles the blocks' tops, so a language of any size takes a few shuffles
of digests, never of texts, and no task sees more than its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.numbering import number_in_order
from shoplens.workspace import fresh_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Leaves that one block holds at most.
BLOCK = 256


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, copy, family, leaf`` of each document.

    A null field is hashed as ``-``, any other as its length in bytes, a colon and
    its value. ``copy`` numbers repeated ids by digest. ``family`` stands for the
    language and sorts like it, null first.
    """
    value = lambda c: F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string")), F.lit("-"))
    family = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select("doc_id", family.alias("family"), digest(*map(value, FIELDS)).alias("leaf"))
    return leaves.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("leaf")))


def _saved(df: DataFrame) -> DataFrame:
    folder = fresh_dir(df.sparkSession, "merkle")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` (``family, pos, size, node``) with ``top`` and ``steps`` after ``levels`` levels.

    ``steps`` has one text per level: what the parent hashes, with a dot in the
    place of the node itself. ``top`` is set on the first row of a block.
    """
    in_block = Window.partitionBy("family", F.expr(f"pos div {fanout**levels}")).orderBy("pos")
    first_child = lambda gap: F.col("pos") % (gap * fanout) == 0
    df = nodes.withColumn("top", F.col("node"))
    for level in range(levels):
        gap = fanout**level  # rows from one node of this level to the next
        slot = F.expr(f"pos div {gap} % {fanout}")
        run = F.least(F.lit(fanout), F.expr(f"(size + {gap - 1}) div {gap} - pos div {gap}") + slot)
        has_parent = F.col("size") > gap
        before = [F.when(slot >= k, F.lag("top", k * gap).over(in_block)) for k in range(fanout - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead("top", k * gap).over(in_block)) for k in range(1, fanout)]
        beside = lambda found: F.concat_ws("", *found)
        df = df.withColumns({"_before": beside(before), "_after": beside(after)}).withColumns({
            f"_step{level}": F.when((F.col("pos") % gap == 0) & has_parent, F.concat("_before", F.lit("."), "_after")),
            "top": F.when(first_child(gap), F.when(has_parent, digest(F.col("top"), F.col("_after"))).otherwise(F.col("top"))),
        })
    df = df.withColumn("steps", F.array().cast("array<string>"))
    for level in reversed(range(levels)):  # every node takes over the steps of its parent's row
        gap = fanout**level
        slot = F.expr(f"pos div {gap} % {fanout}")
        above = F.coalesce(*[F.when(slot == k, F.lag("steps", k * gap).over(in_block)) for k in range(1, fanout)], "steps")
        df = df.withColumn("steps", F.concat(F.array_compact(F.array(f"_step{level}")), above))
    return df.select(*nodes.columns, "top", "steps")


def _grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The climbed levels from ``nodes`` up, and the last node of each family."""
    levels = max(k for k in range(1, 9) if k == 1 or fanout**k <= BLOCK)
    block = fanout**levels
    largest = nodes.agg(F.max("size")).first()[0] or 0
    climbed = []
    while largest > 1:
        climbed.append(_saved(_climb(nodes, fanout, levels)))
        nodes = climbed[-1].where(F.col("pos") % block == 0).select(
            "family", F.expr(f"pos div {block}").alias("pos"), F.expr(f"(size + {block - 1}) div {block}").alias("size"), F.col("top").alias("node")
        )
        largest = -(-largest // block)
    return climbed, nodes


def _descend(climbed: list[DataFrame], above: DataFrame, fanout: int, keep: list[str]) -> DataFrame:
    """The lowest nodes with all their steps; ``above`` has the steps from each family's last node on and the columns ``keep``."""
    levels = max(k for k in range(1, 9) if k == 1 or fanout**k <= BLOCK)
    for nodes in reversed(climbed):
        higher = above.select("family", F.col("pos").alias("_block"), F.col("steps").alias("_higher"), *keep)
        above = (
            nodes.withColumn("_block", F.expr(f"pos div {fanout**levels}")).join(higher, ["family", "_block"])
            .withColumn("steps", F.concat("steps", "_higher")).drop("_block", "_higher", "top")
        )
    return above


def build_manifest(docs: DataFrame, fanout: int = 2) -> DataFrame:
    """``doc_id, copy, leaf, subroot, root, steps`` of each document.

    ``steps`` is the document's proof (see ``fold``). Of ``docs`` only the columns
    ``FIELDS`` count. Repeated ids and repeated rows are leaves of their own,
    ordered by digest; a null id comes first. No documents, no rows.
    """
    if fanout < 2:
        raise ValueError("a parent needs two children or more")
    leaves = number_in_order(leaf_digests(docs), ["doc_id", "copy"], "pos", ["family"], size_col="size")
    climbed, subroots = _grow(leaves.withColumnRenamed("leaf", "node"), fanout)
    subroots = _saved(subroots.select("family", F.col("node").alias("subroot"), F.lit("").alias("_all")))
    ordered = number_in_order(subroots, ["family"], "pos", ["_all"], size_col="size").select(
        F.col("_all").alias("family"), "pos", "size", F.col("subroot").alias("node"), F.col("family").alias("language")
    )
    joined, root = _grow(ordered, fanout)
    root = root.select("family", "pos", F.array().cast("array<string>").alias("steps"), F.col("node").alias("root"))
    if joined:
        tops = _descend(joined, root, fanout, ["root"])
    else:  # one language or none: its subroot is the root
        tops = ordered.join(root, ["family", "pos"])
    tops = _saved(tops.select(F.col("language").alias("family"), F.lit(0).cast("long").alias("pos"), "steps", F.col("node").alias("subroot"), "root"))
    if climbed:
        found = _descend(climbed, tops, fanout, ["subroot", "root"])
    else:  # no language has a second document
        found = leaves.withColumnRenamed("leaf", "node").join(tops, ["family", "pos"])
    return found.select("doc_id", "copy", F.col("node").alias("leaf"), "subroot", "root", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.replace(step, F.lit("."), node), 256))


def siblings(steps: Column) -> Column:
    """The sibling digests of a proof as one text, level by level, left to right."""
    return F.translate(F.array_join(steps, ""), ".", "")


def verify_documents(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """The manifest with ``folded_root``, recomputed from ``docs`` as they are now, and ``verified``.

    A document that is gone has no ``folded_root``; one that the manifest lacks
    has nothing else. Neither is verified. Copies of one id are compared in the
    order of their digests.
    """
    now = leaf_digests(docs).select(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), F.col("leaf").alias("_now"))
    same = manifest["doc_id"].eqNullSafe(now["_id"]) & (manifest["copy"] == now["_copy"])
    both = manifest.join(now, same, "full_outer").withColumn("folded_root", fold(F.col("_now"), F.col("steps")))
    return both.select(
        F.coalesce("doc_id", "_id").alias("doc_id"), F.coalesce("copy", "_copy").alias("copy"), "leaf", "subroot", "root", "steps",
        "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
