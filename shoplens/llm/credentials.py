"""Finding leaked credentials, including ones whose parts stand apart.

A password assignment, an access key id or a long hexadecimal key is reported
wherever it stands. A login name, an opaque token or a service address alone
says little, so these weak parts are reported only when the parts that complete
a credential stand within the same scope (``SCOPE`` characters).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import let, read_table

#: Parts of one credential start at most this many characters apart.
SCOPE = 200


@dataclass(frozen=True)
class Part:
    """A kind of credential part. ``pattern`` has two groups, the lead-in and the value.

    ``needs`` names the roles that must stand in scope; without any, the part
    is reported on its own. Every match contains one of ``hints`` in lower case
    (without hints: an unbroken run of ``LONG_RUN``); other texts are not searched.
    """

    kind: str
    role: str
    pattern: str
    min_value: int = 1
    needs: tuple[str, ...] = ()
    hints: tuple[str, ...] = ()


LONG_RUN = "[A-Za-z0-9+/]{24}"
PARTS = (
    Part("assign", "secret", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6, hints=("passw", "secret", "token", "api")),
    Part("access", "identity", r"()(AKIA[A-Z0-9]+)", 20, hints=("akia",)),
    Part("hex", "secret", r"()([0-9a-f]{24,})", 24),
    Part("login", "identity", r"""((?i:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9_.@+-]+)""", 3, ("secret",), ("user", "login", "account", "client")),
    Part("opaque", "secret", r"()(?<![A-Za-z0-9+/])((?=[A-Za-z+/]*[0-9])(?=[0-9a-z+/]*[A-Z])(?=[0-9A-Z+/]*[a-z])[A-Za-z0-9+/]{32,})", 32, ("identity",)),
    Part("endpoint", "endpoint", r"""()((?:https?|ftp|ssh|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\s"'<>]+)""", 8, ("identity", "secret"), ("://",)),
)
BASE_KINDS = ("assign", "access", "hex")
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, rank: int, part: Part) -> Column:
    """Leftmost, non-overlapping matches of one kind as (start, rank, end, kind), in code points.

    Matches are fenced with control characters and the text is split at the
    fences, so positions are sums of piece lengths. Control characters already
    in the text are replaced by another one first, which no pattern matches.
    """
    start_mark, value_mark = "\x01", "\x02"
    fenced = F.regexp_replace(
        F.when(text.contains(start_mark) | text.contains(value_mark), F.translate(text, start_mark + value_mark, "\x03\x03")).otherwise(text),
        part.pattern,
        f"{start_mark}$1{value_mark}$2{value_mark}",
    )

    def located(pieces: Column) -> Column:
        def step(acc: Column, piece: Column) -> Column:
            def place(p: Column) -> Column:
                start, value = acc["at"], F.length(F.get(p, F.lit(1)))
                end = start + F.length(F.get(p, F.lit(0))) + value
                span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(part.kind).alias("kind"))
                return F.struct(
                    (end + F.length(F.get(p, F.lit(2)))).alias("at"),
                    F.when(value >= part.min_value, F.concat(acc["spans"], F.array(span)))
                    .otherwise(acc["spans"]).cast(_SPAN).alias("spans"),
                )

            return let(F.split(piece, value_mark), place)

        first = F.struct(F.length(F.get(pieces, F.lit(0))).alias("at"), F.array().cast(_SPAN).alias("spans"))
        return F.aggregate(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), first, step)["spans"]

    return let(F.split(fenced, start_mark), lambda p: F.when(F.size(p) > 1, located(p)).otherwise(F.array().cast(_SPAN)))


def _with_parts(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``alone`` (reported parts) and ``weak`` (parts that need others)."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])

    def scan(t: Column) -> Column:
        def found(part: Part, rank: int) -> Column:
            likely = reduce(or_, [t["lower"].contains(h) for h in part.hints]) if part.hints else t["long_run"]
            return F.when(likely, _spans(t["text"], rank, part)).otherwise(F.array().cast(_SPAN))

        alone = [found(p, i) for i, p in enumerate(PARTS) if not p.needs]
        weak = [found(p, i) for i, p in enumerate(PARTS) if p.needs]
        return F.struct(F.concat(*alone).alias("alone"), F.concat(*weak).alias("weak"))

    text = F.coalesce(F.col("text"), F.lit(""))
    prepared = F.struct(text.alias("text"), F.lower(text).alias("lower"), text.rlike(LONG_RUN).alias("long_run"))
    return docs.select(row.alias("row"), F.explode(F.array(let(prepared, scan))).alias("p")).select("row", "p.alone", "p.weak")


def _linked(parts: DataFrame) -> DataFrame:
    """``key`` and ``linked``: the weak parts of each text whose complements stand in scope.

    An interval join: starts are cut into cells of ``SCOPE`` characters, the
    first and last start per role and cell are kept, and a weak part looks at
    its own cell and the two beside it. Each part meets three rows per role
    however many parts a text holds.
    """
    spans = parts.select("key", F.explode(F.concat("alone", "weak")).alias("s")).select("key", "s.*")
    role = F.element_at(F.create_map(*[x for p in PARTS for x in (F.lit(p.kind), F.lit(p.role))]), F.col("kind"))
    needs = F.element_at(
        F.create_map(*[x for p in PARTS for x in (F.lit(p.kind), F.array(*map(F.lit, p.needs)).cast("array<string>"))]), F.col("kind")
    )
    cell = F.floor(F.col("start") / SCOPE)
    there = spans.groupBy("key", role.alias("role"), cell.alias("cell")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    seeking = (
        spans.where(F.size(needs) > 0).distinct()
        .select("*", F.size(needs).alias("n_needs"), F.explode(needs).alias("role"))
        .select("*", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    )
    near = (F.col("last") >= F.col("start") - SCOPE) & (F.col("first") <= F.col("start") + SCOPE)
    return (
        seeking.join(there, ["key", "role", "cell"]).where(near)
        .groupBy("key", "start", "rank", "end", "kind", "n_needs").agg(F.count_distinct("role").alias("n_found"))
        .where("n_found = n_needs")
        .groupBy("key").agg(F.collect_list(F.struct("start", "rank", "end", "kind")).alias("linked"))
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) and ``spans``, the reported parts by start, then kind.

    One row per row of ``docs``. Null and empty texts have no spans. Repeated
    rows get the same spans. Only texts with weak parts take part in the join;
    they are matched by id and text digest, so null and repeated ids are safe.
    """
    parts = _with_parts(docs)
    plain = parts.where(F.size("weak") == 0).select("row", F.sort_array("alone").alias("spans"))
    key = F.struct(F.coalesce(F.col("row")["doc_id"].cast("string"), F.lit("")), F.sha2(F.col("row")["text"], 256))
    some = parts.where(F.size("weak") > 0).withColumn("key", key)
    joined = some.join(_linked(some.select("key", "alone", "weak")), "key", "left")
    none = F.array().cast(_SPAN)
    return plain.unionByName(joined.select("row", F.sort_array(F.concat("alone", F.coalesce("linked", none))).alias("spans")))


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span replaced by ``mask``; overlapping spans become one mask.

    ``n_chars``, if there is one, is set to the new length. Rows without
    secrets come back unchanged.
    """

    def clean(text: Column, spans: Column) -> Column:
        def step(acc: Column, s: Column) -> Column:
            fresh = F.concat(acc["out"], F.array(F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0))), F.lit(mask)))
            return F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"),
                F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"),
            )

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
        return let(F.aggregate(spans, start, step), lambda a: F.concat(F.array_join(a["out"], ""), F.substring(text, a["at"] + 1, F.length(text))))

    text, found = F.col("row")["text"], F.size("spans") > 0
    out = find_secrets(docs).select("row", F.when(found, clean(text, F.col("spans"))).otherwise(text).alias("clean"), found.alias("found"))
    new = {"text": F.col("clean"), "n_chars": F.when(F.col("found"), F.length("clean")).otherwise(F.col("row")["n_chars"]).cast("long") if "n_chars" in docs.columns else None}
    return out.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many secrets of each kind it holds and where every span lies."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"),
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
