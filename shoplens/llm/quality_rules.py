"""Quality rules kept as a ledger of failure bits.

Each rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so a policy (a named, versioned set of rules) is
applied later with one bitwise test, and the effect of leaving a rule out is
counted without reading any text again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import SPACE_CHARS, let, read_table, words_of

SYMBOLS = "#*$%&|<>"
ASCII_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for a document that breaks the rule. Bits never change their meaning."""

    bit: int
    name: str
    fails: Callable[[], Column]


RULES = (
    Rule(0, "too_few_words", lambda: F.col("n_words") < 50),
    Rule(1, "repeated_words", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule(2, "many_symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    Rule(3, "repeated_lines", lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines")),
    Rule(4, "mostly_capitals", lambda: 2 * F.col("n_capitals") > F.col("word_chars")),
    Rule(5, "many_exclamations", lambda: 5 * F.col("n_exclamations") > F.col("n_words")),
    Rule(6, "very_short_words", lambda: F.col("word_chars") < 2 * F.col("n_words")),
)
BASE_RULES = ("too_few_words", "repeated_words")

#: Versioned policies: a document is kept if it breaks none of the policy's rules.
POLICIES = {
    "base-1": BASE_RULES,
    "web-1": (*BASE_RULES, "many_symbols", "repeated_lines"),
    "web-2": tuple(r.name for r in RULES),
}
DEFAULT_POLICY = "web-2"


def rule_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    bits = {r.name: 1 << r.bit for r in RULES}
    return sum(bits[n] for n in set(names))


def _count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _repeated_word_count(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash. Equal windows meet by sorting, so a
    text of n words costs n log n whatever it repeats.
    """

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(p: Column) -> Column:
            same = lambda e, k: F.coalesce(F.get(p, k)["h"] == e["h"], F.lit(False))
            return F.transform(F.filter(p, lambda e, k: same(e, k + 1) | ((k > 0) & same(e, F.greatest(k - 1, F.lit(0))))), lambda e: e["i"])

        def width(starts: Column) -> Column:
            steps = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
            return F.aggregate(steps, F.lit(0), lambda total, s: total + s)

        return let(pairs, lambda p: let(F.sort_array(twins(p)), width))

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the measurements (long) and ``failures``, a bit per broken rule.

    Counts are over the whole text and in code points. A null, empty or blank
    text has zero everywhere and breaks only ``too_few_words``. Repeated rows
    are measured alike and all returned; other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def measure(t: Column) -> Column:
        def of_words(words: Column) -> list[Column]:
            return [
                F.size(words).cast("long").alias("n_words"),
                F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
                _repeated_word_count(words).cast("long").alias("n_repeat_words"),
            ]

        lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
        of_lines = let(lines, lambda a: F.struct(
            F.size(a).cast("long").alias("n_lines"),
            (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        ))
        return F.struct(
            let(words_of(t), lambda w: F.struct(*of_words(w))).alias("w"),
            of_lines.alias("l"),
            _count_chars(t, SYMBOLS).cast("long").alias("n_symbols"),
            _count_chars(t, ASCII_CAPITALS).cast("long").alias("n_capitals"),
            _count_chars(t, "!").cast("long").alias("n_exclamations"),
        )

    measured = docs.select("doc_id", F.explode(F.array(let(text, measure))).alias("m")).select(
        "doc_id", "m.w.n_words", "m.w.word_chars", "m.n_symbols", "m.l.n_dup_lines", "m.w.n_repeat_words",
        "m.l.n_lines", "m.n_capitals", "m.n_exclamations",
    )
    failures = F.lit(0).cast("long")
    for rule in RULES:
        failures = failures.bitwiseOR(F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failures", failures)


def breaks(policy: str) -> Column:
    """Whether a ledger row breaks a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) != 0


def ablation(ledger: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that the policy would keep without it.

    The ledger is first counted per distinct bit pattern, so the rest works on
    at most 2^rules rows.
    """
    mask = rule_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
        for r in RULES if r.name in POLICIES[policy]
    ]))
    n_if = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))
    return (
        patterns.select("bits", "n", per_rule.alias("r"))
        .groupBy("r.rule")
        .agg(
            n_if(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
            n_if(F.col("bits") == F.col("r.bit")).alias("n_kept_without"),
        )
    )


def keep_good(docs: DataFrame, policy: str = DEFAULT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with all their columns.

    The rules run on the row itself, so no join by ``doc_id`` is needed and
    repeated or null ids are safe.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    packed = docs.select(row.alias("doc_id"), F.col("text").alias("text"))
    return rule_ledger(packed).where(~breaks(policy)).select("doc_id.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule ledger of every document, with the verdict of the default policy."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    base = F.col("failures").bitwiseAND(F.lit(rule_mask(BASE_RULES)).cast("long")) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~breaks(DEFAULT_POLICY)).alias("kept"),
        "n_lines", "n_capitals", "n_exclamations", "failures", F.lit(DEFAULT_POLICY).alias("policy"),
    )
