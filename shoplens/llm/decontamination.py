"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names inside sentences and units after numbers
turn into typed slots. A question leaks into a document when most of its
five-token template windows occur there and its slots were filled consistently
(the same value of the question always became the same value of the document).

A capitalised word that opens a sentence may be a name or not. Texts are therefore
read twice, once with such words as plain words and once as names, and a question
leaks when either reading of it does.

Questions that are too short for such windows, or have too few plain words in each,
leak where their whole sequence of words and numbers occurs unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import let, read_table
from shoplens.workspace import fresh_dir

WINDOW = 5
#: A window tells something only with this many plain words.
PLAIN_WORDS = 3
#: Share of a question's windows that must occur.
MIN_COVERAGE = 0.75

#: Units of measure and currencies that may follow a number.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "ton", "tons", "ounce", "ounces", "pound", "pounds",
    "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "percent", "degrees", "dollar", "dollars", "euro", "euros", "cent", "cents", "mph", "kmh", "kwh", "watt", "watts", "volt", "volts",
)
NUMBER, NAME, UNIT = "#number", "#name", "#unit"
_NAME_MARK, _OPENING_MARK = "\x01", "\x02"
# Patterns below begin with what rules out most positions at once.
_NAME_IN_SENTENCE = r"(?=\p{Lu})(?<=[\p{Ll},;]\x20)(\p{Lu}[\p{Ll}\p{M}]+)(?!\p{L})"
#: Words that often open a sentence and are no names.
_OPENERS = (
    "The|An|This|That|These|Those|There|Here|He|She|It|We|You|They|His|Her|Its|Our|Your|Their|My|"
    "What|Which|Who|Whom|Whose|When|Where|Why|How|If|As|At|By|For|From|In|Into|Of|On|To|With|Without|"
    "After|Before|During|While|Since|Until|Because|Although|And|But|Or|So|Then|Thus|Each|Every|All|Both|Some|Any|No|Not|"
    "Is|Are|Was|Were|Do|Does|Did|Has|Have|Had|Can|Could|Would|Should|Must"
)
_OPENING_NAME = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}{_NAME_MARK}])(?!(?:{_OPENERS})(?!\p{{L}}))(\p{{Lu}}[\p{{Ll}}\p{{M}}]+)(?!\p{{L}})"
#: A letter of a script that puts no spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese), with its marks.
_UNSPACED = r"(?=[^\x00-\u0DFF])[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}](?<=\p{L})\p{M}*"
_TOKEN = f"[{_NAME_MARK}{_OPENING_MARK}]?" + r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+)*"


def tokens_of(text: Column) -> Column:
    """Words and numbers of a non-null text in order; names, and words that may be names, carry a mark in front.

    Where a script puts no spaces between words, each letter is a word.
    """
    marked = F.regexp_replace(F.regexp_replace(text, _NAME_IN_SENTENCE, f"{_NAME_MARK}$1"), _OPENING_NAME, f"{_OPENING_MARK}$1")
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(marked, f"({_UNSPACED})", " $1 ")).otherwise(marked)
    return F.regexp_extract_all(spaced, F.lit(f"({_TOKEN})"), F.lit(1))


def _word(token: Column) -> Column:
    """A token in lower case, without its mark."""
    return F.lower(F.translate(token, _NAME_MARK + _OPENING_MARK, ""))


def template_of(tokens: Column) -> Column:
    """One template token per token: the word in lower case, or the type of its slot."""
    is_number = lambda t: (t >= "0") & (t < ":")

    def slot(token: Column, i: Column) -> Column:
        word = F.lower(F.ltrim(token, F.lit(_OPENING_MARK)))
        after_number = (i > 0) & F.coalesce(is_number(F.get(tokens, F.greatest(i - 1, F.lit(0)))), F.lit(False))
        return (
            F.when(is_number(token), NUMBER).when(token.startswith(_NAME_MARK), NAME)
            .when(word.isin(*UNITS) & after_number, UNIT).otherwise(word)
        )

    return F.transform(tokens, slot)


def _with_opening_names(tokens: Column, template: Column) -> Column:
    """The template in which words that may be names are names."""
    return F.zip_with(tokens, template, lambda token, t: F.when(token.startswith(_OPENING_MARK), NAME).otherwise(t))


def _windows(template: Column) -> Column:
    """A 64-bit hash per window of ``WINDOW`` template tokens, by position."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(template) - WINDOW), lambda i: F.xxhash64(*[F.get(template, i + k) for k in range(WINDOW)])
    )
    return F.when(F.size(template) < WINDOW, F.array().cast("array<bigint>")).otherwise(hashes)


def _tokenised(rows: DataFrame, *ids: str) -> DataFrame:
    """The ``tokens`` of each text and its ``readings``, one or two different templates."""

    def read(tokens: Column) -> Column:
        readings = let(template_of(tokens), lambda t: F.array_distinct(F.array(t, _with_opening_names(tokens, t))))
        return F.struct(tokens.alias("tokens"), readings.alias("readings"))

    made = let(tokens_of(F.coalesce("text", F.lit(""))), read)
    return rows.select(*ids, F.explode(F.array(made)).alias("m")).select(*ids, "m.tokens", "m.readings")


def _text_key() -> Column:
    """Tells documents apart, whatever their ids: equal ids with equal texts are one document."""
    return F.xxhash64("doc_id", "text")


def _placed(rows: DataFrame, *ids: str) -> DataFrame:
    """One row per reading and window: its position and hash, and the tokens and template inside."""
    rows = rows.select(*ids, "tokens", F.posexplode("readings").alias("reading", "template"))
    at = F.posexplode(_windows(F.col("template"))).alias("at", "window")
    part = lambda c: F.slice(c, F.col("at") + 1, F.lit(WINDOW)).alias(c)
    # Texts here are only those of candidates, so carrying short slices is cheap.
    return rows.select(*ids, "reading", "tokens", "template", at).select(*ids, "reading", "at", "window", part("tokens"), part("template"))


def _runs(words: Column, n: int) -> Column:
    """A 64-bit hash per run of ``n`` words."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.xxhash64(F.slice(words, i, n)))
    return F.when(F.size(words) < n, F.array().cast("array<bigint>")).otherwise(hashes)


def _whole_leaks(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Pairs of document and question whose whole sequence of ``words`` occurs there; each counts as one window.

    The first words of a question lead to documents, and the rest is compared there.
    """
    spark = docs.sparkSession
    line = lambda words: F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    head = F.slice("words", 1, WINDOW)
    heads_dir = fresh_dir(spark, "benchmark-heads")
    asked.select("item_id", line("words").alias("asked"), F.size(head).alias("n"), F.xxhash64(head).alias("head")).distinct().write.parquet(heads_dir)
    heads = spark.read.parquet(heads_dir)
    lengths = [r.n for r in heads.select("n").distinct().collect()]  # at most WINDOW of them

    words = F.transform("tokens", _word)
    runs = let(words, lambda w: F.array_distinct(F.concat(*[_runs(w, n) for n in lengths])))
    pairs_dir = fresh_dir(spark, "benchmark-pairs")
    in_docs = _tokenised(docs, "doc_key").select("doc_key", F.explode(runs).alias("head"))
    in_docs.join(heads, "head").select("doc_key", "item_id", "asked").distinct().write.parquet(pairs_dir)
    pairs = spark.read.parquet(pairs_dir)
    texts = docs.join(pairs.select("doc_key").distinct(), "doc_key", "left_semi").dropDuplicates(["doc_key"])
    lines = _tokenised(texts, "doc_key", "doc_id").select("doc_key", "doc_id", line(words).alias("line"))
    found = lines.join(pairs, "doc_key").where(F.col("line").contains(F.col("asked"))).select("doc_key", "doc_id", "item_id").distinct()
    return found.selectExpr("*", "0 AS reading", "1L AS n_windows", "1L AS n_found", "0L AS n_changed")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of document and question that leaked into it.

    Returns ``doc_key`` (see ``_text_key``), ``doc_id``, ``item_id``, ``n_windows`` of the
    question, ``n_found`` and ``n_changed`` (slot values that differ), by the reading
    of the question of which the greatest share was found. Repeated rows count
    once. Questions without a window of ``PLAIN_WORDS`` plain words count as one window, their
    whole text; one of a single word leaks into every document with that word. Texts without
    words and numbers never match.
    """
    spark = docs.sparkSession
    # Stored first, so that Spark knows its size: small ones are broadcast, large ones are joined by a shuffle.
    items_dir = fresh_dir(spark, "benchmark-windows")
    rows = benchmark.select("item_id", "text").dropDuplicates().withColumn("item_key", F.xxhash64("item_id", "text"))
    items = _tokenised(rows, "item_id", "item_key")
    plain = F.size(F.filter("template", lambda t: ~t.startswith("#")))
    _placed(items, "item_id", "item_key").where(plain >= PLAIN_WORDS).write.parquet(items_dir)
    item_windows = spark.read.parquet(items_dir)
    per_item = item_windows.groupBy("item_id", "reading").agg(F.count_distinct("window").alias("n_windows"))

    keyed = docs.select(_text_key().alias("doc_key"), "doc_id", "text")
    in_doc = F.array_distinct(F.flatten(F.transform("readings", _windows)))
    windows = _tokenised(keyed, "doc_key").select("doc_key", F.explode(in_doc).alias("window"))
    candidates_dir = fresh_dir(spark, "benchmark-candidates")
    (
        windows.join(item_windows.select("item_id", "reading", "window").distinct(), "window")
        .groupBy("doc_key", "item_id", "reading").agg(F.count_distinct("window").alias("n"))
        .join(per_item, ["item_id", "reading"]).where(F.col("n") >= min_coverage * F.col("n_windows"))
        .select("doc_key", "item_id", "reading", "n_windows").write.parquet(candidates_dir)
    )
    candidates = spark.read.parquet(candidates_dir)

    texts = keyed.join(candidates.select("doc_key").distinct(), "doc_key", "left_semi").dropDuplicates(["doc_key"])
    # Most windows of a text are in no question, so they go before the rest is sorted. No semi join: Spark would
    # move it ahead of the short slices, where each window still carries the whole text.
    placed = _placed(_tokenised(texts, "doc_key", "doc_id"), "doc_key", "doc_id").drop("reading")
    placed = placed.join(item_windows.select("window").distinct(), "window").dropDuplicates(["doc_key", "at", "window"])
    found = placed.join(candidates, "doc_key")
    asked = item_windows.select("item_id", "reading", "window", F.col("at").alias("item_at"), F.col("tokens").alias("asked"))
    aligned = found.join(asked, ["item_id", "reading", "window"]).withColumn("shift", F.col("at") - F.col("item_at"))
    ids = ["doc_key", "doc_id", "item_id", "reading", "n_windows"]
    slots = F.filter(F.arrays_zip("template", "tokens", "asked"), lambda s: s["template"].startswith("#"))
    # The windows of one copy share a shift; each copy is judged by its own slots.
    filled = aligned.select(*ids, "shift", "window", F.explode_outer(slots).alias("s"))
    consistent = (
        filled.groupBy(*ids, "shift", _word(F.col("s.asked")).alias("value"))
        .agg(F.count_distinct(_word(F.col("s.tokens"))).alias("n_values"), F.max((_word(F.col("s.asked")) != _word(F.col("s.tokens"))).cast("int")).alias("changed"))
        .groupBy(*ids, "shift").agg(F.max("n_values").alias("most"), F.coalesce(F.sum("changed"), F.lit(0)).alias("changed")).where("most <= 1")
    )
    leaks = (
        aligned.join(consistent.select("doc_key", "item_id", "reading", "shift", "changed"), ["doc_key", "item_id", "reading", "shift"])
        .groupBy(*ids).agg(F.count_distinct("window").alias("n_found"), F.min("changed").alias("n_changed"))
        .where(F.col("n_found") >= min_coverage * F.col("n_windows"))
    )
    without_window = items.join(item_windows.select("item_key").distinct(), "item_key", "left_anti")
    asked_whole = without_window.where(F.size("tokens") > 0).select("item_id", F.transform("tokens", _word).alias("words"))
    if not asked_whole.isEmpty():
        leaks = leaks.unionByName(_whole_leaks(keyed, asked_whole))
    counts = F.struct("n_windows", "n_found", "n_changed")
    best = F.max_by(counts, F.struct(F.col("n_found") / F.col("n_windows"), -F.col("reading")))
    return leaks.groupBy("doc_key", "doc_id", "item_id").agg(best.alias("best")).select("doc_key", "doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` into which no question leaked, with all their columns."""
    leaks = benchmark_leaks(docs, benchmark).select("doc_key").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("row"), _text_key().alias("doc_key")).join(leaks, "doc_key", "left_anti").select("row.*")


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark question found in a document, and how much of it was found."""
    leaks = benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "n_windows", "n_found", "n_changed")
