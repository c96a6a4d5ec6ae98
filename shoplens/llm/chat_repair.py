"""Finding what is wrong with conversations and mending it with the cheapest edits.

A mended conversation is empty or alternates between user and assistant, ends
with the assistant and may begin with one system turn. Each turn is kept
(``K``, free), given another role (``R``, 1) or deleted (``D``, 2); an empty turn
can be inserted anywhere (``I``, 5). Blank and repeated turns must go, and a
truncated one that stays costs 5 more. Of equally cheap edits, those whose letters
come first in the alphabet win.

Every turn is one letter for its role and fault. Conversations share their letter
sequences, so frequent neighbours are replaced by a new symbol, round by round.
Each symbol has one transfer matrix: the cheapest way from every state of the role
pattern to every other, and through which state in between it leads. Matrices are
built once from those of the two parts, and every conversation is solved over the
few symbols that are left of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.numbering import number_in_order
from shoplens.workspace import fresh_dir, ship_package

SPACE = r"\x20\x09-\x0D"
#: Letters of turns by role (system, user, assistant, other), four for each fault: none, truncated, blank, duplicate.
LETTERS = "suaoSUAO01234567"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: Where a role leads from the start (0), after the system (1), the user (2) and the assistant (3).
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: Turns to insert at the end, from each state.
MISSING = {0: "", 1: "II", 2: "I", 3: ""}
STATES, FAR = range(4), 1 << 60
#: Turns whose letters are gathered in one row.
PART = 4096
RULES_PER_ROUND, ROUNDS = 16, 6


def _letter_cells(letter: str) -> list[list[tuple[int, str]]]:
    """Cost and edits of one turn from each state to each, with insertions before it."""
    kind, role = divmod(LETTERS.index(letter), 4)
    moves = {k: [(DELETE, "D", k)] for k in STATES}
    if kind < 2:
        extra = TRUNCATED * kind
        for k in STATES:
            moves[k] += [(KEEP + extra, "K", NEXT[r][k]) for r in LETTERS[role] if k in NEXT.get(r, {})]
            moves[k] += [(REROLE + extra, "R", NEXT[r][k]) for r in "ua" if k in NEXT[r]]
    cells = [[(FAR, "")] * 4 for _ in STATES]
    for start in STATES:
        at, before = start, ""
        while len(before) < 3:
            for cost, edit, end in moves[at]:
                cells[start][end] = min(cells[start][end], (cost + INSERT * len(before), before + edit))
            at, before = (3 if at == 2 else 2), before + "I"
    return cells


def _joined(rows, right):
    """Best cells from the starts of ``rows`` through ``right``, and the state between.

    A cell is (cost, rank); ranks sort a matrix's cells like their edits. No edits
    of a symbol begin those of another cell, as each ends with a turn's letter, so
    comparing left ranks, then right ones, compares the whole edits.
    """
    best = [[min((row[k][0] + right[k][j][0], row[k][1], right[k][j][1], k) for k in STATES) for j in STATES] for row in rows]
    rank = {pair: n for n, pair in enumerate(sorted({cell[1:3] for row in best for cell in row}))}
    return [[(min(cell[0], FAR), rank[cell[1:3]]) for cell in row] for row in best], [[cell[3] for cell in row] for row in best]


class Solver:
    """Cheapest edits of letter sequences, by the rules ``(symbol, left, right)``."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.rules, self.parts = rules, {symbol: (left, right) for symbol, left, right in rules}
        self.edits = {letter: _letter_cells(letter) for letter in LETTERS}
        self.cells, self.between = {}, {}
        for letter, cells in self.edits.items():
            rank = {text: n for n, text in enumerate(sorted({text for row in cells for _, text in row}))}
            self.cells[letter] = [[(cost, rank[text]) for cost, text in row] for row in cells]
        for symbol, left, right in rules:
            self.cells[symbol], self.between[symbol] = _joined(self.cells[left], self.cells[right])
        self.solve = lru_cache(10_000)(self._solve)

    def _unfold(self, symbol: str, start: int, end: int) -> str:
        """The edits of one cell, from the cells it was made of."""
        out, todo = [], [(symbol, start, end)]
        while todo:
            symbol, start, end = todo.pop()
            if symbol in self.parts:
                (left, right), k = self.parts[symbol], self.between[symbol][start][end]
                todo += [(right, k, end), (left, start, k)]
            else:
                out.append(self.edits[symbol][start][end][1])
        return "".join(out)

    def _solve(self, sequence: str) -> tuple[int, str]:
        for symbol, left, right in self.rules:
            sequence = sequence.replace(left + right, symbol)
        row, path = [[(0, 0)] + [(FAR, 0)] * 3], []
        for symbol in sequence:
            row, between = _joined(row, self.cells[symbol])
            path.append(between[0])
        cost, _, tail, end = min((row[0][k][0] + INSERT * len(MISSING[k]), row[0][k][1], MISSING[k], k) for k in STATES)
        edits = [tail]
        for symbol, between in zip(reversed(sequence), reversed(path)):
            edits.append(self._unfold(symbol, between[end], end))
            end = between[end]
        return cost, "".join(reversed(edits))


def frequent_neighbours(sequences: DataFrame, rounds: int = ROUNDS, per_round: int = RULES_PER_ROUND) -> list[tuple[str, str, str]]:
    """At most ``rounds * per_round`` rules ``(symbol, left, right)`` from ``sequence, n``, the most frequent pairs first."""
    rules, rest = [], F.col("sequence")
    for _ in range(rounds):
        pairs = sequences.select("n", F.explode(F.regexp_extract_all(rest, F.lit("(?s)(?=(..))"), F.lit(1))).alias("pair"))
        top = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").limit(per_round).collect()
        if not top:
            break
        for row in top:
            symbol = chr(0xE000 + len(rules))  # of the characters that Unicode leaves to private use
            rules.append((symbol, *row.pair))
            rest = F.replace(rest, F.lit(row.pair), F.lit(symbol))
    return rules


def _ordered(turns: DataFrame) -> DataFrame:
    """Null ids, roles and texts replaced, with the columns that fix the order of turns."""
    return turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("key", F.md5("text"))


def conversation_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, sequence`` of each conversation.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't
    follow each other. A turn counts for its first fault only. Turns go by number, null
    first; equal numbers by role, then by a digest of the text. A null role or
    text counts as empty, a null ``conv_id`` as a conversation of its own.
    """
    signs = _ordered(turns).select(
        "conv", "turn", "role", "key", (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("cut"),
    )
    placed = number_in_order(signs, ["turn", "role", "key"], "pos", ["conv"])
    firsts = placed.groupBy("conv", "role", "key").agg(F.min("pos").alias("pos")).select("conv", "pos", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 2).when(F.col("first").isNull(), 3).when(F.col("cut"), 1).otherwise(0)
    who = F.position(F.substring("role", 1, 1), F.lit("sua"))  # 0 for any other initial
    role = F.when((F.col("role") == "") | (who == 0), 4).otherwise(who)
    known = placed.join(firsts, ["conv", "pos"], "left").withColumn("fault", fault)
    known = known.withColumn("letter", F.substring(F.lit(LETTERS), F.col("fault") * 4 + role, F.lit(1)))
    in_order = lambda at, what: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(at, what))), lambda x: x[what]), "")
    of_fault = lambda n, name: F.count_if(F.col("fault") == n).alias(name)
    parts = known.groupBy("conv", F.expr(f"pos div {PART}").alias("part")).agg(
        in_order("pos", "letter").alias("letters"), of_fault(2, "blank"), of_fault(3, "duplicate"), of_fault(1, "truncated")
    )
    whole = parts.groupBy("conv").agg(in_order("part", "letters").alias("sequence"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    spans = signs.groupBy("conv").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    roles = F.translate("sequence", LETTERS[4:], LETTERS[:4] * 3)
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return whole.join(spans, "conv").select(
        F.col("conv").try_cast("bigint").alias("conv_id"), F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated",
        (F.length("sequence") - 1 - legal).cast("bigint").alias("illegal"), "sequence",
    )


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """``faults`` with ``cost`` and ``audit``, the letters of the cheapest edits in order."""
    ship_package(faults.sparkSession)
    rules = frequent_neighbours(faults.groupBy("sequence").agg(F.count(F.lit(1)).alias("n")))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        solver = Solver(rules)
        for rows in batches:
            found = [solver.solve(sequence) for sequence in rows["sequence"]]
            yield rows.assign(cost=[cost for cost, _ in found], audit=[audit for _, audit in found])

    schema = ", ".join(f"{c} {t}" for c, t in faults.dtypes)
    return faults.mapInPandas(solve, f"{schema}, cost bigint, audit string")


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mended turns from sorted rows, each conversation's audit before its turns."""
    audit, at, tail, n, last = "", 0, 0, 0, ""
    for rows in batches:
        out = []

        def put(conv, role, text, edit):
            nonlocal n, last
            out.append((conv, n, role, text, edit))
            n, last = n + 1, role[:1]

        due = lambda: "assistant" if last == "u" else "user"
        for conv, role, text, own in zip(rows["conv"], rows["role"], rows["text"], rows["audit"]):
            if own is not None:
                audit, at, tail, n, last = own, 0, len(own.rstrip("I")), 0, ""
                continue
            while audit[at] == "I":
                put(conv, due(), "", "I")
                at += 1
            if audit[at] != "D":
                put(conv, role if audit[at] == "K" else due(), text, audit[at])
            at += 1
            while at >= tail and at < len(audit):
                put(conv, due(), "", "I")
                at += 1
        yield pd.DataFrame(out, columns=["conv", "at", "role", "text", "edit"])


def mend(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv, at, role, text, edit``: the mended turns, those of a conversation in order in one partition."""
    ship_package(turns.sparkSession)
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = edits.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), "audit")
    both = rows.unionByName(audits, allowMissingColumns=True).repartition("conv")
    ordered = both.sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "key").select("conv", "role", "text", "audit")
    return ordered.mapInPandas(_apply, "conv string, at bigint, role string, text string, edit string")


def _saved_edits(turns: DataFrame) -> DataFrame:
    spark = turns.sparkSession
    folders = [fresh_dir(spark, f"conversation-{what}") for what in ("faults", "edits")]
    conversation_faults(turns).write.parquet(folders[0])
    cheapest_edits(spark.read.parquet(folders[0])).write.parquet(folders[1])
    return spark.read.parquet(folders[1])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, edit`` of the mended conversations, numbered from 0.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored, and
    ``conversation_faults`` says how nulls and ties are treated. Conversations of
    which nothing is left have no rows.
    """
    return mend(turns, _saved_edits(turns)).select(F.col("conv").try_cast("bigint").alias("conv_id"), F.col("at").alias("turn"), "role", "text", "edit")


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last, said = None, None
    for rows in batches:
        out = []
        for conv, role, text in zip(rows["conv"], rows["role"], rows["text"]):
            line = f"{role}:{text}"
            if conv == last:
                said.update(f"\n{line}".encode())
                continue
            if last is not None:
                out.append((last, said.hexdigest()))
            last, said = conv, sha256(line.encode())
        yield pd.DataFrame(out, columns=["conv", "repaired_sha256"])
    if last is not None:
        yield pd.DataFrame([(last, said.hexdigest())], columns=["conv", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cost and audit of each conversation, and the digest of its mended turns.

    ``repaired_sha256`` covers a line ``role:text`` for each mended turn.
    """
    edits = _saved_edits(turns)
    digests = mend(turns, edits).mapInPandas(_digest, "conv string, repaired_sha256 string")
    conv = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    return edits.withColumn("conv", conv).join(digests, "conv", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
