"""Best word paths against trying every cut."""

from __future__ import annotations

import math
import random
from fractions import Fraction

from shoplens.plans import word_paths


def _every_cut(run, words, total):
    """The best of all cuts, with exact products."""
    if not run:
        return Fraction(1), (), []
    cuts = []
    for size in range(1, len(run) + 1):
        freq = words.get(run[:size], 1 if size == 1 else 0)
        if freq:
            product, sizes, rest = _every_cut(run[size:], words, total)
            cuts.append((Fraction(freq, total) * product, (size, *sizes), [run[:size], *rest]))
    return max(cuts)


def _dictionary(rng, letters="一丁七万", high=6):
    words = {"".join(rng.choices(letters, k=rng.randint(1, 4))): rng.choice([1, 2, 3, 4, high]) for _ in range(14)}
    return words, sum(words.values())


def test_paths_are_the_best_of_all_cuts():
    rng = random.Random(2)
    for _ in range(300):
        words, total = _dictionary(rng)
        run = "".join(rng.choices("一丁七万", k=rng.randint(1, 8)))
        found = {(k, n): words[run[k : k + n]] for k in range(len(run)) for n in range(1, 5) if len(run[k : k + n]) == n and run[k : k + n] in words}
        product, _, want = _every_cut(run, words, total)
        cut, log_prob = word_paths.best_path(run, found, total)
        assert cut == want and math.isclose(log_prob, math.log(product), abs_tol=1e-9)


def test_lines_are_cut_in_order(spark):
    words = {"一丁": 50, "丁七": 60, "七": 9, "一丁七": 0, "万万万": 5}
    lines = [f"{w} {n}" for w, n in words.items()] + ["七万", "万 x", "", None]
    files = spark.createDataFrame([("han-words.txt", k, line) for k, line in enumerate(lines)] * 2 + [("other", 1, "七 100")], "file_name string, line_no bigint, line string")
    dictionary = word_paths.read_dictionary(files)
    assert {tuple(r) for r in dictionary.collect()} == {("一丁", 50), ("丁七", 60), ("七", 9), ("万万万", 5)}
    text = ["ab, 一丁七。x\t万万万万 12", "no Han", None, "", "龥"]
    feed = spark.createDataFrame([("f", k, line) for k, line in enumerate(text)] * 2, "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in word_paths.segment_lines(feed, dictionary).collect()}
    assert {k: r.words for k, r in got.items()} == {0: ["ab,", "一丁", "七", "。x", "万万万", "万", "12"], 4: ["龥"]}
    assert math.isclose(got[0].log_prob, math.log(50 * 9 * 5 / 124**4))


def test_without_a_dictionary_characters_stay_single(spark):
    feed = spark.createDataFrame([("f", 1, "一丁")], "file_name string, line_no bigint, line string")
    nothing = spark.createDataFrame([], "word string, freq bigint")
    assert [tuple(r) for r in word_paths.segment_lines(feed, nothing).collect()] == [("f", 1, ["一", "丁"], 0.0)]


def test_joined_words_give_the_line(spark, sf001):
    rows = word_paths.segment_by_frequency(spark, sf001).collect()
    lines = {(r.file_name, r.line_no): r.line for r in spark.read.parquet(f"{sf001}/text_lines.parquet").collect()}
    assert rows and all("".join(r.words) == "".join(lines[r.file_name, r.line_no].split()) for r in rows)
