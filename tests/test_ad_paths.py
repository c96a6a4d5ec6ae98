"""Frequent paths against counting every path of every visit; abuse at equal moments."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from shoplens.plans import ad_paths, click_abuse

CLICKS = "ts long, province string, city string, user string, ad string"


def test_paths_equal_counting_all_of_them(spark):
    rng = random.Random(6)
    rows = []
    for user in range(30):  # made-up visits, some clicks within one millisecond, some after a long break
        ts = 0
        for _ in range(rng.randint(1, 9)):
            ts += rng.choice([0, 5, 1_800_000, 1_800_001])
            rows.append((ts, "1", "1", f"u{user}", rng.choice("abc")))
    visits = []
    for user in range(30):
        last = None
        for ts, ad in sorted({(r[0], r[4]) for r in rows if r[3] == f"u{user}"}):
            if last is None or ts - last > 1_800_000:
                visits.append([])
            visits[-1].append((ts, ad))
            last = ts
    counts = Counter()
    for visit in visits:
        counts.update({tuple(ad for _, ad in c) for n in range(2, 10) for c in combinations(visit, n) if all(a[0] < b[0] for a, b in zip(c, c[1:]))})
    least = -(-len(visits) // 20)
    want = {path: n for path, n in counts.items() if n >= least}
    sequences = ad_paths.visit_sequences(spark.createDataFrame(rows + rows, CLICKS)).cache()
    assert sequences.count() == len(visits)
    assert {tuple(r.path): r.sessions for r in ad_paths.frequent_paths(sequences, "0.05").collect()} == want
    assert max(map(len, want)) > 2
    assert ad_paths.frequent_paths(sequences.limit(0)).count() == 0


def test_only_counts_of_paths_are_shuffled(spark):
    visits = [[["a"], ["b"], ["a"]]] * 3 + [[["a", "b"]]] * 2 + [[["a"]]] * 4 + [[]]  # made-up visits, most of a single moment
    sequences = spark.createDataFrame([(v,) for v in visits], "sequence array<array<string>>").cache()
    paths = ad_paths.frequent_paths(sequences, "0.3")
    assert {tuple(r.path): r.sessions for r in paths.collect()} == {("a", "b"): 3, ("b", "a"): 3, ("a", "a"): 3, ("a", "b", "a"): 3}
    assert "ShuffledRDD" not in paths._jdf.queryExecution().toRdd().toDebugString()
    assert ad_paths.frequent_paths(sequences, "0.31").count() == 0


def test_clicks_at_the_moment_of_barring_still_count(spark):
    day = 86_400_000
    rows = [(k, "u", "a") for k in (1, 2, 3, 3, 4)] + [(3, "u", "b"), (day + 1, "u", "b"), (9, "v", "a"), (day, "v", "a"), (day + 1, "v", "a")]
    clicks = spark.createDataFrame([(ts, "1", "1", user, ad) for ts, user, ad in rows], CLICKS)
    barred = click_abuse.barred_users(clicks, limit=2)
    assert [tuple(r) for r in barred.collect()] == [("u", 3)]
    got = {(r.day.day, r.ad): (r.accepted, r.refused) for r in click_abuse.chargeable_clicks(clicks, barred).collect()}
    assert got == {(1, "a"): (5, 1), (1, "b"): (1, 0), (2, "a"): (2, 0), (2, "b"): (0, 1)}
