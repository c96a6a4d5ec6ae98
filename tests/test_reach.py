"""Users reached in every period, against counting them one by one."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from shoplens.plans import reach

START = date(2024, 3, 1)


def _clicks(n_users, seed=3):
    """Made-up clicks of two ads over six days, of which five are asked for."""
    rng = random.Random(seed)
    at = lambda day: int(datetime(2024, 3, 1, rng.randrange(24), tzinfo=timezone.utc).timestamp() * 1000) + 86_400_000 * day
    return [(at(rng.randrange(-1, 6)), f"u{rng.randrange(n_users)}", rng.choice("ab")) for _ in range(n_users * 3)]


def test_every_period_is_answered_within_five_percent(spark, scratch):
    rows = _clicks(3000)
    users = {}
    for ts, user, ad in rows:
        users.setdefault((ad, ts // 86_400_000 - 19783), set()).add(user)
    want = {}
    for ad in "ab":
        for first in range(5):
            for last in range(first, 5):
                found = set().union(*(users.get((ad, day), set()) for day in range(first, last + 1)))
                want[ad, START + timedelta(first), START + timedelta(last)] = len(found)
    spark.createDataFrame([(f"{ts} 1 1 {user[1:]} {'ab'.index(ad)}",) for ts, user, ad in rows] * 2, "line string").write.parquet(f"{scratch}/ad_click_lines.parquet")
    end = START + timedelta(4)
    got = {("ab"[int(r.ad)], r.first_day, r.last_day): r.users for r in reach.ad_reach_any_period(spark, scratch, f"{scratch}/out", START, end).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] / want[k] - 1) for k in want) == spark.read.parquet(f"{scratch}/out/error").first()[0] < 0.05
    days = reach.daily_clicks(spark.createDataFrame(rows, "ts long, user string, ad string"), START, end)
    assert {tuple(r)[:3]: r.exact for r in reach.exact_reach(days, START, end).collect()} == want


def test_an_ad_without_clicks_in_a_period_has_no_row(spark):
    days = spark.createDataFrame([("a", START, "u"), ("a", START + timedelta(2), "u")], "ad string, day date, user string")
    got = {tuple(r)[1:] for r in reach.reach(reach.daily_sketches(days), START, START + timedelta(2)).collect()}
    day = lambda k: START + timedelta(k)
    assert got == {(day(0), day(0), 1.0), (day(0), day(1), 1.0), (day(0), day(2), 1.0), (day(1), day(2), 1.0), (day(2), day(2), 1.0)}
