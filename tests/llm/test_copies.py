"""Near copies and repeated passages against brute force; the quality model on held-out rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from shoplens.llm import passage_quality, shingle_join, suffix_dedup


def _groups(rows):
    """Every pair compared."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    lowest = {}
    for (doc_id, _), g in zip(rows, group):
        lowest[g] = min(lowest.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), lowest[g]) for (doc_id, _), s, g in zip(rows, sets, group))


def _near_copies():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    shared = [rng.choice(words) for _ in range(40)]
    rows = []
    for k in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(1, 80))] + (shared if k % 3 == 0 else [])
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy[: max(1, int(len(copy) * rng.uniform(0.7, 1.3)))])))
    return rows + [(9001, None), (9002, ""), (9003, " "), (9004, "a b"), (9005, "A  b"), (9006, "a b c")]


def test_groups_equal_comparing_every_pair(spark):
    rows = _near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, shingle_join.similar_groups(docs).collect())) == _groups(rows)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(5, text, 1), (3, text + " x", 2), (3, text + " x", 2), (8, "other text", 3), (9, None, 4)], "doc_id long, text string, component_id int")
    assert sorted(r.component_id for r in shingle_join.keep_one_of_each_group(docs).collect()) == [2, 3, 4]
    assert shingle_join.similar_groups(docs.limit(0)).count() == 0


def test_other_texts_with_the_same_id_stay(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (2, text + " x"), (2, "quite another text"), (2, ""), (2, None), (3, "quite another text"), (3, "")]
    kept = shingle_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, text), (2, ""), (2, "quite another text"), (3, "")]


def _without_repeats(rows, length=400):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((doc_id, len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_removed_bytes_equal_comparing_every_string(spark):
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    p = noise(900)
    texts = [
        noise(300) + p + noise(300), noise(10) + p[100:500] + noise(700), p[:399] + noise(500), "a" * 1000, "ab" * 450, None, "", noise(500), noise(399), p, p,
        noise(200) + p[300:] + p[:390] + "x" + p[200:700], "c" * 400, "d" * 400, "ab" * 300 + noise(300),
    ]
    for _ in range(15):
        at = rng.randrange(400)
        texts.append(noise(rng.randrange(200)) + p[at : at + rng.randrange(380, 500)] + noise(rng.randrange(300)))
    rows = list(enumerate(texts))
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.drop("kept").collect())) == _without_repeats(rows)


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(0)
    model, labels = passage_quality.AttentionModel(), np.array([1.0, 0, 1])
    bags = [rng.normal(size=(k, passage_quality.N_FEATURES)) for k in (1, 3, 5)]

    def loss():
        y = model.scores(bags)
        return -np.mean(labels * np.log(y) + (1 - labels) * np.log(1 - y))

    for name, grad in model._gradients(bags, labels).items():
        at, step = (0,) * grad.ndim, 1e-5
        model.p[name][at] += step
        up = loss()
        model.p[name][at] -= 2 * step
        down = loss()
        model.p[name][at] += step
        assert abs((up - down) / (2 * step) - grad[at]) < 1e-6


def test_quality_scores_tell_held_out_labels_apart(spark, sf001):
    scored = passage_quality.quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_without_both_labels_the_score_is_constant(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = passage_quality.fit_quality_model(docs, labels)
    assert [r.score for r in passage_quality.score_documents(docs, model).collect()] == [0.5] * 3
