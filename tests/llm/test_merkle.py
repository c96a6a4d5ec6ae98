"""The manifest against a tree built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from shoplens.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, leaf int, family int, pos int"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """The root of (key, digest) nodes and each key's siblings on the way up."""
    proofs = {key: "" for key, _ in nodes}
    level = [([key], node) for key, node in nodes]
    while len(level) > 1:
        runs = [level[i : i + fanout] for i in range(0, len(level), fanout)]
        for run in runs:
            for at, (keys, _) in enumerate(run):
                for key in keys:
                    proofs[key] += "".join(node for k, (_, node) in enumerate(run) if k != at)
        level = [(sum((keys for keys, _ in run), []), _hash(*(node for _, node in run))) for run in runs]
    return level[0][1], proofs


def _expected(rows, fanout):
    leaves = {}
    for row in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
        leaves.setdefault(row[2], []).append((row[0], _hash(*fields)))
    languages = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in languages:
        ordered = sorted(leaves[lang], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees[lang] = ordered, *_tree([(k, leaf) for k, (_, leaf) in enumerate(ordered)], fanout)
    root, above = _tree([(lang, trees[lang][1]) for lang in languages], fanout)
    return sorted(
        (str(doc_id), leaf, subroot, root, proofs[k] + above[lang])
        for lang, (ordered, subroot, proofs) in trees.items() for k, (doc_id, leaf) in enumerate(ordered)
    )


def _rows(sizes):
    out, doc_id = [], 0
    for lang, n in sizes.items():
        for k in range(n):
            doc_id += 1
            out.append((doc_id * 37 % 1009, None if k % 5 == 0 else "web", lang, None if k % 7 == 0 else k, None if k % 11 == 3 else f"é {k}" * (k % 4), 1, 2, 3))
    return out


@pytest.mark.parametrize("fanout, sizes", [
    (2, {"en": 530, None: 3, "fr": 1, "é": 6}), (3, {"en": 100, "a": 2, "": 9}), (2, {"en": 2}), (2, {"en": 1}), (2, {"en": 1, "fr": 1, "de": 1}),
])
def test_manifest_equals_a_tree_in_plain_python(spark, fanout, sizes):
    rows = _rows(sizes)
    manifest = merkle.build_manifest(spark.createDataFrame(rows, COLUMNS), fanout)
    got = manifest.withColumn("proof", merkle.siblings(manifest["steps"])).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof) for r in got) == _expected(rows, fanout)


def test_changed_missing_and_added_documents_fail(spark):
    # Made up: two rows with one id, a repeated row and a row without id.
    rows = [(1, "w", "en", 1, "a", 0, 0, 0), (2, "w", "en", 1, "b", 0, 0, 0), (2, "w", "en", 1, "b", 0, 0, 0), (3, None, None, None, None, 0, 0, 0), (None, "w", "en", 1, "c", 0, 0, 0)]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, COLUMNS))
    same = merkle.verify_documents(spark.createDataFrame(rows, COLUMNS), manifest).collect()
    assert len(same) == 5 and all(r.verified for r in same)
    changed = [(1, "w", "en", 2, "a", 0, 0, 0), *rows[1:3], rows[4], (9, "w", "en", 1, "new", 0, 0, 0)]
    got = merkle.verify_documents(spark.createDataFrame(changed, COLUMNS), manifest).collect()
    assert sorted((str(r.doc_id), r.verified, r.folded_root is None) for r in got) == [
        ("1", False, False), ("2", True, False), ("2", True, False), ("3", False, True), ("9", False, True), ("None", True, False)
    ]


def test_no_documents_no_manifest(spark):
    assert merkle.build_manifest(spark.createDataFrame([], COLUMNS)).count() == 0
