"""A quality score for documents by attention over their passages.

Labels say whether a document is good, not which part of it is bad. So every
passage is encoded, a gated attention learned from the document labels weighs the
passages, and the weighted sum is scored (attention-based multiple-instance
learning). One long stretch of junk then counts however much good text surrounds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import read_table
from shoplens.llm.shingles import SLICE_BYTES, mix, powers, prefix_sums
from shoplens.workspace import ship_package

PASSAGE_BYTES = 512
#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCS = 8_000
_MARKS = b".,!?;:|#*$%&<>-_=/\\()[]{}\"'@+~^`"
_BINS = 32

_CLASS = np.full(256, 5, np.uint8)  # control characters
for _group, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, 9), (10, 13), (), range(128, 256))):
    _CLASS[list(_bytes)] = _group
for _k, _byte in enumerate(_MARKS):
    _CLASS[_byte] = 7 + _k
_CLASSES = 7 + len(_MARKS)
N_FEATURES = _CLASSES + 4


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(t) + 1 for t in texts])  # each text ends with a line feed, so none is empty
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    per_text = -(-sizes // PASSAGE_BYTES)
    first = np.cumsum(per_text) - per_text
    offset = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(first, sizes) + offset // PASSAGE_BYTES
    n = int(per_text.sum())
    length = np.bincount(passage, minlength=n)
    classes = np.bincount(passage * _CLASSES + _CLASS[data], minlength=n * _CLASSES).reshape(n, _CLASSES) / length[:, None]
    white = np.append(True, (data == 32) | ((data > 8) & (data < 14)))
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = prefix_sums(data)
    words = mix((sums[ends] - sums[starts]) * powers(len(data))[1][starts])
    bins = np.bincount(passage[starts] * _BINS + (words % np.uint64(_BINS)).astype(np.int64), minlength=n * _BINS).reshape(n, _BINS)
    n_words = bins.sum(1)
    same = (bins * (bins - 1)).sum(1) / np.maximum(n_words * (n_words - 1), 1)  # chance that two words agree
    following = np.bincount(passage[starts[1:]], weights=words[1:] == words[:-1], minlength=n) / np.maximum(n_words, 1)
    return np.column_stack([classes, same, following, n_words / length, np.log1p(length)]).astype(np.float32), per_text


def passage_features(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, one row of features per passage; an empty text has one passage."""
    held, size = [], 0

    def done() -> Iterator[np.ndarray]:
        x, per_text = _features(held)
        yield from np.split(x, np.cumsum(per_text)[:-1])

    for t in texts:
        raw = (t or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > SLICE_BYTES:
            yield from done()
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield from done()


class AttentionModel:
    """Encoder, gated attention and classifier over bags of passages."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        self.p = {"W": draw(N_FEATURES, hidden), "b": np.zeros(hidden), "V": draw(hidden, hidden), "U": draw(hidden, hidden), "w": draw(hidden), "c": draw(hidden), "c0": np.zeros(1)}
        self.mean, self.scale, self.constant = np.zeros(N_FEATURES), np.ones(N_FEATURES), None

    def _forward(self, x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> dict:
        p = self.p
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = (t * g) @ p["w"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "y": 1 / (1 + np.exp(-(z @ p["c"] + p["c0"])))}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 60, batch: int = 256, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
        """Minimise the log loss of the document labels with Adam. Without both labels, the score is their mean."""
        if len(set(labels)) < 2:
            self.constant = float(np.mean(labels)) if len(labels) else 0.5
            return self
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(0), every.std(0) + 1e-3
        bags = [(b - self.mean) / self.scale for b in bags]
        rng, step = np.random.default_rng(1), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for k in range(0, len(order), batch):
                chosen = order[k : k + batch]
                grads = self._gradients([bags[i] for i in chosen], labels[chosen])
                step += 1
                for name, grad in grads.items():
                    grad = grad + decay * self.p[name]
                    first[name] = 0.9 * first[name] + 0.1 * grad
                    second[name] = 0.999 * second[name] + 0.001 * grad**2
                    self.p[name] = self.p[name] - rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, bags: list[np.ndarray], labels: np.ndarray) -> dict:
        x, starts, bag = _stacked(bags)
        p, f = self.p, self._forward(x, starts, bag)
        d = (f["y"] - labels) / len(labels)
        dz = d[:, None] * p["c"]
        da = (dz[bag] * f["h"]).sum(1)
        de = f["a"] * (da - np.add.reduceat(f["a"] * da, starts)[bag])
        dt = de[:, None] * p["w"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * p["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz[bag] + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
        return {"W": x.T @ dh, "b": dh.sum(0), "V": f["h"].T @ dt, "U": f["h"].T @ dg, "w": (f["t"] * f["g"]).T @ de, "c": f["z"].T @ d, "c0": d.sum(keepdims=True)}

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        """The chance of label 1 for each bag."""
        if self.constant is not None or not bags:
            return np.full(len(bags), self.constant if self.constant is not None else 0.5)
        x, starts, bag = _stacked([(b - self.mean) / self.scale for b in bags])
        return self._forward(x, starts, bag)["y"]


def _stacked(bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(b) for b in bags])
    return np.concatenate(bags), np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)


def held_out(doc_id: Column) -> Column:
    """Whether labels of this document are kept for evaluation: CRC-32 of the id as text leaves 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> AttentionModel:
    """Fit on at most ``training_docs`` labelled documents, chosen by a hash of their ids.

    Held-out ids and rows without a label are never used. An id with several labels counts as bad if one says so.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by training_docs

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bags = [x.astype("<f4").tobytes() for x in passage_features(b["text"])]
            yield pd.DataFrame({"doc_id": b["doc_id"], "quality": b["quality"], "bag": bags})

    sample = rows.mapInPandas(featured, "doc_id long, quality int, bag binary").toPandas().sort_values(["doc_id", "bag"])
    bags = [np.frombuffer(x, "<f4").reshape(-1, N_FEATURES).astype(float) for x in sample["bag"]]
    return AttentionModel().fit(bags, sample["quality"].to_numpy(float))


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, from its text alone. Null counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": model.scores(list(passage_features(b["text"])))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model on the labelled documents and score all documents."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents")
    scored = score_documents(docs, fit_quality_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
