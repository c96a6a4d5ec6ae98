"""Sets of word shingles of many texts at once, as 64-bit hashes computed with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np

SHINGLE_WORDS = 5
#: Bytes of text hashed together; a longer text is hashed on its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WEIGHTS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    return _powers(1 << max(size, SLICE_BYTES + 1).bit_length())


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums whose differences, times an inverse power, hash any substring of ``data``."""
    up, _ = powers(len(data))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)])


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    data = _LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)]
    white = _WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums, (_, down) = prefix_sums(data), powers(len(data))
    words = mix((sums[ends] - sums[starts]) * down[starts])
    k = SHINGLE_WORDS
    n = max(len(words) - k + 1, 0)
    runs = sum((words[i : n + i] * _WEIGHTS[i] for i in range(k)), np.zeros(n, np.uint64))
    bounds = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= k:
            yield np.unique(mix(runs[a : b - k + 1]))
        elif b > a:  # too short for a shingle: the whole sequence counts as one
            yield mix((words[a:b] * _WEIGHTS[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles.

    Words are runs of other characters than ASCII white space, with A-Z in lower case.
    """
    held, size = [], 0
    for t in texts:
        raw = (t or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > SLICE_BYTES:
            yield from _sets(held)
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield from _sets(held)


def set_digest(hashes: np.ndarray) -> int:
    """A 64-bit name for a set of hashes."""
    return int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)
