"""Random row samples, with and without replacement.

Both use Spark's per-partition samplers: every row (each repeated copy on its
own) is drawn independently in the task that reads it, with no shuffle. A
seeded sample is repeatable for the same input and partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_bernoulli(df: DataFrame, fraction: float = 0.5, seed: int | None = None) -> DataFrame:
    """Each row kept at most once, independently, with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1] for a sample without replacement")
    return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def sample_poisson(df: DataFrame, fraction: float = 2.0, seed: int | None = 2) -> DataFrame:
    """Each row repeated k times, k ~ Poisson(``fraction``) drawn per row."""
    if fraction < 0.0:
        raise ValueError("fraction must be non-negative")
    return df.sample(withReplacement=True, fraction=float(fraction), seed=seed)


def key_draw(key: Column, seed: int = 2) -> Column:
    """A number in [0, 1) that depends on the key and the seed alone."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key).cast("binary"))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / 2**32


def sample_by_key(df: DataFrame, key: Column, fraction: float = 0.5, seed: int = 2) -> DataFrame:
    """All rows of a repeatable share of the keys, however the rows are partitioned.

    With the same seed, a larger fraction keeps every row that a smaller one keeps.
    """
    return df.where(key_draw(key, seed) < fraction)
