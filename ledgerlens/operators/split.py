"""Repeatable splits and samples: folds, stratified holdouts, fixed-size samples.

Rows are ordered by an md5 of a seed and the row key, so a split depends only
on the seed and the keys, never on partitioning or on the order rows arrive
in.  Exact sizes come from a global rank computed bucket by bucket
(``ranking.uniform_rank``), so no single task ever sees all rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import col
from ledgerlens.operators.ranking import hash_unit, uniform_rank


#: Bins of the histogram that finds a sample's largest hash; a power of two, so that their edges are exact.
HASH_BINS = 1 << 14


def assign_folds(df: DataFrame, key: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; the first n mod k folds get one row more."""
    staged = df.withColumn("_u", hash_unit(seed, key))
    ranked = uniform_rank(staged, "_u", [key], out="_rank")
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_u", "_rank")


def holdout_quotas(class_counts: dict, test_size: float) -> dict:
    """Rows to hold out per class: total ceil(test_size * n), each within 1 of its share."""
    n = sum(class_counts.values())
    total = math.ceil(test_size * n - 1e-9)
    base = {c: math.floor(test_size * m) for c, m in class_counts.items()}
    rest = total - sum(base.values())
    by_remainder = sorted(class_counts, key=lambda c: (-(test_size * class_counts[c] - base[c]), str(c)))
    for c in by_remainder[:max(rest, 0)]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 32) -> DataFrame:
    """Add boolean ``holdout``: ceil(test_size * n) rows, the same class mix on both sides."""
    counts = {r[0]: r[1] for r in df.groupBy(col(label)).count().collect()}
    quotas = holdout_quotas(counts, test_size)
    staged = df.withColumn("_u", hash_unit(seed, key))
    ranked = uniform_rank(staged, "_u", [key], by=[label], out="_rank")
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(col(label).eqNullSafe(F.lit(c)), F.lit(q)).otherwise(quota)
    return ranked.withColumn("holdout", F.col("_rank") < quota).drop("_u", "_rank")


def sample_count(n: int, fraction: float) -> int:
    """round(fraction * n), half to even, and at least 1 for a non-empty input."""
    return max(1, round(fraction * n)) if n > 0 else 0


def sample_fraction(df: DataFrame, key: str, fraction: float = 0.005, seed: int = 500) -> DataFrame:
    """Exactly round(fraction * n) rows without replacement, repeatable for a seed.

    The rows with the smallest hashes are taken.  A histogram of the hashes tells
    below which one enough rows lie, so only these are shuffled and ranked.
    """
    staged = df.withColumn("_u", hash_unit(seed, key))
    counts = sorted(map(tuple, staged.groupBy(F.floor(F.col("_u") * HASH_BINS)).count().collect()))
    m = sample_count(sum(rows for _, rows in counts), fraction)
    found = edge = 0
    for place, rows in counts:
        if found < m:
            found, edge = found + rows, place + 1
    near = staged.where(F.col("_u") < edge / HASH_BINS)
    ranked = uniform_rank(near, "_u", [key], out="_rank")
    return ranked.where(F.col("_rank") < m).drop("_u", "_rank")
