"""Repeatable shuffles, global ranks and running totals without a single-task sort.

A global order over many rows normally funnels everything through one window
partition.  Here the order key is first mapped to a bucket (a hash prefix when
the key is a uniform hash, an approximate-quantile range otherwise).  Bucket
totals are small (groups x buckets), so their running offsets are cheap; the
remaining window runs inside each bucket only.  Ties are broken by the key
columns, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import col

DEFAULT_BUCKETS = 256

# Rows that one bucket of a uniform order holds on average, at most.
BUCKET_ROWS = 1_000_000


def hash_unit(seed: int | str, *keys) -> Column:
    """A repeatable uniform number in [0, 1) from an md5 of the seed and the keys."""
    parts = [F.lit(str(seed))] + [F.coalesce(col(k).cast("string"), F.lit("\u0000")) for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    # 13 hex digits = 52 bits, exactly representable in a double.
    value = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
    return value.cast("double") / F.lit(float(16 ** 13))


def uniform_rank(df: DataFrame, order: str, ties: Sequence[str], by: Sequence[str] = (),
                 out: str = "rank", buckets: int | None = None) -> DataFrame:
    """0-based rank of each row within ``by``, ordered by a uniform [0, 1) column.

    The bucket is ``floor(order * buckets)``, so buckets are balanced however
    the ``by`` groups are skewed.  Their number follows the row count unless it
    is given; it never changes a rank.
    """
    if buckets is None:
        buckets = max(DEFAULT_BUCKETS, -(-df.count() // BUCKET_ROWS))
    b = "_bucket"
    staged = df.withColumn(b, F.least(F.floor(col(order) * buckets), F.lit(buckets - 1)).cast("long"))
    return _rank_in_buckets(staged, b, [order, *ties], by, out)


def _rank_in_buckets(staged: DataFrame, bucket: str, order_cols: Sequence[str], by: Sequence[str],
                     out: str) -> DataFrame:
    by = list(by)
    totals = staged.groupBy(*[col(x) for x in by], col(bucket)).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*[col(x) for x in by]).orderBy(col(bucket)).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*[col(x) for x in by], col(bucket),
                            F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    # groups x buckets rows: bounded by the bucket count times the number of groups.
    joined = staged.join(F.broadcast(offsets), [*by, bucket], "inner")
    w_in = Window.partitionBy(*[col(x) for x in by], col(bucket)).orderBy(*[col(c) for c in order_cols])
    return joined.withColumn(out, (F.col("_offset") + F.row_number().over(w_in) - 1).cast("long")) \
        .drop("_offset", bucket)


def quantile_bucket(df: DataFrame, value: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                    accuracy: int = 10_000, out: str = "_bucket") -> DataFrame:
    """Map ``value`` to an ordered bucket from approximate quantiles per ``by`` group.

    Equal values always share a bucket, and buckets grow with the value.  A
    value equal to a boundary gets a bucket of its own (odd numbers), so a
    value held by many rows never widens the buckets next to it.
    """
    if not by:
        grouped = quantile_bucket(df.withColumn("_g", F.lit(0)), value, ["_g"], buckets, accuracy, out)
        return grouped.drop("_g")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*[col(x) for x in by]).agg(
        F.array_distinct(F.percentile_approx(col(value), probs, accuracy)).alias("_bounds"))
    v = col(value)
    below = F.size(F.filter(F.col("_bounds"), lambda q: q < v))
    equal = F.exists(F.col("_bounds"), lambda q: q == v).cast("int")
    # One boundary list per group; groups are few (features, folds, rounds).
    staged = df.join(F.broadcast(bounds), list(by), "inner")
    return staged.withColumn(out, (below * 2 + equal).cast("int")).drop("_bounds")


def running_total_below(df: DataFrame, order: str, values: Sequence[str], by: Sequence[str] = (),
                        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``<v>_below``: the sum of ``v`` over rows with a smaller ``order`` in the group.

    ``order`` must be distinct within each ``by`` group (aggregate first).
    """
    if not by:
        grouped = running_total_below(df.withColumn("_g", F.lit(0)), order, values, ["_g"], buckets)
        return grouped.drop("_g")
    by = list(by)
    staged = quantile_bucket(df, order, by, buckets)
    b = "_bucket"
    totals = staged.groupBy(*[col(x) for x in by], col(b)).agg(*[F.sum(col(v)).alias(f"_t_{v}") for v in values])
    w_off = Window.partitionBy(*[col(x) for x in by]).orderBy(col(b)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[col(x) for x in by], col(b),
                            *[F.coalesce(F.sum(f"_t_{v}").over(w_off), F.lit(0)).alias(f"_o_{v}") for v in values])
    joined = staged.join(F.broadcast(offsets), [*by, b], "inner")
    w_in = Window.partitionBy(*[col(x) for x in by], col(b)).orderBy(col(order)).rowsBetween(
        Window.unboundedPreceding, -1)
    for v in values:
        joined = joined.withColumn(f"{v}_below", F.col(f"_o_{v}") + F.coalesce(F.sum(col(v)).over(w_in), F.lit(0)))
    return joined.drop(b, *[f"_o_{v}" for v in values])
