"""Embedding whitening from exactly summed squares.

Vectors are turned into whole numbers first, so that every sum is exact and no
order of adding changes it.  Tasks sum only squares: of each centred dimension
and of each sum of two dimensions.  The polarisation identity
``2 cov(a, b) = var(a + b) - var(a) - var(b)`` turns these variances into the
whole covariance matrix, whose leading eigenvectors whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_text_table, stored

BLOCK_ROWS = 2048
_WIDE = pa.decimal128(38, 0)


class Whitening(NamedTuple):
    """Exact count and sums of the fitted vectors, and the leading components (columns of ``axes``)."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN for a component without variance."""
        mean = np.array([s / self.n for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, (x - mean) @ self.axes / np.sqrt(self.variances), np.nan)


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, x) with ``x = floor(scale * entry)`` for all rows whose entries are present and finite."""
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(finite & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale)).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut to blocks that stay in the processor's cache, with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            yield block, block.column("x").flatten().to_numpy().reshape(-1, width)


def _summable(x: np.ndarray, factor: int) -> np.ndarray:
    """``x`` as 64-bit numbers if ``factor`` times its largest square fits them, else as Python's unbounded ones."""
    largest = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    return x if factor * largest ** 2 < 2 ** 63 else x.astype(object)


def _summed(fitted: DataFrame, width: int, sums_of) -> dict[tuple[int, int], int]:
    """Totals over all rows of the triangular matrix that ``sums_of`` gives for a block."""
    low, high = np.triu_indices(width)

    def task(batches):
        total = np.zeros(len(low), object)
        for _, x in _blocks(batches, width):
            total += sums_of(x)
        yield pa.record_batch([pa.array(low), pa.array(high), pa.array([Decimal(int(t)) for t in total], _WIDE)],
                              ["a", "b", "total"])

    parts = fitted.select("x").mapInArrow(task, "a long, b long, total decimal(38,0)")
    return {(r.a, r.b): int(r.total) for r in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()}


def fit_whitening(fitted: DataFrame, components: int) -> Whitening | None:
    """The whitening of the rows' ``x``, all of one length; None without rows.

    The driver receives one number for each pair of dimensions, however many rows there are.
    """
    first = fitted.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width")).first()
    if not first.n:
        return None
    n, width = first.n, first.width

    def plain_sums(x):
        out = np.zeros((width, width), object)
        out[np.diag_indices(width)] = _summable(x, len(x)).sum(axis=0)
        return out[np.triu_indices(width)]

    totals = _summed(fitted, width, plain_sums)
    sums = [totals[i, i] for i in range(width)]
    # Centring on whole numbers keeps the squares exact; what is left of the mean is taken off below, exactly too.
    centre = [round(s / n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]

    def square_sums(x):
        z = _summable(x - np.array(centre), 4 * len(x))
        pairs = [np.square(z[:, i + 1:] + z[:, i:i + 1]).sum(axis=0) for i in range(width)]
        single = np.square(z).sum(axis=0)
        return np.concatenate([np.append(single[i:i + 1], pairs[i]) for i in range(width)])

    squares = _summed(fitted, width, square_sums)
    spread = [n * squares[i, i] - rest[i] ** 2 for i in range(width)]                       # n * n * variance
    covariance = np.zeros((width, width))
    for (a, b), square in squares.items():
        both = n * square - (rest[a] + rest[b]) ** 2
        exact = spread[a] if a == b else (both - spread[a] - spread[b]) // 2
        covariance[a, b] = covariance[b, a] = exact / n ** 2
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    whole = sum(spread) / n ** 2
    variances = np.where(variances > whole * width * np.finfo(float).eps, variances, 0.0)
    return Whitening(n, sums, axes, variances, variances / whole if whole else np.zeros_like(variances))


def whitening_error(fitted: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened rows and the identity, over components with variance."""
    used = np.flatnonzero(model.variances > 0).tolist()
    width = len(model.sums)

    def task(batches):
        for _, x in _blocks(batches, width):
            found = model.project(x)
            yield pa.record_batch([pa.array(found[:, k]) for k in used], [f"w{k}" for k in used])

    if not used:
        return 0.0
    rows = fitted.select("x").mapInArrow(task, ", ".join(f"w{k} double" for k in used))
    pairs = [(a, b) for a in used for b in used if a <= b]
    found = rows.agg(*[F.covar_pop(f"w{a}", f"w{b}") for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its whitened coordinate and what the component explains.

    The fit takes every distinct vector once, so copies carry no weight.  Left
    out are null vectors, vectors with null or non-finite entries, empty ones,
    and those of another length than most.  ``deviation`` is the exact sum of
    ``(n * x - sums) ** 2``.  A component without variance has null coordinates.
    Null ids and repeated rows are whitened like any other; a table without
    usable vectors gives no rows; other columns are ignored.
    """
    schema = (f"{id_col} {dict(vectors.dtypes)[id_col]}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    rows = whole_vectors(vectors, id_col, vector_col, scale)
    fitted = stored(rows.select("x").distinct(), "whole-vectors")
    lengths = fitted.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = lengths.width
    fitted = fitted.where(F.size("x") == width)
    model = fit_whitening(fitted, components)
    error, kept = whitening_error(fitted, model), len(model.variances)

    def task(batches):
        for block, x in _blocks(batches, width):
            off = (x.astype(object) if model.n * max(abs(int(x.max())), abs(int(x.min())), 1) >= 2 ** 62 else x) * model.n
            off = _summable(off - np.array(model.sums), width)
            deviation = np.square(off).sum(axis=1)
            wide = (pa.array(deviation).cast(_WIDE) if deviation.dtype != object else
                    pa.array([Decimal(d) if d < 10 ** 38 else None for d in deviation], _WIDE))
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.record_batch([
                block.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)), wide.take(pa.array(each)),
                pa.array(model.project(x).ravel(), from_pandas=True), pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(each), error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x") == width).mapInArrow(task, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding in whitened coordinates along the four leading components; deviations past 64 bits are null."""
    found = whiten(read_text_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
