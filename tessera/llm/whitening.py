"""Whitening of embeddings: uncorrelated components of variance one.

Covariances come from variances alone.  The variance of a sum of two
dimensions is their variances plus twice their covariance, so one pass that
squares and adds every dimension and every sum of two of them holds the whole
covariance matrix.  Entries are whole numbers, centred to within one half
before they are squared; all sums are exact, whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tessera.llm.batches import small_batches
from tessera.operators.relational import quote
from tessera.workspace import materialize

# Scaled entries must stay within this bound, so that the square of a sum of two fits a 64-bit number.
LARGEST = 2.0**29
NEW = ["component", "n", "deviation", "whitened", "explained", "identity_error"]


def quantized(vector: Column, scale: float = 64, shift: int = 1_000_000) -> Column:
    """``floor(scale * entry) + shift`` of every entry.

    NULL where the vector is NULL or has an entry that is NULL, not finite or
    beyond :data:`LARGEST` after scaling.
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * float(scale))
    usable = F.forall(scaled, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c).cast("bigint") + F.lit(shift)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(vectors), -1)


def _summed(df: DataFrame, totals: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, object]:
    """Add up what ``totals`` gives for each batch of vectors ``x``; one row for each number and task is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in small_batches(batches):
            found = totals(_matrix(batch.column("x")))
            total = found if total is None else total + found
        if total is not None:
            values = pa.array(total.tolist(), pa.decimal128(38, 0) if kind != "double" else pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), values], ["i", "total"])

    added = df.select("x").mapInArrow(run, f"i int, total {kind}").groupBy("i").agg(F.sum("total").alias("total"))
    return {r.i: r.total for r in added.collect()}


class Whitening(NamedTuple):
    """What whitens a vector: ``(x - sums / n) @ projection``."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The whole numbers next to the means, and what each sum exceeds ``n`` times them by."""
        near = [(2 * s + self.n) // (2 * self.n) for s in self.sums]
        return np.array(near, np.int64), np.array([s - self.n * m for s, m in zip(self.sums, near)], np.int64)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        near, over = self.centre()
        return ((x - near).astype(float) - over / self.n) @ self.projection

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The sum of ``(n * x - sums) ** 2`` over the dimensions; None beyond 64 bits."""
        near, over = self.centre()
        apart = self.n * (x - near) - over
        # Overflow wraps around, so the sum is exact whenever it fits.
        exact, about = (apart * apart).sum(1), (apart.astype(float) ** 2).sum(1)
        return [int(e) if a < 2.0**63 else None for e, a in zip(exact, about)]


def exact_covariance(n: int, sums: list[int], squares: np.ndarray, over: list[int]) -> np.ndarray:
    """The covariance matrix from the squares of dimensions (diagonal) and of sums of two (above it).

    ``squares`` are of entries less a whole number each, ``over`` the sums of
    these differences.  All steps are on whole numbers but the last division.
    """
    size = len(sums)
    variance = [n * int(squares[i, i]) - over[i] ** 2 for i in range(size)]
    out = np.empty((size, size))
    for i in range(size):
        out[i, i] = variance[i] / n**2
        for j in range(i + 1, size):
            both = n * int(squares[i, j]) - (over[i] + over[j]) ** 2
            out[i, j] = out[j, i] = (both - variance[i] - variance[j]) / (2 * n**2)
    return out


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all rows of ``vectors``, a saved frame of one column ``x``; None if there are none.

    Components without variance are left out, so there may be fewer than asked for.
    """
    moments = _summed(vectors, lambda x: np.append(x.astype(object).sum(0), len(x)), "decimal(38,0)")
    if not moments:
        return None
    size, n = len(moments) - 1, int(moments[len(moments) - 1])
    sums = [int(moments[i]) for i in range(size)]
    near, over = Whitening(n, sums, np.zeros(0), np.zeros(0), 0.0).centre()
    upper = np.triu_indices(size)

    def squares(x: np.ndarray) -> np.ndarray:
        y = x - near
        # So few rows at a time that no sum of squares exceeds 64 bits.
        rows = int(max(1, min(len(y), 2**62 // (4 * max(1, int(np.abs(y).max())) ** 2))))
        total = np.zeros(len(upper[0]), object)
        for start in range(0, len(y), rows):
            part = np.ascontiguousarray(y[start : start + rows].T)
            found = np.zeros((size, size), np.int64)
            for i in range(size):
                found[i, i] = (part[i] * part[i]).sum()
                pairs = part[i + 1 :] + part[i]
                found[i, i + 1 :] = np.einsum("ij,ij->i", pairs, pairs)
            total = total + found[upper].astype(object)
        return total

    found = _summed(vectors, squares, "decimal(38,0)")
    table = np.zeros((size, size), object)
    table[upper] = [int(found[i]) for i in range(len(upper[0]))]
    covariance = exact_covariance(n, sums, table, [int(o) for o in over])
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    varied = values > max(0.0, float(np.trace(covariance))) * size * np.finfo(float).eps
    fitted = Whitening(n, sums, directions[:, varied] / np.sqrt(values[varied]), values[varied] / max(np.trace(covariance), 1e-300), 0.0)
    return fitted._replace(identity_error=_identity_error(vectors, fitted))


def _identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance less the identity."""
    size = len(fitted.explained)
    if not size:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        z = fitted.whitened(x)
        return np.append((z.T @ z).ravel(), z.sum(0))

    found = _summed(vectors, products, "double")
    total = np.array([found[i] for i in range(size * size + size)]) / fitted.n
    mean = total[size * size :]
    return float(np.abs(total[: size * size].reshape(size, size) - np.outer(mean, mean) - np.eye(size)).max())


def whiten(df: DataFrame, vector: str, components: int = 16) -> DataFrame:
    """One row for each input row and component, from the largest variance down.

    ``vector`` holds arrays of whole numbers, such as :func:`quantized` gives;
    rows where it is NULL, empty or shorter than the longest are left out.  The
    fit counts every different vector once.  New columns: ``component`` (from
    1), ``n`` (vectors in the fit), ``deviation`` (the exact sum of ``(n * x -
    sums) ** 2``, NULL beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the whitened
    covariance is from the identity).  The input's vector column and columns named
    like the new ones are left out.  Vectors without any variance give no rows.
    """
    columns = [c for c in df.columns if c not in (*NEW, vector)]
    x = F.col(quote(vector)).cast("array<bigint>")
    # Input columns travel in one struct, so none can clash with the vector's name here.
    rows = df.select(F.struct(F.lit(0).alias("__none"), *[F.col(quote(c)) for c in columns]).alias("row"), x.alias("x")).where(F.size("x") > 0)
    different = materialize(rows.select("x").distinct(), "different_vectors")
    length = different.agg(F.max(F.size("x"))).first()[0]
    fitted = fit_whitening(different.where(F.size("x") == F.lit(length)), components)
    schema = StructType(
        [df.schema[c] for c in columns]
        + [StructField("component", IntegerType()), StructField("n", LongType()), StructField("deviation", LongType())]
        + [StructField(name, DoubleType()) for name in NEW[3:]]
    )
    if fitted is None:
        return df.sparkSession.createDataFrame([], schema)
    size = len(fitted.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            vectors = _matrix(batch.column("x"))
            kept = batch.column("row").take(pa.array(np.repeat(np.arange(len(vectors)), size)))
            many = len(vectors) * size
            values = [
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(vectors))),
                pa.array(np.full(many, fitted.n)),
                pa.array(fitted.deviation(vectors), pa.int64()).take(pa.array(np.repeat(np.arange(len(vectors)), size))),
                pa.array(fitted.whitened(vectors).ravel()),
                pa.array(np.tile(fitted.explained, len(vectors))),
                pa.array(np.full(many, fitted.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays([*[kept.field(i + 1) for i in range(len(columns))], *values], [*columns, *NEW])

    return rows.where(F.size("x") == F.lit(length)).mapInArrow(project, schema)
