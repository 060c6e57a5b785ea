"""Whiten embedding vectors with an exact covariance.

Entries become fixed-point numbers, so sums over them have no rounding error
and do not depend on the order of rows or tasks. A block of vectors is sliced
into bit planes, one bit per vector and 64 vectors to a word. The cross product
of two dimensions is then a weighted sum of popcounts, one for each pair of
their planes. Cross products add up across tasks; they are centred while they
are still integers, and only the covariance itself is rounded, before its
eigenvectors are taken.

The covariance is taken over the distinct vectors, so copies weigh nothing.
Only sums for each pair of dimensions reach the driver.

Defined results: rows whose vector is NULL, or has an entry that is NULL, not
finite or beyond the fixed-point range, are left out, as are vectors of another
length than most distinct vectors have. Rows without an id, and rows that
repeat one, stay. Where the vectors do not vary along a component, its
``whitened`` is NULL. ``deviation`` is NULL where it does not fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.scratch import new_run_dir

#: Fixed-point entries lie between plus and minus this.
LARGEST = 1 << 45
#: Entries of a block whose bit planes are made together.
BLOCK_ENTRIES = 1 << 22
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def cross_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of an integer matrix, exactly; Python integers where 64 bits do not suffice."""
    n, width = rows.shape
    low = rows.min(axis=0)
    shifted = (rows - low).astype(np.uint64)
    bits = int(shifted.max()).bit_length()
    padded = np.zeros((width, -(-n // 64) * 64), np.uint64)
    padded[:, :n] = shifted.T
    planes = [np.packbits((padded >> np.uint64(k) & np.uint64(1)).astype(bool), axis=1).view(np.uint64) for k in range(bits)]
    kind = np.int64 if 4 * n * int(np.abs(rows).max() + 1) ** 2 < 1 << 62 else object
    products = np.zeros((width, width), kind)
    for a in range(bits):
        for b in range(a, bits):
            counts = np.stack([np.bitwise_count(plane & planes[b]).sum(axis=1, dtype=np.int64) for plane in planes[a]]).astype(kind)
            products += (counts if a == b else counts + counts.T) * (1 << (a + b))
    low, sums = low.astype(kind), shifted.sum(axis=0).astype(kind)
    return products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


@dataclass(frozen=True)
class Whitening:
    """How to centre, turn and scale vectors: ``n`` distinct vectors, their sums, and the leading components."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    vectors: np.ndarray
    trace: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums`` without rounding."""
        middle = [s // self.n for s in self.sums]
        moved = x - np.array(middle, np.int64)
        rest = [s - self.n * m for s, m in zip(self.sums, middle, strict=True)]
        kind = np.int64 if self.n * (int(np.abs(moved).max(initial=0)) + 1) < 1 << 62 else object
        return moved.astype(kind) * self.n - np.array(rest, kind)

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n).astype(np.float64) @ self.vectors / np.sqrt(self.eigenvalues)


def _squares(deviations: np.ndarray) -> list[int | None]:
    largest = int(np.abs(deviations).max(initial=0))
    if deviations.shape[1] * largest**2 < 1 << 63:
        return (deviations.astype(np.int64) ** 2).sum(axis=1).tolist()
    totals = (deviations.astype(object) ** 2).sum(axis=1)
    return [int(t) if t < 1 << 63 else None for t in totals]


def _exact_sums(vectors: DataFrame, width: int) -> list[list[int]]:
    """Cross products of all dimensions, and of each with a last column of ones."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, j = np.triu_indices(width + 1)

        def block(parts: list[np.ndarray]) -> pa.RecordBatch:
            rows = np.concatenate(parts)
            sums = cross_products(np.hstack([rows, np.ones((len(rows), 1), np.int64)]))[i, j]
            return pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([str(s) for s in sums])], ["i", "j", "total"])

        held: list[np.ndarray] = []
        for batch in batches:
            held.append(_matrix(batch.column(0), width))
            if sum(map(np.size, held)) >= BLOCK_ENTRIES:
                yield block(held)
                held = []
        if any(map(len, held)):
            yield block(held)

    totals = vectors.mapInArrow(scatter, "i long, j long, total string").groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = [[0] * (width + 1) for _ in range(width + 1)]
    for row in totals.collect():
        sums[row.i][row.j] = sums[row.j][row.i] = int(row.total)
    return sums


def _fit(vectors: DataFrame, width: int, components: int) -> Whitening:
    sums = _exact_sums(vectors, width)
    n, totals = sums[-1][-1], sums[-1][:-1]
    covariance = np.array([[(n * sums[i][j] - totals[i] * totals[j]) / n**2 for j in range(width)] for i in range(width)])
    values, turned = np.linalg.eigh(covariance)
    return Whitening(n, totals, values[::-1][:components], turned[:, ::-1][:, :components], float(np.trace(covariance)))


def _identity_error(vectors: DataFrame, width: int, fitted: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, measured on the vectors."""
    kept = len(fitted.eigenvalues)
    if not kept:
        return None

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for batch in batches:
            white = fitted.whiten(fitted.deviations(_matrix(batch.column(0), width)))
            total += white.T @ white
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])

    rows = vectors.mapInArrow(measure, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    return max(abs(row.total / fitted.n - (row.i == row.j)) for row in rows)


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16, scale: int = 64, offset: int = 0
) -> DataFrame:
    """One row for each vector and leading component, numbered from 1 by falling variance.

    An entry ``c`` becomes the whole number ``floor(scale * c) + offset``. ``deviation`` is the squared distance of a
    vector from the mean of the ``n`` distinct ones, times ``n`` squared. ``explained`` is the component's share of
    the variance, and ``identity_error`` how far the whitened vectors' covariance is from the identity.
    """
    spark = vectors.sparkSession
    entries = F.col(vector_col)
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < (LARGEST - abs(offset)) / scale))
    points = F.transform(entries, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    rows = vectors.where(entries.isNotNull() & (F.size(entries) > 0) & usable).select(F.col(id_col).cast("long").alias("id"), points.alias("x"))

    folder = new_run_dir(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], SCHEMA)
    width = lengths.width
    distinct = distinct.where(F.size("x") == width)
    fitted = _fit(distinct, width, components)
    varies = fitted.eigenvalues > fitted.eigenvalues[0] * width * np.finfo(float).eps
    leading = Whitening(fitted.n, fitted.sums, fitted.eigenvalues[varies], fitted.vectors[:, varies], fitted.trace)
    error = _identity_error(distinct, width, leading)
    shares = [float(max(e, 0.0) / fitted.trace) if fitted.trace else None for e in fitted.eigenvalues]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown = len(shares)
        for batch in batches:
            n = batch.num_rows
            deviations = leading.deviations(_matrix(batch.column(1), width))
            white = np.full((n, shown), np.nan)
            white[:, : len(leading.eigenvalues)] = leading.whiten(deviations)
            each = pa.array(np.repeat(np.arange(n), shown))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    pa.array(np.tile(np.arange(1, shown + 1), n), pa.int32()),
                    pa.array(np.full(n * shown, leading.n)),
                    pa.array(_squares(deviations), pa.int64()).take(each),
                    pa.array(white.ravel(), from_pandas=True),
                    pa.array(shares * n, pa.float64()),
                    pa.array([error], pa.float64()).take(pa.array(np.zeros(n * shown, np.int64))),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.where(F.size("x") == width).mapInArrow(apply, SCHEMA).withColumnRenamed("vec_id", id_col)
