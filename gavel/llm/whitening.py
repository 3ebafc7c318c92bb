"""Whitening of embeddings: principal components scaled to equal spread.

The covariance is summed up by all tasks and is as small as the vectors are wide, so
its eigenvectors are found on the driver: first in 32-bit precision, which is quick,
then corrected by a few matrix products in higher precision, each of which squares the
error. Where eigenvalues lie so close that such a correction can't tell their vectors
apart, the cluster is turned by the eigenvectors of a small problem of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.common import settled

#: Rows that are multiplied at a time.
BLOCK = 8192


def clusters(close: np.ndarray) -> list[np.ndarray]:
    """Groups of neighbours in sorted order of which each is ``close`` to the next; single ones are left out."""
    cuts = np.flatnonzero(~close) + 1
    return [g for g in np.split(np.arange(len(close) + 1), cuts) if len(g) > 1]


def eigenpairs(matrix: np.ndarray, most_steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = len(matrix)
    scale = float(np.abs(matrix).max(initial=0.0)) or 1.0
    wide = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh((matrix / scale).astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(size, dtype=np.longdouble)
    values = np.zeros(size, np.longdouble)
    for _ in range(most_steps):
        skew = one - vectors.T @ vectors  # how far from orthonormal
        inner = vectors.T @ (wide @ vectors)
        inner = (inner + inner.T) / 2  # else rounding, divided by small gaps, would bend the right angles
        values = np.diag(inner) / (1 - np.diag(skew))
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        skew, inner = skew[np.ix_(order, order)], inner[np.ix_(order, order)]
        unsure = 2 * (np.linalg.norm((inner - np.diag(values)).astype(float)) + np.linalg.norm(skew.astype(float)))
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= unsure
        change = np.where(near, skew / 2, (inner + values[None, :] * skew) / np.where(near, 1, gaps))
        vectors = vectors + vectors @ change
        for group in clusters(np.abs(np.diff(values)) <= unsure):
            part = vectors[:, group]
            # Without what the cluster's values have in common, double precision resolves their differences.
            apart = part.T @ (wide @ part - values[group].mean() * part)
            vectors[:, group] = part @ np.linalg.eigh(((apart + apart.T) / 2).astype(float))[1][:, ::-1]
        if np.abs(change).max(initial=0) < 1e-17:
            break
    vectors = vectors + vectors @ (one - vectors.T @ vectors) / 2  # small gaps leave the angles a little less than right
    return (values * scale).astype(float), vectors.astype(float)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, kind: str, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that ``add`` makes of blocks of vectors: one a task, added up row by row in Spark."""
    dtype = np.int64 if kind == "long" else np.float64

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                new = add(_matrix(batch.column("x").slice(at, BLOCK), width))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total])], ["row", "part"])

    def merge(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(p.as_py(), dtype) for p in group.column("part")]
        return pa.table({"row": group.column("row")[:1], "part": pa.array([reduce(np.add, parts).tobytes()])})
    schema = "row int, part binary"
    rows = vectors.select("x").mapInArrow(part, schema).groupBy("row").applyInArrow(merge, schema).collect()
    return np.array([np.frombuffer(r.part, dtype) for r in sorted(rows, key=lambda r: r.row)])


def _whole(values: Column) -> Column:
    """The vector in steps of 1/256, or null if it or one of its entries is null or not finite."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.when(F.forall(values, entry), F.transform(values, lambda c: F.floor(c.cast("double") * 256).cast("long")))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """One row per vector and component, the largest spread first.

    ``whitened`` is the vector's place on the component, with mean 0 and variance 1 over
    all different vectors; ``explained`` is the component's share of the total variance.
    ``n`` counts the different vectors. ``deviation`` is the squared distance from their
    mean times n squared, exact, or null where a long can't hold it. ``identity_error`` is
    how far the covariance of the whitened vectors is from the identity.

    Vectors are taken in steps of 1/256. Those that are null, empty, hold a null or an infinite
    entry or none that is a number, or are not as long as most, are left out. Copies of a vector count once
    for the fit and all get their rows. Directions without spread have no component.
    """
    vectors = rows.select(F.col(f"`{id_col}`").alias("vec_id"), _whole(F.col(f"`{vector_col}`")).alias("x")).where("size(x) > 0")
    lengths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths.width if lengths else 1
    vectors = vectors.where(F.size("x") == width)
    different = settled(vectors.select("x").distinct())
    n = different.count()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if n == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = _summed(different, width, "long", lambda x: x.sum(axis=0, keepdims=True))[0]
    mean = sums / n

    def spread(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred
    covariance = _summed(different, width, "double", spread) / n
    values, axes = eigenpairs(covariance)
    total = float(np.trace(covariance))
    kept = int((values[:components] > total * 1e-13).sum())
    explained = values[:kept] / total if kept else values[:0]
    scaled = axes[:, :kept] / np.sqrt(values[:kept])

    def again(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white
    error = float(np.abs(_summed(different, width, "double", again) / n - np.eye(kept)).max()) if kept else 0.0

    def deviations(x: np.ndarray) -> list[int | None]:
        most = n * int(np.abs(x).max()) + int(np.abs(sums).max())
        if width * most * most < 1 << 63:
            return ((n * x - sums) ** 2).sum(axis=1).tolist()
        exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
        return [v if v < 1 << 63 else None for v in exact]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                x = _matrix(block.column("x"), width)
                count = len(x)
                ids = block.column("vec_id").take(pa.array(np.repeat(np.arange(count), kept)))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), count)), pa.array(np.full(count * kept, n)),
                    pa.array(deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(count), kept))),
                    pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, count)),
                    pa.array(np.full(count * kept, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return vectors.mapInArrow(project, schema)
