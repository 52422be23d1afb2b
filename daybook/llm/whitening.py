"""Whiten embeddings: project them on their main directions and give each the variance 1."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.contour import largest_eigenpairs

SUMS = "place int, n bigint, sums array<double>"


class Whitening(NamedTuple):
    """What whitening needs: rows fitted on, their mean, variances along the components, these as columns, and all variance."""

    n: int
    mean: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def usable(vector: Column) -> Column:
    """Whether a vector is there, has entries, and has no null or non-finite ones."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector.cast("array<double>"), finite), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _partial_sums(centre: np.ndarray | None):
    """A task's sum of vectors, and with a ``centre`` also of the products of all pairs of centred entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0.0
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0)) - (0 if centre is None else centre)
                total = total + (x.sum(axis=0)[None] if centre is None else np.vstack([x.sum(axis=0), x.T @ x]))
                n += len(x)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total), pa.int64()), pa.array(list(total), pa.list_(pa.float64()))], ["place", "n", "sums"])

    return run


def _added(parts: pa.Table) -> pa.Table:
    sums = _matrix(parts["sums"].combine_chunks()).sum(axis=0)
    return pa.table({"place": parts["place"][:1], "n": pa.array([sum(parts["n"].to_pylist())], pa.int64()), "sums": pa.array([sums], pa.list_(pa.float64()))})


def _sums(vectors: DataFrame, centre: np.ndarray | None) -> tuple[int, np.ndarray]:
    """The tasks' sums added up; what reaches the driver has the size of the covariance, whatever the number of rows."""
    rows = vectors.mapInArrow(_partial_sums(centre), SUMS).groupBy("place").applyInArrow(_added, SUMS).collect()
    return (rows[0]["n"] if rows else 0), np.array([r["sums"] for r in sorted(rows, key=lambda r: r["place"])])


def covariance(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, mean and covariance (divisor n) of a column of usable vectors of one length, centred before multiplying."""
    n, total = _sums(vectors, None)
    if not n:
        return 0, np.zeros(0), np.zeros((0, 0))
    mean = total[0] / n
    sums = _sums(vectors, mean)[1] / n
    return n, mean + sums[0], sums[1:] - np.outer(sums[0], sums[0])


def _of_main_length(vectors: DataFrame, column: str) -> DataFrame:
    """Rows with a usable vector of the most frequent length, the greatest among equals."""
    rows = vectors.where(usable(F.col(column)))
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(column) == (lengths["length"] if lengths else 0))


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Find the ``components`` directions of most variance, numbered by falling variance.

    Only vectors without null or non-finite entries count, and of these only those of the most frequent length. Directions without
    variance are left out, so there may be fewer; there are none for an empty table.
    """
    rows = _of_main_length(vectors, column).select(F.col(column).cast("array<double>").alias("vector"))
    n, mean, spread = covariance(rows)
    variances, directions = largest_eigenpairs(spread, components)
    return Whitening(n, mean, variances, directions, float(np.trace(spread)))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened") -> DataFrame:
    """Add ``name``, the vector's coordinates along the model's components, each with mean 0 and variance 1 over the fitted rows.

    It replaces a column of that name. Null for a vector that has null or non-finite entries or another length than the model's.
    """
    scaled = model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        there = column.drop_null()
        found = iter((_matrix(there) - model.mean) @ scaled if len(there) else ())
        return pa.array([next(found) if ok else None for ok in column.is_valid().to_pylist()], pa.list_(pa.float64()))

    vector = F.col(f"`{column}`")
    fits = usable(vector) & (F.size(vector) == len(model.mean))
    return vectors.withColumn(name, project(F.when(fits, vector.cast("array<double>"))))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity: the largest absolute difference of an entry."""
    n, _, spread = covariance(whitened.where(F.col(column).isNotNull()).select(column))
    return float(np.abs(spread - np.eye(len(spread))).max(initial=0.0)) if n else 0.0
