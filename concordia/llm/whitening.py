"""Whiten vectors: uncorrelated components of unit variance.

The covariance comes from variances alone.  With the exact sum of squares of
every centred dimension and of every sum of two dimensions, half the variance
of the sum less both variances is the covariance of the two.  Vectors are
rounded to whole numbers first, so all of these sums are exact, whatever the
order in which tasks add them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import saved

STEPS = 64  # steps to one unit of a component
SHIFT = 1_000_000  # added to each rounded component
HALF = 24  # squares are added up in halves of this many bits
BLOCK = 512  # vectors squared at once
LARGEST = float(1 << 55)  # components beyond can't be held as whole numbers


def _whole(df: DataFrame) -> DataFrame:
    """``vec_id`` and whole-number vector ``x`` of the rows that can take part."""
    vector = F.transform("embedding", lambda c: c.cast("double"))
    good = F.forall(vector, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)) & ~F.isnan(c)) & (F.size(vector) > 0)
    rows = df.filter(F.coalesce(good, F.lit(False)))
    return rows.select("vec_id", F.transform(vector, lambda c: F.floor(c * STEPS) + F.lit(SHIFT)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class Centre:
    """Turns vectors x into n * x - sum, exactly."""

    def __init__(self, n: int, sums: list[int]) -> None:
        self.n, (self.near, self.rest) = n, np.array([divmod(s, n) for s in sums], np.int64).T

    def exact(self, x: np.ndarray) -> np.ndarray:
        """As 64-bit numbers where they leave room for sums of two and for squares, else as Python's."""
        moved = x - self.near
        if len(x) and int(np.abs(moved).max()) * self.n >= 1 << 44:
            moved = moved.astype(object)
        return moved * self.n - self.rest

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """x less its mean."""
        return (x - self.near) - self.rest / self.n


def squares(values: np.ndarray, axis: int) -> list[int]:
    """Exact sums of squares along an axis of at most 2^14 whole numbers."""
    high, low = values >> HALF, values & ((1 << HALF) - 1)
    parts = ((high * high).sum(axis), (high * low).sum(axis), (low * low).sum(axis))
    return [(int(a) << 2 * HALF) + (int(b) << HALF + 1) + int(c) for a, b, c in zip(*parts)]


def _summed(fit: DataFrame, kind: str, add: Callable[[np.ndarray], np.ndarray | list]) -> list:
    """Sums over all vectors of what ``add`` gives for a block, place by place."""
    python = {"decimal(38,0)": lambda v: Decimal(int(v)), "double": float}[kind]
    arrow = {"decimal(38,0)": pa.decimal128(38, 0), "double": pa.float64()}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _matrix(batch.column(0)) if batch.num_rows else []
            for i in range(0, len(x), BLOCK):
                new = np.array(add(x[i : i + BLOCK]), None if kind == "double" else object)
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(map(python, total), arrow)], names=["place", "value"])

    rows = fit.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return [r.value for r in rows.orderBy("place").collect()]  # one row for each sum


def covariance(fit: DataFrame, centre: Centre) -> list[list[int]]:
    """n^3 times the covariance matrix of distinct vectors ``x``, exact."""
    size = len(centre.near)
    left, right = np.triu_indices(size, 1)

    def add(x: np.ndarray) -> list[int]:
        z = centre.exact(x)
        return squares(z, 0) + [s for i in range(size - 1) for s in squares(z[:, i, None] + z[:, i + 1 :], 0)]

    sums = list(map(int, _summed(fit, "decimal(38,0)", add)))
    matrix = [[0] * size for _ in range(size)]
    for i in range(size):
        matrix[i][i] = sums[i]
    for i, j, both in zip(left, right, sums[size:]):
        matrix[i][j] = matrix[j][i] = (both - sums[i] - sums[j]) // 2  # always even
    return matrix


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each vector's first ``components`` whitened components.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows whose vector is NULL,
    empty, or holds a NULL, non-finite or huge (2^55 or more) component are
    left out, as are vectors of another length than most.  The fit sees each
    distinct vector once.  Components without variance can't be scaled and are
    left out, so a single distinct vector gives no rows, nor does an empty
    table.

    Returns for each row and component ``vec_id``, ``component`` (from 1, most
    variance first), ``n`` (distinct vectors), ``deviation`` (exact sum of
    squares of n times the vector less the sum of all), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the
    whitened vectors' covariance is from the identity).
    """
    result = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = _whole(vectors)
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    usual = fit.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows, fit = (df.filter(F.size("x") == usual["size"]) for df in (rows, fit))
    sums = _summed(fit, "decimal(38,0)", lambda x: x.sum(0))
    centre = Centre(usual["n"], list(map(int, sums)))
    exact = covariance(fit, centre)
    values, axes = np.linalg.eigh(np.array([[float(Fraction(c, centre.n**3)) for c in row] for row in exact]))
    found = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > 1e-12 * values.max()]
    if not found:
        return vectors.sparkSession.createDataFrame([], result)
    scale, share = axes[:, found] / np.sqrt(values[found]), values[found] / values.sum()

    def products(x: np.ndarray) -> np.ndarray:
        w = centre.scaled(x) @ scale
        return np.concatenate([w.sum(0), (w.T @ w).reshape(-1)])

    moments = np.array(_summed(fit, "double", products)) / centre.n
    mean, second = moments[: len(found)], moments[len(found) :].reshape(len(found), -1)
    error = float(np.abs(second - np.outer(mean, mean) - np.eye(len(found))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                x = _matrix(block.column(1))
                rows = np.repeat(np.arange(len(x)), len(found))
                deviation = pa.array(map(Decimal, squares(centre.exact(x), 1)), pa.decimal128(38, 0))
                columns = [
                    block.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, len(found) + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), centre.n)), deviation.take(pa.array(rows)), pa.array((centre.scaled(x) @ scale).reshape(-1)),
                    pa.array(np.tile(share, len(x))), pa.array(np.full(len(rows), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split(" ")[0] for c in result.split(", ")])

    return rows.mapInArrow(project, result)
