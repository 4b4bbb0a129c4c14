"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation of the centred table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import stage

#: Components that are kept.
COMPONENTS = 32
#: Vectors in one block of the matrix.
BLOCK = 4_096
#: Length, as a share of the largest one, below which a direction is rounding noise.
NOISE = 1e-10
#: Share of the largest deviation by which kept components may miss theirs, before the search ends early.
PRECISION = 1e-14


@dataclass(frozen=True)
class Whitening:
    """What a list of ``n`` vectors with sums ``totals`` tells: unit ``components`` as columns, their variances, and the sum of all variances."""

    n: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def centred(x: np.ndarray, n: int, totals: np.ndarray) -> np.ndarray:
    """``n`` times the distance from the mean, exactly."""
    if max(np.abs(x).max(initial=0), np.abs(totals).max(initial=0) / n) * n >= 2**62:
        raise OverflowError("sums of these vectors exceed 64 bits")
    return n * x - totals


def sums(parts: DataFrame, column: str) -> np.ndarray:
    """Sum of a column of lists, place by place; the driver gets one row a place."""
    found = parts.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("at")["value"].to_numpy()


def whole_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where("embedding is not null and forall(embedding, x -> x is not null)")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Principal components of ``embedding array<bigint>``, by falling variance; None for an empty table.

    Covariances are of the given numbers with the number of vectors as the divisor. Each step multiplies
    the centred table X with a direction, and the transposed table with the result, in one read. What a product
    has in common with the earlier ones is removed by way of their directions, so no column as long as the
    table is kept. The steps build a small bidiagonal matrix with the singular values of X. They end once
    all dimensions are used, or the wanted components no longer change.

    Vectors that are null or hold a null take no part; all others must have one length. Repeated rows count each
    time. Directions without variance give no component. Other columns are ignored.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch([pa.array([np.r_[len(batch), matrix(batch["embedding"]).sum(axis=0)]])], ["sums"])

    rows = stage(whole_vectors(vectors).select("embedding"), "vectors")
    found = sums(rows.mapInArrow(total, "sums array<bigint>"), "sums")
    if not len(found):
        return None
    n, totals = int(found[0]), found[1:].astype(np.int64)
    size = len(totals)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = centred(matrix(batch["embedding"].slice(at, BLOCK)), n, totals) / n
                yield pa.record_batch([pa.array([block.tobytes()], pa.binary())], ["block"])

    blocks = stage(rows.mapInArrow(pack, "block binary"), "blocks")

    def product(direction: np.ndarray) -> tuple[float, np.ndarray]:
        """Squared length of X times ``direction``, and the transposed X times that."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + 1)
            for batch in batches:
                for block in batch["block"]:
                    x = np.frombuffer(block.as_py()).reshape(-1, size)
                    u = x @ direction
                    total += np.r_[u @ u, u @ x]
            yield pa.record_batch([pa.array([total])], ["sums"])

        both = sums(blocks.mapInArrow(run, "sums array<double>"), "sums")
        return both[0], both[1:]

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = sum(float((np.frombuffer(block.as_py()) ** 2).sum()) for block in batch["block"])
            yield pa.record_batch([pa.array([[total]])], ["sums"])

    trace = float(sums(blocks.mapInArrow(squares, "sums array<double>"), "sums")[0])
    noise, draw = NOISE * trace**0.5, np.random.default_rng(11)

    def apart(v: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        """``v`` without what it has in common with ``others``; a second turn removes what rounding left."""
        for _ in range(2 if others else 0):
            v = v - np.array(others).T @ (np.array(others) @ v)
        return v

    # right: unit v's. left: directions whose product with X is a unit u; back: the transposed X times that u.
    right, left, back, alpha, beta = [], [], [], [], []
    v = draw.normal(size=size)
    while len(right) < size:
        v = apart(v, right)
        right.append(v / np.linalg.norm(v))
        w = right[-1] - (beta[-1] * left[-1] if beta else 0)
        for _ in range(2 if left else 0):
            w = w - np.array(left).T @ (np.array(back) @ w)
        square, z = product(w)
        length = square**0.5
        if length > noise:
            left.append(w / length)
            back.append(z / length)
            alpha.append(length)
        else:
            left.append(np.zeros(size))
            back.append(np.zeros(size))
            alpha.append(0.0)
        v = apart(back[-1] - alpha[-1] * right[-1], right)
        beta.append(float(np.linalg.norm(v)))
        if beta[-1] <= noise:
            # All that this start reaches is known; another start finds the rest.
            beta[-1], v = 0.0, draw.normal(size=size)
        p, deviation, q = np.linalg.svd(np.diag(alpha) + np.diag(beta[:-1], 1))
        if beta[-1] and len(alpha) > components and (beta[-1] * np.abs(p[-1, :components]) <= PRECISION * deviation[0]).all():
            break
    kept = int((deviation[:components] > noise).sum())
    return Whitening(n, totals, np.array(right).T @ q.T[:, :kept], deviation[:kept] ** 2 / n, trace / n)


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``component, deviation, whitened`` beside the other columns: a row for each vector and component.

    ``whitened`` is the place along the component, from the mean, in standard deviations. ``deviation`` is the
    squared distance from the mean times the squared number of fitted vectors, a whole number.
    Vectors that are null or hold a null are left out; repeated rows are repeated. Columns of the new names are replaced.
    """
    kept = [f for f in vectors.schema.fields if f.name not in ("embedding", "component", "deviation", "whitened")]
    names, k = [*(f.name for f in kept), "component", "deviation", "whitened"], len(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = centred(matrix(batch["embedding"]), fit.n, fit.totals)
            if (x.astype(float) ** 2).sum(axis=1).max() >= 2**63:
                raise OverflowError("squared deviations exceed 64 bits")
            white = x / fit.n @ fit.components / fit.variances**0.5
            of = pa.array(np.repeat(np.arange(len(x)), k))
            number = np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))
            yield pa.record_batch([*(batch[f.name].take(of) for f in kept), pa.array(number), pa.array((x**2).sum(axis=1)).take(of), pa.array(white.ravel())], names)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "component int, deviation bigint, whitened double"])
    return whole_vectors(vectors).select(*[f.name for f in kept], "embedding").mapInArrow(run, schema)


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = centred(matrix(batch["embedding"]), fit.n, fit.totals) / fit.n @ fit.components / fit.variances**0.5
                yield pa.record_batch([pa.array([np.r_[x.sum(axis=0), (x.T @ x).ravel()]])], ["sums"])

    found = sums(whole_vectors(vectors).select("embedding").mapInArrow(run, "sums array<double>"), "sums") / fit.n
    mean = found[:k]
    return float(np.abs(found[k:].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max(initial=0))
