"""Embedding whitening by singular values of the centred vectors.

The covariance matrix is never formed.  Tasks reduce their centred vectors to
triangles by blockwise QR, and rounds of merging leave one triangle R, no
larger than the number of dimensions squared.  Householder steps make it
bidiagonal, the dqds iteration finds its squared singular values to high
relative accuracy, and a twisted factorisation per value gives its direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.tables import stage

EPS = np.finfo(float).eps
# Triangles merged in one task per round.
FAN_IN = 16
# Directions are told apart by twisted factorisation down to this overlap.
MOST_OVERLAP = 1e-10


def triangle(blocks: list[np.ndarray]) -> np.ndarray:
    """The square R of a QR factorisation of the stacked ``blocks``."""
    r = np.linalg.qr(np.vstack(blocks), mode="r")
    return np.vstack([r, np.zeros((r.shape[1] - len(r), r.shape[1]))])


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of r = U B V' by Householder reflections."""
    b, v = r.copy(), np.eye(len(r))

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for i in range(len(b)):
        u = reflector(b[i:, i])
        b[i:, i:] -= 2 * np.outer(u, u @ b[i:, i:])
        if i + 2 < len(b):
            w = reflector(b[i, i + 1:])
            b[i:, i + 1:] -= 2 * np.outer(b[i:, i + 1:] @ w, w)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ w, w)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first, by dqds."""
    found, parts = [], [(0.0, diagonal ** 2, above ** 2)]
    while parts:
        total, q, e = parts.pop()
        while len(q):
            n = len(q)
            if n == 1:
                found.append(total + q[0])
                break
            small = np.flatnonzero(e <= (10 * EPS) ** 2 * (total + np.minimum(q[:-1], q[1:])))
            if len(small):  # the matrix falls apart here
                cut = int(small[-1]) + 1
                parts.append((total, q[:cut], e[:cut - 1]))
                q, e = q[cut:], e[cut:]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            # Smallest eigenvalue of the last two rows: a good guess, tried smaller when too large.
            mean, product = (q[-2] + q[-1] + e[-1]) / 2, q[-2] * q[-1]
            shift = product / (mean + np.sqrt(max(mean * mean - product, 0.0)))
            for tried in (shift, 0.9 * shift, 0.5 * shift, 0.1 * shift, 0.0):
                step = _dqds_step(q, e, tried)
                if step is not None:
                    (q, e), total = step, total + tried
                    break
    return np.sort(found)[::-1]


def _dqds_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One differential quotient-difference step, or None if ``shift`` exceeds the smallest value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of B'B for the eigenvalue ``value``, B being upper bidiagonal.

    B'B - value is factorised from the top and from the bottom; the two meet
    where the remainder is smallest, and the vector follows by substitution.
    """
    n, least = len(diagonal), EPS * max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    a = np.where(np.abs(diagonal) < least, least, diagonal)
    d, ell = a * a, above / a[:-1]
    nonzero = lambda x: x if abs(x) > least * least else least * least
    s, p, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        down[i] = d[i] * ell[i] / nonzero(s[i] + d[i])
        s[i + 1] = down[i] * ell[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / nonzero(d[i] * ell[i] ** 2 + p[i + 1])
        up[i] = ell[i] * ratio
        p[i] = p[i + 1] * ratio - value
    twist = int(np.abs(s + p + value).argmin())
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def directions(r: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Up to ``wanted`` right singular vectors of ``r`` (columns), their squared singular values, and the sum of all.

    Values that are zero up to rounding have no direction.  Where values lie
    so close that their vectors overlap, the vectors are made orthogonal
    within the space that they span together.
    """
    scale = np.abs(r).max(initial=0.0)
    if not scale:
        return np.zeros((len(r), 0)), np.zeros(0), 0.0
    diagonal, above, v = bidiagonalise(r / scale)
    values = squared_singular_values(diagonal, above)
    total = values.sum()
    values = values[values > (len(r) * EPS) ** 2 * values[0]]
    vectors = np.stack([twisted_vector(diagonal, above, x) for x in values], axis=1)
    overlap = np.abs(vectors.T @ vectors - np.eye(len(values)))
    if overlap[:wanted].max(initial=0.0) > MOST_OVERLAP:
        vectors = _separated(diagonal, above, values, vectors, overlap)
    return v @ vectors[:, :wanted], values[:wanted] * scale ** 2, total * scale ** 2


def _separated(diagonal, above, values, vectors, overlap) -> np.ndarray:
    """Orthogonal vectors for runs of values whose ``vectors`` overlap, by inverse iteration on the whole run."""
    b = np.diag(diagonal) + np.diag(above, 1)
    square, start, rng = b.T @ b, 0, np.random.default_rng(7)
    while start < len(values):
        end = start + 1
        while end < len(values) and (overlap[start:end, end:].max(initial=0.0) > MOST_OVERLAP
                                     or values[end - 1] - values[end] < 1e-12 * values[0]):
            end += 1
        if end > start + 1:
            near = square - (values[start:end].mean() + 1e-10 * values[0]) * np.eye(len(b))
            basis = rng.standard_normal((len(b), end - start))
            for _ in range(4):
                basis = np.linalg.qr(np.linalg.solve(near, basis))[0]
            inner = np.linalg.eigh(basis.T @ square @ basis)[1][:, ::-1]
            vectors[:, start:end] = basis @ inner
        start = end
    return vectors


def _arrays(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whiten(vectors: DataFrame, components: int = 16, id_column: str = "vec_id",
           vector_column: str = "vector") -> DataFrame:
    """Every vector in whitened coordinates, one row per component.

    ``vectors`` holds whole numbers (array of long), such as embeddings scaled
    and rounded, so that sums are exact.  Each distinct vector counts once in
    the fit.  Columns: vec_id, component (from 1, by falling variance), n (the
    distinct vectors), deviation (sum over dimensions of (n * x - S)^2, S
    being the sums of the fit; null where it exceeds a long), whitened (the
    centred vector along the component, divided by the standard deviation
    there), explained (the component's share of all variance) and
    identity_error (largest entry of the whitened covariance minus the
    identity, measured on the fit).

    Vectors that are null, empty or hold a null take no part, nor do those of
    another length than most.  Components without variance are left out, so
    equal vectors, or a single one, give no rows.  Null ids are kept.
    """
    spark = vectors.sparkSession
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    rows = (vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("x"))
            .where(F.col("x").isNotNull() & (F.size("x") > 0) & ~F.exists("x", F.isnull)))
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], schema)
    d = length["length"]
    rows = rows.where(F.size("x") == d)
    fit = stage(rows.select("x").distinct(), "distinct_vectors")

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(d, np.int64)
        for batch in batches:
            n, sums = n + len(batch), sums + _arrays(batch.column(0)).sum(axis=0)
        yield pa.record_batch([pa.array([n]), pa.array([sums.tolist()])], names=["n", "sums"])

    dimensions = [F.sum(F.get("sums", F.lit(i))) for i in range(d)]
    n, *sums = fit.mapInArrow(sum_up, "n long, sums array<long>").agg(F.sum("n"), *dimensions).first()
    sums = np.array(sums, np.int64)
    centred = lambda column: (n * _arrays(column) - sums) / n

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        r = np.zeros((d, d))
        for batch in batches:
            if len(batch):
                r = triangle([r, centred(batch.column(0))])
        yield pa.record_batch([pa.array([r.ravel().tolist()])], names=["r"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"r": [triangle([np.reshape(r, (d, d)) for r in group["r"]]).ravel()]})

    triangles = stage(fit.mapInArrow(reduce_rows, "r array<double>"), "triangles")
    while (left := triangles.count()) > 1:
        group = F.pmod(F.xxhash64("r"), F.lit(-(-left // FAN_IN)))
        triangles = stage(triangles.groupBy(group.alias("part")).applyInPandas(merge, "r array<double>"), "triangles")
    axes, values, total = directions(np.reshape(triangles.first()["r"], (d, d)), components)
    scaled, explained = axes / np.sqrt(values / n), (values / total if total else values).tolist()
    k = len(explained)
    if not k:
        return spark.createDataFrame([], schema)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((k, k))
        for batch in batches:
            white = centred(batch.column(0)) @ scaled
            held += white.T @ white
        yield pa.record_batch([pa.array(np.arange(k * k)), pa.array(held.ravel())], names=["entry", "held"])

    covariance = np.zeros(k * k)  # k * k numbers, however many vectors
    for row in fit.mapInArrow(products, "entry long, held double").groupBy("entry").agg(F.sum("held")).collect():
        covariance[row[0]] = row[1] / n
    error = float(np.abs(covariance.reshape(k, k) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            away = n * _arrays(batch.column(1)) - sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 9.2e18
            deviation = pa.array((away ** 2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(batch)), k)
            yield pa.record_batch([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(each), n)), deviation.take(pa.array(each)),
                pa.array(((away / n) @ scaled).ravel()), pa.array(explained * len(batch)),
                pa.array(np.full(len(each), error))], names=[f.split()[0] for f in schema.split(", ")])

    return rows.mapInArrow(project, schema)
