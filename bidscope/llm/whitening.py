"""Whiten embeddings: project them on their principal components, each with unit variance.

Entries become whole numbers first, so counts, sums and deviations are exact.  The
covariance is taken over the distinct vectors, in one pass for their mean and one
for the products of what is left without it.  Tasks add up their own products, and
one matrix, whose size depends on the dimension alone, reaches the driver.

There the components are found by spectral divide and conquer (Nakatsukasa and
Higham, 2013).  The polar factor of the covariance less a shift has the
eigenvalues 1 and -1, and so gives the projector on the components above the
shift.  Both invariant subspaces are split in the same way until one component is
left in each.  The polar factor comes from the QDWH iteration, which needs only QR
decompositions and ends within seven steps.

Defined cases: rows whose vector is null, or holds a null, NaN or infinite entry,
are left out, as are those of another length than most vectors have; repeated
vectors count once in the covariance and all get their rows; directions without
spread are no components, so equal vectors alone, or an empty table, give an empty
result; entries beyond 2^40 count as that; a deviation too large for a long is null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm.corpus import saved_table
from bidscope.sources.tables import read_table

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
# A component's variance is more than this share of the greatest one.
LEAST_SPREAD = 1e-9
_FARTHEST = 2.0**40


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix by the QDWH iteration."""
    n = len(a)
    x, eye = a / (np.linalg.norm(a) or 1.0), np.eye(n)
    # A lower bound of the singular values, which each step moves towards 1.
    low = 1e-17
    while abs(1 - low) > 1e-15:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a_k = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b_k = (a_k - 1) ** 2 / 4
        c_k = a_k + b_k - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c_k) * x, eye]))
        x = b_k / c_k * x + (a_k - b_k / c_k) / np.sqrt(c_k) * (q[:n] @ q[n:].T)
        x = (x + x.T) / 2
        low = min(1.0, low * (a_k + b_k * square) / (1 + c_k * square))
    return x


def _range_of(projector: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """An orthonormal basis of what a projector leaves in place."""
    basis = rng.standard_normal((len(projector), size))
    for _ in range(2):
        basis, _ = np.linalg.qr(projector @ basis)
    return basis


def _split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces, that of the greater eigenvalues first; none if all eigenvalues are equal."""
    n, scale = len(a), np.linalg.norm(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    if spread <= 1e-15 * scale:
        return None
    best, least = None, np.inf
    # The median halves the work; a shift that meets an eigenvalue is moved.
    for shift in [np.median(np.diag(a)), middle, *(middle + spread * rng.uniform(-0.5, 0.5, 20))]:
        projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        size = round(np.trace(projector))
        if not 0 < size < n:
            continue
        upper = _range_of(projector, size, rng)
        lower = _range_of(np.eye(n) - upper @ upper.T, n - size, rng)
        coupling = np.linalg.norm(lower.T @ a @ upper)
        if coupling < least:
            best, least = (upper, lower), coupling
        if least <= 1e-15 * n * scale:
            break
    return best


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    rng = np.random.default_rng(0)
    done: list[np.ndarray] = []
    # Subspaces still to split; the one with the greatest eigenvalues is last.
    waiting = [np.eye(len(covariance))]
    while waiting and sum(b.shape[1] for b in done) < count:
        basis = waiting.pop()
        halves = _split(basis.T @ covariance @ basis, rng) if basis.shape[1] > 1 else None
        if halves is None:
            done.append(basis)
        else:
            waiting += [basis @ halves[1], basis @ halves[0]]
    vectors = np.linalg.qr(np.hstack([np.zeros((len(covariance), 0)), *done]))[0]
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], vectors[:, order]


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as 64-bit whole numbers, one after another in ``x``."""
    for batch in batches:
        lists = batch.column(1)
        sizes = np.array(lists.value_lengths().fill_null(0))
        values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        ends = np.cumsum(sizes)
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
        fit = np.flatnonzero((bad[ends] == bad[ends - sizes]) & (sizes > 0))
        whole = np.floor(SCALE * np.clip(np.nan_to_num(values), -_FARTHEST, _FARTHEST)).astype("<i8") + OFFSET
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(fit)), pa.array([whole[ends[i] - sizes[i] : ends[i]].tobytes() for i in fit.tolist()], pa.binary())],
            names=["vec_id", "x"],
        )


def _matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            yield part, np.frombuffer(b"".join(part.column("x").to_pylist()), "<i8").reshape(-1, dims)


def _sums(distinct: DataFrame, dims: int) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(dims, np.int64)
        for _, x in _matrices(batches, dims):
            n, total = n + len(x), total + x.sum(0)
        yield pa.RecordBatch.from_pydict({"dim": np.arange(dims), "n": np.full(dims, n), "total": total})

    rows = distinct.mapInArrow(add, "dim long, n long, total long").groupBy("dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = sorted(rows.collect())
    return found[0].n, np.array([r.total for r in found], np.int64)


def _covariance(distinct: DataFrame, n: int, dims: int, project) -> np.ndarray:
    """The mean product of each two columns of ``project(vectors)``, which have mean zero."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches, dims):
            y = project(x)
            total = y.T @ y + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "products": [r.tobytes() for r in total]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p, np.float64) for p in table.column("products").to_pylist())
        return pa.table({"row": table.column("row")[:1], "products": pa.array([total.tobytes()], pa.binary())})

    schema = "row long, products binary"
    rows = distinct.mapInArrow(multiply, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([np.frombuffer(r.products, np.float64) for r in sorted(rows, key=lambda r: r.row)]) / n


def whitened(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, of ``vectors`` with ``vec_id`` and ``embedding``.

    ``whitened`` is the vector's place on the component in standard deviations,
    ``explained`` the component's share of all variance and ``deviation`` the exact
    sum of ``(n x - S)^2`` over the dimensions.  ``identity_error`` tells how far the
    covariance of the whitened values is from the identity.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = saved_table(vectors.select("vec_id", "embedding").mapInArrow(_whole_numbers, f"vec_id {id_type}, x binary"), "whole-vectors")
    sizes = rows.groupBy(F.length("x").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    usual = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    if usual is None:
        return spark.createDataFrame([], schema)
    dims = usual.size // 8
    rows = rows.where(F.length("x") == usual.size)
    distinct = saved_table(rows.select("x").distinct(), "distinct-vectors")
    n, total = _sums(distinct, dims)
    mean = total / n
    covariance = _covariance(distinct, n, dims, lambda x: x - mean)
    values, basis = principal_components(covariance, min(count, dims))
    real = values > LEAST_SPREAD * max(values[0], 0)
    if not real.any():
        return spark.createDataFrame([], schema)
    values, scaled = values[real], basis[:, real] / np.sqrt(values[real])
    explained = values / np.trace(covariance)
    error = float(np.abs(_covariance(distinct, n, dims, lambda x: (x - mean) @ scaled) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for part, x in _matrices(batches, dims):
            fits = ((n * (x - mean)) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            deviation = ((n * x - total) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([
                part.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * k, n)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)), pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their 16 principal components."""
    return whitened(read_table(spark, base_dir, "embeddings"))
