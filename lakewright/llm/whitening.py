"""Whitening of embeddings: their leading principal components, each with variance one.

The components are eigenvectors of the covariance, found by the Jacobi-Davidson method.
The covariance itself is never formed: it is known by its products with a few vectors at a
time, which Spark sums over all embeddings, centred before they are multiplied. The driver
holds arrays as long as one embedding, never as long as the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.session import cut_lineage

#: Embeddings become whole numbers: floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Passes over the data for one set of correction equations, and sets of them at most.
INNER, OUTER = 8, 200
#: Partial sums that reach the driver for one product.
SUMS = 8
#: A component with less of the largest variance than this has none.
FLAT = 1e-12


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """`id` and `x`, a whole number for each entry, of the vectors to be whitened."""
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = vectors.where((F.size(vector_col) > 0) & finite).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    usual = kept.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    x = F.transform("v", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    return kept.where(F.size("v") == (usual["n"] if usual else 0)).select("id", x.alias("x"))


def _packed(rows: DataFrame) -> DataFrame:
    """Many vectors in one row: their ids, and their entries as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            for i in range(0, len(x), step := max(1, (4 << 20) // x[:1].nbytes)):
                ids = pa.ListArray.from_arrays([0, len(x[i : i + step])], batch["id"][i : i + step])
                yield pa.RecordBatch.from_arrays([ids, pa.array([x[i : i + step].tobytes()], pa.binary())], names=["ids", "x"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"ids array<{kind}>, x binary")


def _sum_over(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `part(x)` over all blocks of vectors; a task adds its own up first."""

    def add(column: str, value: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch[column].to_pylist():
                new = value(data)
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    own = blocks.select("x").mapInArrow(partial(add, "x", lambda data: part(np.frombuffer(data, np.int64).reshape(-1, width))), "part binary")
    kind = part(np.zeros((1, width), np.int64))
    added = own.repartition(SUMS).mapInArrow(partial(add, "part", lambda data: np.frombuffer(data, kind.dtype)), "part binary")
    return sum((np.frombuffer(r["part"], kind.dtype) for r in added.collect()), np.zeros(kind.size, kind.dtype)).reshape(kind.shape)


def _outside(known: np.ndarray, new: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what `new` adds to the orthonormal columns of `known`."""
    size = np.linalg.norm(new, axis=0)
    new = new[:, size > 0] / size[size > 0]
    for _ in range(2):  # the second time removes what rounding left
        new = new - known @ (known.T @ new)
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-8]
    return new


def _corrections(product: Callable[[np.ndarray], np.ndarray], known: np.ndarray, theta: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Solve the projected equations (V - theta) t = -residual for all columns at once by MINRES.

    Both sides, and the solution, are kept orthogonal to `known`. Every step takes one product.
    """

    def project(x):
        return x - known @ (known.T @ x)

    tiny = np.finfo(float).tiny
    b = project(-residual)
    beta = np.linalg.norm(b, axis=0)
    v, before = b / np.maximum(beta, tiny), np.zeros_like(b)
    t, w, w_before = np.zeros_like(b), np.zeros_like(b), np.zeros_like(b)
    cos, sin, cos_before, sin_before = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    rest, last = beta.copy(), np.zeros_like(beta)
    for _ in range(INNER):
        # The next Lanczos vector.
        z = project(product(v) - v * theta)
        alpha = (v * z).sum(0)
        z = z - v * alpha - before * last
        following = np.linalg.norm(z, axis=0)
        # The two rotations before this one, and the new one, make the tridiagonal matrix triangular.
        far, upper = sin_before * last, cos_before * last
        near, corner = cos * upper + sin * alpha, cos * alpha - sin * upper
        size = np.maximum(np.hypot(corner, following), tiny)
        cos_before, sin_before, cos, sin = cos, sin, corner / size, following / size
        w_before, w = w, (v - w * near - w_before * far) / size
        t = t + w * (cos * rest)
        rest = -sin * rest
        before, v, last = v, z / np.maximum(following, tiny), following
    return project(t)


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], width: int, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and their eigenvectors as columns.

    product: multiplies a symmetric matrix, without negative eigenvalues, by the columns given.
    Converged pairs are locked: they leave the search space, which stays orthogonal to them.
    The search ends when all residuals are as small as rounding allows. Raises RuntimeError if that
    takes more than OUTER rounds.
    """
    count = min(count, width)
    values, locked = np.zeros(0), np.zeros((width, 0))
    basis = _outside(locked, np.random.default_rng(seed).standard_normal((width, min(width, count + 4))))
    image = product(basis)
    for _ in range(OUTER):
        inner = basis.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = image - basis * theta
        residual -= locked @ (locked.T @ residual)
        most = max(*values[:1], theta[0], np.finfo(float).tiny)
        small = np.linalg.norm(residual, axis=0) <= 8 * width * np.finfo(float).eps * most
        done = min(int(np.argmin([*small, False])), count - len(values))
        values, locked = np.concatenate([values, theta[:done]]), np.hstack([locked, basis[:, :done]])
        missing = count - len(values)
        if not missing:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        room = slice(done, done + 3 * missing + 4)
        basis, image, theta, residual = basis[:, room], image[:, room], theta[room], residual[:, room]
        wanted = np.hstack([locked, basis[:, :missing]])
        new = _outside(np.hstack([locked, basis]), _corrections(product, wanted, theta[:missing], residual[:, :missing]))
        if not new.shape[1]:  # nothing to add but chance directions, or fresh products if the space is full
            new = _outside(np.hstack([locked, basis]), np.random.default_rng(seed + 1).standard_normal((width, missing)))
        basis = np.hstack([basis, new])
        image = product(basis) if not new.shape[1] else np.hstack([image, product(new)])
    raise RuntimeError(f"{len(values)} of {count} components converged in {OUTER} rounds")


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The leading principal components of all vectors, scaled to variance one.

    Returns, per vector: `id_col`, `n` (vectors that took part), `deviation` (sum over the
    dimensions of (n*x - S)^2, exact; x are the entries as whole numbers, S their sums),
    `whitened` (one number for each component, by falling variance), `explained` (share of
    each component in the whole variance) and `identity_error` (largest absolute entry of the
    covariance of `whitened` minus the identity).

    Vectors that are NULL, empty, hold NULL or non-finite entries, or have another length than most
    are left out. Repeated rows count each time. Directions without variance can't be
    whitened and are no components, so equal vectors alone have an empty `whitened`. No
    vectors give no rows. Other columns are ignored.
    """
    rows = _whole_numbers(vectors, id_col, vector_col)
    blocks = cut_lineage(_packed(rows))
    first = blocks.select(F.octet_length("x").alias("bytes"), F.size("ids").alias("n")).first()
    width = first["bytes"] // 8 // first["n"] if first else 1
    sums = _sum_over(blocks, width, lambda x: np.append(x.sum(0), len(x)))
    n, total = int(sums[-1]), [int(s) for s in sums[:-1]]
    base = np.array([s // n if n else 0 for s in total], np.int64)
    over = [s - n * int(b) for s, b in zip(total, base, strict=True)]
    rest = np.array([o / n if n else 0.0 for o in over])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - rest  # whole numbers first, so that nothing is lost to rounding

    def product(b: np.ndarray) -> np.ndarray:
        def part(x):
            c = centred(x)
            return c.T @ (c @ b)

        return _sum_over(blocks, width, part) / n

    scaled, explained, error = np.zeros((width, 0)), [], 0.0
    if n:
        trace = float(_sum_over(blocks, width, lambda x: np.square(centred(x)).sum(0)).sum()) / n
        if trace > 0:
            values, axes = leading_eigenvectors(product, width, components)
            real = values > FLAT * values[0]
            scaled, explained = axes[:, real] / np.sqrt(values[real]), (values[real] / trace).tolist()

            def gram(x):
                w = centred(x) @ scaled
                return w.T @ w

            error = float(np.abs(_sum_over(blocks, width, gram) / n - np.eye(len(explained))).max())
    kind = rows.schema["id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch["ids"], batch["x"].to_pylist(), strict=True):
                x = np.frombuffer(data, np.int64).reshape(len(ids), width)
                away = x - base
                if width * (n * (float(abs(away).max()) + 1)) ** 2 >= 2.0**62:
                    away = away.astype(object)  # whole numbers of any size
                squares = ((n * away - np.array(over, away.dtype)) ** 2).sum(1)
                w = centred(x) @ scaled
                at = np.arange(len(x) + 1, dtype=np.int32) * w.shape[1]
                columns = [ids.values, pa.array([str(s) for s in squares]), pa.ListArray.from_arrays(pa.array(at), pa.array(w.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "deviation", "whitened"])

    found = blocks.mapInArrow(project, f"id {kind}, deviation string, whitened array<double>")
    return found.select(
        F.col("id").alias(id_col),
        F.lit(n).cast("bigint").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
