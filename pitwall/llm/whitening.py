"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors have uncorrelated entries of variance one, in the directions in which the
embeddings vary most.  Those directions are singular vectors of the centred vectors, a
matrix A of far too many rows for one machine.  Its product A'A is small, but squares the
spread of the singular values and loses the small ones.  So A is made orthogonal step by step:

* one pass over the vectors adds up A'A; its Cholesky factor R, with a shift that keeps it
  positive, turns the rows of A into those of A R^-1 by triangular solves;
* more passes do the same with the rows as solved so far, until they are orthogonal;
* all factors multiplied give R with A = Q R, and the singular values and vectors of the
  small matrix R are those of A.

Each pass moves one small matrix per task; vectors stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.shared import staged
from pitwall.llm.vectors import integer_vectors, matrix, total

#: Below this share of the shift, a direction holds rounding errors only.
FLAT = 1e-12


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows * factor^-1 for an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for i in range(len(factor)):
        out[:, i] = (rows[:, i] - out[:, :i] @ factor[:i, i]) / factor[i, i]
    return out


def triangular_factor(gram: Callable[[list[np.ndarray]], np.ndarray], n: int) -> np.ndarray:
    """R with R'R = A'A for a matrix A of ``n`` rows.

    ``gram(factors)`` returns Q'Q for the rows Q of A after triangular solves with all factors.
    """
    product = gram([])
    width = len(product)
    largest = np.linalg.eigvalsh(product)[-1]
    if largest <= 0:
        return np.zeros((width, width))
    # The shift exceeds what rounding can take from the smallest eigenvalue.
    shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 * largest
    factors = [np.linalg.cholesky(product + shift * np.eye(width)).T]
    while True:
        product = gram(factors)
        values, axes = np.linalg.eigh(product)
        flat = values < FLAT
        if np.abs(values[~flat] - 1).max(initial=0) < 1e-6:
            break
        # Directions without variance stay as they are.
        factors.append(np.linalg.cholesky(product + axes[:, flat] @ axes[:, flat].T).T)
    composed = np.eye(width)
    for factor in factors:
        composed = factor @ composed
    # What the rows still lack to be orthogonal is known, and goes into R.
    return (axes * np.sqrt(np.where(flat, 0, values))) @ axes.T @ composed


def whitened(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """The whitened form of ``vectors`` (vec_id, embedding), one row per usable row.

    Entries c count as integers x = floor(scale * c) + offset, so that sums over all vectors
    are exact.  Returns vec_id; n, the number of vectors; deviation, the exact sum of
    (n * x - sum of x)^2 over the entries of a vector; whitened and explained, one value per
    component: the whitened coordinate, and the component's share of the variance; and
    identity_error, by how much the covariance of the whitened vectors misses the identity
    matrix at most.

    Rows with a NULL or empty vector, or a NULL or non-finite entry, are dropped.  Repeated
    rows and rows with equal or NULL ids each count.  Directions without variance have no
    component, so equal vectors get empty lists.  No vectors give no rows.  Vectors of
    different lengths are an error.  Other columns are ignored.
    """
    rows = staged(integer_vectors(vectors.select("vec_id", "embedding"), scale, offset), "integer-vectors")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    sums = total(rows, lambda batch: np.append(matrix(batch).sum(axis=0), batch.num_rows), "long")
    if not sums.size:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums = int(sums[-1]), sums[:-1]

    def deviations(batch: pa.RecordBatch) -> np.ndarray:
        """n times the centred vectors, exactly."""
        return n * matrix(batch, most=2**62 // n) - sums

    def gram(factors: list[np.ndarray]) -> np.ndarray:
        def product(batch: pa.RecordBatch) -> np.ndarray:
            found = deviations(batch) / n
            for factor in factors:
                found = solved(found, factor)
            return found.T @ found

        return total(rows, product, "double").reshape(len(sums), -1)

    _, spreads, axes = np.linalg.svd(triangular_factor(gram, n))
    variances = spreads**2 / n
    kept = min(components, int((spreads > spreads[0] * 1e-11).sum()))
    explained = variances[:kept] / (variances.sum() or 1)
    projection = axes[:kept].T / np.sqrt(variances[:kept])

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        found = np.column_stack([deviations(batch) / n @ projection, np.ones(batch.num_rows)])
        return found.T @ found

    means = total(rows, moments, "double").reshape(kept + 1, -1) / n
    covariance = means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    identity_error = float(np.abs(covariance - np.eye(kept)).max(initial=0))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = deviations(batch), batch.num_rows
            lists = lambda values: pa.ListArray.from_arrays(np.arange(size + 1, dtype="int32") * kept, values.ravel())
            yield pa.record_batch({
                "vec_id": batch.column(0), "n": pa.array(np.full(size, n)),
                # Python's integers, since squares may exceed 64 bits.
                "deviation": pa.array((found.astype(object) ** 2).sum(axis=1).tolist(), pa.decimal128(38, 0)),
                "whitened": lists(found / n @ projection), "explained": lists(np.tile(explained, size)),
                "identity_error": pa.array(np.full(size, identity_error))})

    return rows.mapInArrow(projected, schema)
