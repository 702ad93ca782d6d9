"""PCA whitening: centre embeddings and project them onto their principal components, each scaled to unit variance.

Spark computes the mean first and then sums the products of the centred vectors, so a large common offset causes no
loss of precision. Only the covariance matrix is collected; its size depends on the dimension, not on the row count.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.llm.kernels.eigen import compute_eigenpairs

logger = logging.getLogger(__name__)

# Components with less than this fraction of the largest variance contain only rounding noise.
_VARIANCE_TOLERANCE = 1e-13
# Larger values could overflow the sum of squares.
_MAX_ABS_VALUE = 1e140


class Covariance(NamedTuple):
    """The population covariance `matrix` of `n` vectors. Their mean is `origin + offset`, in double-double precision."""

    n: int
    origin: np.ndarray
    offset: np.ndarray
    matrix: np.ndarray

    @staticmethod
    def of(df: DataFrame, vector: Column, origin: np.ndarray) -> Covariance:
        """Compute in one pass the covariance of valid vectors with the dimension of `origin`, their approximate mean."""
        size = len(origin) + 1

        def sum_outer_products(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, size))
            for batch in batches:
                vectors, _ = _extract_valid_vectors(batch["vector"], size - 1)
                augmented = np.column_stack([vectors - origin, np.ones(len(vectors))])
                total += augmented.T @ augmented
            indices = np.flatnonzero(np.triu(total))
            yield pa.record_batch({"cell": indices, "total": total.ravel()[indices]})

        partial_sums = df.select(_as_double_array(vector)).mapInArrow(
            sum_outer_products, "cell long, total double"
        )
        sums = partial_sums.groupBy("cell").sum("total").toArrow()
        upper = np.bincount(
            *(column.to_numpy() for column in sums.columns), size * size
        ).reshape(size, size)
        n = int(upper[-1, -1])
        means = (upper + np.triu(upper, 1).T) / max(n, 1)
        offset = means[-1, :-1]
        return Covariance(n, origin, offset, means[:-1, :-1] - np.outer(offset, offset))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform. `components` has unit eigenvectors as columns, sorted by descending `variances`."""

    covariance: Covariance
    components: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        vector: Column | str = "embedding",
        n_components: int | None = None,
    ) -> Whitening:
        """Fit on all valid vectors in a column, including duplicates. No other column is read.

        A vector is invalid if it is null or empty, has an element that is null, non-finite or above 1e140 in magnitude,
        or does not have the most common dimension (the largest, on a tie). Zero-variance directions cannot be whitened
        and are dropped, so empty input or identical vectors give no components. The basis among components with equal
        variance is arbitrary.
        """
        covariance = Covariance.of(df, vector, _approximate_mean(df, vector))
        if not covariance.n:
            return cls(covariance, np.zeros((0, 0)), np.zeros(0))
        eigenvalues, eigenvectors, errors = compute_eigenpairs(covariance.matrix)
        logger.info("Errors of the eigenvectors, from single precision on: %s", errors)
        selected = np.flatnonzero(
            eigenvalues > max(_VARIANCE_TOLERANCE * eigenvalues[0], 0)
        )[:n_components]
        return cls(covariance, eigenvectors[:, selected], eigenvalues[selected])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.covariance.matrix)

    def whitened(self, vector: Column | str = "embedding") -> Column:
        """Return the whitened vector, with one value per component, or null if it is invalid. Supports streaming."""
        (_, origin, offset, _), projection = self.covariance, self.components / np.sqrt(
            self.variances
        )

        @F.arrow_udf("array<double>")
        def project(column: pa.Array) -> pa.Array:
            vectors, is_valid = _extract_valid_vectors(column, len(origin))
            offsets = np.append(0, np.cumsum(is_valid) * projection.shape[1]).astype(
                np.int32
            )
            coordinates = (vectors - origin - offset) @ projection
            return pa.ListArray.from_arrays(
                offsets, coordinates.ravel(), mask=pa.array(~is_valid)
            )

        return project(_as_double_array(vector))

    def identity_error(
        self, df: DataFrame, vector: Column | str = "embedding"
    ) -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        if not len(self.variances):
            return 0.0
        whitened_cov = Covariance.of(
            df, self.whitened(vector), np.zeros(len(self.variances))
        ).matrix
        return float(np.abs(whitened_cov - np.eye(len(whitened_cov))).max())


def _as_double_array(vector: Column | str) -> Column:
    return (
        (F.col(vector) if isinstance(vector, str) else vector)
        .cast("array<double>")
        .alias("vector")
    )


def _extract_valid_vectors(
    column: pa.Array, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors of the given dimension as matrix rows, and a boolean mask of their input positions."""
    is_valid = (pc.list_value_length(column).fill_null(0).to_numpy() == dimension) & (
        dimension > 0
    )
    vectors = (
        column.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), dimension)
    )
    is_finite = (np.abs(vectors) <= _MAX_ABS_VALUE).all(axis=1)
    is_valid[np.flatnonzero(is_valid)] = is_finite
    return vectors[is_finite], is_valid


def _approximate_mean(df: DataFrame, vector: Column | str) -> np.ndarray:
    """Return the mean of the vectors with the most common dimension, up to rounding error."""

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in (
                pc.list_value_length(batch["vector"]).drop_null().unique().to_pylist()
            ):
                vectors, _ = _extract_valid_vectors(batch["vector"], dimension)
                if len(vectors):
                    yield pa.record_batch(
                        {"n": [len(vectors)], "sums": [vectors.sum(axis=0)]}
                    )

    partial_sums = df.select(_as_double_array(vector)).mapInArrow(
        sum_vectors, "n long, sums array<double>"
    )
    exploded = partial_sums.select(
        "n",
        F.size("sums").alias("dimension"),
        F.posexplode("sums").alias("place", "total"),
    )
    totals = (
        exploded.groupBy("dimension", "place")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .collect()
    )
    counts = {row.dimension: row.n for row in totals}
    dimension = max(counts, key=lambda length: (counts[length], length), default=0)
    if len(counts) > 1:
        logger.warning(
            "Leaving out %d vectors not of length %d",
            sum(counts.values()) - counts[dimension],
            dimension,
        )
    return np.array(
        [row.total / row.n for row in sorted(totals) if row.dimension == dimension]
    )
