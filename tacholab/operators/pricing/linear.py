"""Linear price models from sufficient statistics.

One pass over the listings sums the products of the features and the label that occur together, for all folds of a
cross-validation at once. Least squares, any number of elastic-net settings and their held-out errors then follow from
that sparse matrix without touching the listings again. MLlib's solver would need a pass per setting, and cannot single
out the smallest-norm solution among collinear indicators.

A matrix too large to collect stays a table, and each product with it is a job. It is then solved block by block: the
indicators of one input never occur together, so the block of even a million of them is a diagonal and costs no job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.functions import solvers
from tacholab.functions.cells import array_literal
from tacholab.operators.listings.columns import LOG_PRICE
from tacholab.operators.pricing.preprocessing import (
    MISSING,
    UNSEEN,
    Preprocessor,
    encode_without_imputation,
)
from tacholab.runtime.scratch import materialize, materialize_with_total

logger = logging.getLogger(__name__)

# Up to this many coefficients of an input are written into a plan. More are joined from a table.
_INLINE_COEFFICIENTS = 2000
# Up to this many features the covariance matrix is written out in full and decomposed.
_DENSE_FEATURES = 500
# Up to this many non-zero sums are collected. Beyond it, an input with more than so many categories is a block.
_COLLECTED_CELLS = 10_000_000
_CATEGORIES_OF_A_BLOCK = 100
_CELLS_PER_FLUSH = 1_000_000


@dataclass(frozen=True)
class LinearRegressor:
    """An intercept and one coefficient per feature. Unless it has `converged`, they are only near the best ones."""

    intercept: float
    coefficients: Sequence[float]
    converged: bool = True

    def predict(
        self, rows: DataFrame, preprocessor: Preprocessor, output: str
    ) -> DataFrame:
        rows = preprocessor.with_codes(rows)
        terms = [F.lit(self.intercept)]
        joined = []
        for learned, numbers in preprocessor.blocks:
            weights = self.coefficients[numbers.start : numbers.stop]
            if learned.kind != "cat":
                terms.append(learned.encoded * weights[0])
            elif len(weights) <= _INLINE_COEFFICIENTS:
                terms.append(
                    F.zeroifnull(
                        F.get(array_literal(weights, "double"), learned.encoded)
                    )
                )
            else:
                key = f"{learned.name}_key"
                weight = f"{learned.name}_weight"
                table = rows.sparkSession.createDataFrame(
                    pa.table({key: range(len(weights)), weight: weights})
                )
                rows = rows.join(
                    materialize(table, "coefficients"),
                    learned.encoded == F.col(key),
                    "left",
                )
                terms.append(F.zeroifnull(weight))
                joined += [key, weight]
        return rows.withColumn(output, sum(terms[1:], terms[0])).drop(
            *preprocessor.code_columns, *joined
        )


@dataclass(frozen=True)
class Moments:
    """The row count, and the means and population covariances of the features followed by the label.

    `times` multiplies the covariance matrix by a vector. If that takes a job, `times_within` does it without one for
    any of the `blocks` of features alone.
    """

    n: int
    means: np.ndarray
    variances: np.ndarray
    times: solvers.MatVec
    blocks: Sequence[np.ndarray] = ()
    times_within: solvers.MatVec | None = None

    def least_squares(self) -> LinearRegressor:
        """Of all best-fitting coefficient vectors, the shortest."""
        shortest = solvers.shortest_by_conjugate_gradients
        n_varying = len(self._varying())
        if self.blocks:
            # Two starts end alike only if no block can stand in for part of another. Then the result is the shortest.
            one, other = (
                self._by_blocks(shortest, start)
                for start in np.random.default_rng(0).random((2, n_varying))
            )
            if (
                one.converged
                and other.converged
                and np.allclose(one.weights, other.weights, rtol=0, atol=1e-7)
            ):
                return self._regressor(one)
        times, variances, to_label = self._problem()
        if len(self.means) > _DENSE_FEATURES:
            return self._regressor(shortest(times, variances, to_label))
        covariance = np.reshape(
            list(map(times, np.eye(n_varying))), (n_varying, n_varying)
        )
        return self._regressor(solvers.solve_min_norm(covariance, to_label))

    def elastic_net(self, alpha: float, l1_ratio: float) -> LinearRegressor:
        """Minimise `mse / 2 + alpha * (l1_ratio * |w|_1 + (1 - l1_ratio) * |w|^2 / 2)`."""
        solve = partial(
            solvers.elastic_net, lasso=alpha * l1_ratio, ridge=alpha * (1 - l1_ratio)
        )
        start = np.zeros(len(self._varying()))
        return self._regressor(
            self._by_blocks(solve, start) if self.blocks else solve(*self._problem())
        )

    def rmse(self, regressor: LinearRegressor) -> float:
        """The regressor's root mean squared error on the rows behind these moments."""
        to_error = np.append(regressor.coefficients, -1.0)
        bias = to_error @ self.means + regressor.intercept
        return float(np.sqrt(max(to_error @ self.times(to_error), 0.0) + bias**2))

    def _varying(self) -> np.ndarray:
        return np.flatnonzero(self.variances[:-1] > 0)

    def _problem(self) -> tuple[solvers.MatVec, np.ndarray, np.ndarray]:
        """For the features that vary: their covariance matrix, its diagonal, and their covariances with the label."""
        varying, size = self._varying(), len(self.means)
        to_label = self.times(np.bincount([size - 1], [1.0]))[varying]
        return (
            lambda vector: self.times(np.bincount(varying, vector, size))[varying],
            self.variances[varying],
            to_label,
        )

    def _by_blocks(
        self, solve: Callable[..., solvers.Solution], start: np.ndarray
    ) -> solvers.Solution:
        (times, variances, to_label), varying, size = (
            self._problem(),
            self._varying(),
            len(self.means),
        )

        def solve_block(block: np.ndarray, explained: np.ndarray) -> np.ndarray:
            def own_times(vector: np.ndarray) -> np.ndarray:
                return self.times_within(np.bincount(varying[block], vector, size))[
                    varying[block]
                ]

            return solve(
                own_times, variances[block], to_label[block] - explained
            ).weights

        blocks = (
            np.flatnonzero(np.isin(varying, features)) for features in self.blocks
        )
        return solvers.solve_block_coordinate_descent(
            times, [block for block in blocks if len(block)], solve_block, start
        )

    def _regressor(self, solution: solvers.Solution) -> LinearRegressor:
        if not solution.converged:
            logger.warning(
                "A linear fit has not converged after %d iterations",
                solvers.MAX_ITERATIONS,
            )
        coefficients = np.zeros(len(self.means) - 1)
        coefficients[self._varying()] = solution.weights
        intercept = float(self.means[-1] - coefficients @ self.means[:-1])
        return LinearRegressor(intercept, coefficients.tolist(), solution.converged)


def compute_moments(
    rows: DataFrame, preprocessors: Sequence[Preprocessor], fold: Column | None = None
) -> list[dict[bool, Moments]]:
    """For each preprocessor, the moments of the rows that it holds out and of the others, as far as there are any.

    The preprocessors share a vocabulary. Each holds out the rows whose `fold` is its number.
    """
    cells = _summed_products(rows, preprocessors, F.lit(-1) if fold is None else fold)
    n_cells = sum((preprocessor.n_features + 3) ** 2 for preprocessor in preprocessors)
    if n_cells > _COLLECTED_CELLS:
        cells, n_cells = materialize_with_total(cells, "products")
    is_collected = n_cells <= _COLLECTED_CELLS
    known = (
        (cells if is_collected else cells.where(_is_within_a_block(preprocessors)))
        .toArrow()
        .to_pandas()
    )

    moments: list[dict[bool, Moments]] = [{} for _ in preprocessors]
    for (fit_no, held), part in known.groupby(["fit_no", "held"]):
        origin = _origin(preprocessors[fit_no])
        i, j, totals = (part[name].to_numpy() for name in ("i", "j", "total"))
        if is_collected and len(origin) <= _DENSE_FEATURES:
            moments[fit_no][held] = _dense_moments(i, j, totals, origin)
            continue
        own = cells.where(
            (F.col("fit_no") == int(fit_no)) & (F.col("held") == bool(held))
        )
        local = _local_product(i, j, totals)
        squares = np.bincount(i, totals * (i == j))
        whole = _sparse_moments(
            local if is_collected else _distributed_product(own), squares, origin
        )
        moments[fit_no][held] = (
            whole
            if is_collected
            else _with_block_structure(whole, preprocessors[fit_no], local)
        )
    return moments


def _wide_inputs(preprocessor: Preprocessor) -> list[range]:
    """The features of each input that is a block of its own. All other inputs together are one more."""
    return [
        numbers
        for _, numbers in preprocessor.blocks
        if len(numbers) > _CATEGORIES_OF_A_BLOCK
    ]


def _is_within_a_block(preprocessors: Sequence[Preprocessor]) -> Column:
    is_wide = [
        f"fit_no = {fit_no} AND {side} BETWEEN {numbers[0]} AND {numbers[-1]}"
        for fit_no, preprocessor in enumerate(preprocessors)
        for numbers in _wide_inputs(preprocessor)
        for side in "ij"
    ]
    return F.expr(f"i = j OR NOT ({' OR '.join(['false', *is_wide])})")


def _with_block_structure(
    moments: Moments, preprocessor: Preprocessor, products_within: solvers.MatVec
) -> Moments:
    wide = [np.array(own) for own in _wide_inputs(preprocessor)]
    offsets = moments.means - _origin(preprocessor)
    narrow = np.setdiff1d(
        np.arange(preprocessor.n_features), np.concatenate([[], *wide])
    )

    def times_within(vector: np.ndarray) -> np.ndarray:
        return products_within(np.append(vector, 0.0))[:-1] / moments.n - offsets * (
            offsets @ vector
        )

    return replace(moments, blocks=[narrow, *wide], times_within=times_within)


def _origin(preprocessor: Preprocessor) -> np.ndarray:
    """Numbers are summed from their fill values, which keeps near-constant ones from cancelling when centred."""
    origin = np.zeros(preprocessor.n_features + 1)
    for learned, numbers in preprocessor.blocks:
        origin[numbers.start] = (
            0.0
            if learned.kind == "cat"
            else (learned.fill - learned.center) / learned.spread
        )
    return origin


def _summed_products(
    rows: DataFrame, preprocessors: Sequence[Preprocessor], fold: Column
) -> DataFrame:
    """`fit_no`, `held`, and one triangle `i`, `j`, `total` of the products of the features, the label and a one."""
    layouts = [
        [(*astuple(learned), numbers.start) for learned, numbers in own.blocks]
        for own in preprocessors
    ]
    widths = [preprocessor.n_features + 2 for preprocessor in preprocessors]

    def products(
        columns: dict[str, np.ndarray], layout: list[tuple], width: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """The non-zero sums of some rows, each under the number `i * width + j`."""
        values = {
            width - 2: columns[LOG_PRICE],
            width - 1: np.ones(len(columns[LOG_PRICE])),
        }
        indicators = []
        for name, kind, fill, _, spread, _, first in layout:
            cells = columns[name]
            if kind == "cat":
                indicators.append(
                    (
                        first
                        + np.where(cells == MISSING, fill, cells.astype(np.int64)),
                        cells != UNSEEN,
                    )
                )
            else:
                values[first] = np.where(
                    np.isfinite(cells), (cells - fill) / spread, 0.0
                )
        numbers = np.array(list(values))
        matrix = np.array(list(values.values()))
        upper = np.triu_indices(len(numbers))
        yield numbers[upper[0]] * width + numbers[upper[1]], (matrix @ matrix.T)[upper]
        for feature, is_set in indicators:
            present, which = np.unique(feature[is_set], return_inverse=True)
            sums = [np.bincount(which, value[is_set]) for value in matrix]
            yield (numbers[:, None] * width + present).ravel(), np.ravel(sums)
        for (one, one_is_set), (other, other_is_set) in combinations_with_replacement(
            indicators, 2
        ):
            yield np.unique(
                (one * width + other)[one_is_set & other_is_set], return_counts=True
            )

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[tuple[int, bool], list] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            while pending:
                (fit_no, held), parts = pending.popitem()
                cells, sums = map(np.concatenate, zip(*parts))
                cells, which = np.unique(cells, return_inverse=True)
                labels = (np.full(len(cells), label) for label in (fit_no, held))
                columns = [
                    *labels,
                    *np.divmod(cells, widths[fit_no]),
                    np.bincount(which, sums),
                ]
                yield pa.record_batch(columns, ["fit_no", "held", "i", "j", "total"])

        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.column_names
            }
            for fit_no, (layout, width) in enumerate(zip(layouts, widths)):
                is_held = columns["fold"] == fit_no
                for held in np.unique(is_held).tolist():
                    side = {
                        name: cells[is_held == held] for name, cells in columns.items()
                    }
                    pending.setdefault((fit_no, held), []).extend(
                        products(side, layout, width)
                    )
            if (
                sum(len(cells) for parts in pending.values() for cells, _ in parts)
                > _CELLS_PER_FLUSH
            ):
                yield from flush()
        yield from flush()

    return (
        encode_without_imputation(rows, preprocessors, fold.alias("fold"), LOG_PRICE)
        .mapInArrow(
            sum_products,
            "fit_no bigint, held boolean, i bigint, j bigint, total double",
        )
        .groupBy("fit_no", "held", "i", "j")
        .agg(F.sum("total").alias("total"))
    )


def _dense_moments(
    i: np.ndarray, j: np.ndarray, totals: np.ndarray, origin: np.ndarray
) -> Moments:
    products = np.zeros((len(origin) + 1, len(origin) + 1))
    products[i, j] = products[j, i] = totals
    n = products[-1, -1]
    # An indicator that is nearly always 1 is first measured from 1, which on whole counts is exact.
    whole = np.append(np.rint(products[-1, :-1] / n), 0.0)
    products -= np.outer(whole, products[-1])
    products -= np.outer(products[:, -1], whole)
    offsets = products[-1, :-1] / n
    covariance = products[:-1, :-1] / n - np.outer(offsets, offsets)
    return Moments(
        int(n), origin + whole[:-1] + offsets, np.diag(covariance), covariance.dot
    )


def _sparse_moments(
    products_times: solvers.MatVec, squares: np.ndarray, origin: np.ndarray
) -> Moments:
    n = squares[-1]
    offsets = products_times(np.append(np.zeros(len(origin)), 1.0))[:-1] / n

    def times(vector: np.ndarray) -> np.ndarray:
        return products_times(np.append(vector, -offsets @ vector))[:-1] / n

    return Moments(int(n), origin + offsets, squares[:-1] / n - offsets**2, times)


def _local_product(i: np.ndarray, j: np.ndarray, totals: np.ndarray) -> solvers.MatVec:
    rows, columns, totals = (
        np.append(i, j[i != j]),
        np.append(j, i[i != j]),
        np.append(totals, totals[i != j]),
    )
    return lambda vector: np.bincount(rows, totals * vector[columns], len(vector))


def _distributed_product(triangle: DataFrame) -> solvers.MatVec:
    cells = triangle.selectExpr(
        "inline(array_distinct(array(struct(i, j), struct(j AS i, i AS j))))", "total"
    )

    def times(vector: np.ndarray) -> np.ndarray:
        factors = cells.sparkSession.createDataFrame(
            pa.table({"j": np.arange(len(vector)), "factor": vector})
        )
        sums = (
            cells.join(factors, "j")
            .groupBy("i")
            .agg(F.sum(F.col("total") * F.col("factor")))
            .toArrow()
        )
        return np.bincount(*(column.to_numpy() for column in sums.columns), len(vector))

    return times
