"""ProbMinHash signatures and exact probability Jaccard similarity for weighted word shingles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tacholab.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    differs_from_previous,
    lengths_to_offsets,
    find_runs,
    mix64,
    segment_sums,
)
from tacholab.llm.kernels.texts import SLICE_ROWS, Texts, iter_slices

# The row index within a slice and the shingle hash are packed into a single 64-bit sort key.
_ROW_BITS = (SLICE_ROWS - 1).bit_length()
_HASH_BITS = 64 - _ROW_BITS
_DRAWS_PER_PASS = 1 << 16
_COLUMNS_PER_PRODUCT = 1024
_FLOAT64_TOLERANCE = 1e-9
_FLOAT32_TOLERANCE = 1e-3


class ShingleBags(NamedTuple):
    """Distinct shingle hashes and their counts for a batch of texts, sorted by hash within each text."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array, words_per_shingle: int) -> ShingleBags:
        """Build case-insensitive shingle bags. A text that is too short, or empty, gets one shingle of all its words."""
        batches = [
            _slice_shingles(batch, words_per_shingle) for batch in iter_slices(column)
        ]
        hashes, counts, sizes = map(np.concatenate, zip(*batches))
        return ShingleBags(hashes, counts, lengths_to_offsets(sizes))

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.offsets))

    def shares(self) -> np.ndarray:
        """Return the relative frequency of each shingle within its text."""
        return self.counts / segment_sums(self.counts, self.offsets)[self.rows()]

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute a ProbMinHash signature (Ertl, 2020) for each text, as one row of shingle hashes.

        The probability that two texts match in a register equals their probability Jaccard similarity.

        Each shingle generates a Poisson process whose rate is its count. Each arrival is assigned to a random register,
        and each register keeps the shingle with the earliest arrival. Sampling stops for a shingle once its arrival
        time exceeds that of every register in its text, which for long texts usually happens on the first draw.
        """
        min_arrivals = np.full(self.n_texts * n_registers, np.inf)
        registers = np.zeros(len(min_arrivals), np.uint64)
        seeds = mix64(self.hashes)
        rows = self.rows()
        mean_intervals = 1 / self.counts
        last_arrivals = np.zeros(len(seeds))
        total_draws = 0
        while len(seeds):
            n_draws = max(1, min(total_draws, _DRAWS_PER_PASS // len(seeds)))
            random_bits = mix64(
                seeds
                + GOLDEN_RATIO_64
                * np.arange(
                    total_draws + 1, total_draws + n_draws + 1, dtype=np.uint64
                )[:, None]
            )
            intervals = (
                -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
                * mean_intervals
            )
            intervals[0] += last_arrivals
            arrivals = np.cumsum(intervals, axis=0) if n_draws > 1 else intervals
            slots = rows * n_registers + (
                (random_bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
            )
            np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
            is_earliest = min_arrivals[slots] == arrivals
            registers[slots[is_earliest]] = np.broadcast_to(seeds, is_earliest.shape)[
                is_earliest
            ]
            active = np.flatnonzero(
                arrivals[-1] < min_arrivals.reshape(-1, n_registers).max(axis=1)[rows]
            )
            seeds = seeds[active]
            rows = rows[active]
            mean_intervals = mean_intervals[active]
            last_arrivals = arrivals[-1][active]
            total_draws += n_draws
        return registers.reshape(-1, n_registers)

    def similarity(self, left_row: int, right_row: int) -> float:
        """Return the probability Jaccard similarity of two texts: the sum over shared i of 1 / sum_j max(xj / xi, yj / yi)."""
        left, right = (
            slice(*self.offsets[row : row + 2]) for row in (left_row, right_row)
        )
        right_indices = np.minimum(
            np.searchsorted(self.hashes[right], self.hashes[left]),
            right.stop - right.start - 1,
        )
        is_shared = self.hashes[right][right_indices] == self.hashes[left]
        x = self.counts[left][is_shared]
        y = self.counts[right][right_indices[is_shared]]
        ratio_order = np.argsort(x / y)
        x, y = x[ratio_order], y[ratio_order]
        x_dominant_sums = self.counts[left].sum() - np.cumsum(x)
        y_dominant_sums = self.counts[right].sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_dominant_sums / x + y_dominant_sums / y)))

    def linked(self, labels: np.ndarray, threshold: float) -> np.ndarray:
        """Merge the clusters of texts with similarity of at least `threshold`, keeping the smallest label in each."""
        labels = labels.copy()
        rows, is_candidate_pair = self._possibly_similar(threshold - _FLOAT32_TOLERANCE)
        for index, row in enumerate(rows):
            candidates = rows[:index][is_candidate_pair[index, :index]]
            while len(candidates := candidates[labels[candidates] != labels[row]]):
                if meets_threshold(self.similarity(row, candidates[0]), threshold):
                    min_label, max_label = sorted((labels[row], labels[candidates[0]]))
                    labels[labels == max_label] = min_label
                candidates = candidates[1:]
        return labels

    def _possibly_similar(self, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate rows and a boolean matrix of the pairs whose similarity upper bound reaches `threshold`.

        If shared shingles make up fractions s and t of two texts, their similarity is at most 1 / (1/s + 1/t - 1).
        The bound is exact when no shingle repeats.
        """
        rows, frequencies = self.rows(), self.shares()
        hash_order = np.argsort(self.hashes)
        hash_order = hash_order[_has_equal_neighbour(self.hashes[hash_order])]
        is_candidate = (
            np.bincount(rows[hash_order], frequencies[hash_order], self.n_texts)
            >= threshold
        )
        hash_order = hash_order[is_candidate[rows[hash_order]]]
        hash_order = hash_order[_has_equal_neighbour(self.hashes[hash_order])]

        candidate_indices = (np.cumsum(is_candidate) - 1)[rows[hash_order]]
        frequencies = frequencies[hash_order]
        columns = np.cumsum(differs_from_previous(self.hashes[hash_order])) - 1
        n_candidates = int(is_candidate.sum())
        n_columns = int(columns.max(initial=-1)) + 1
        containment = np.zeros((n_candidates, n_candidates), np.float32)
        for block_start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
            entries = slice(
                *np.searchsorted(
                    columns, [block_start, block_start + _COLUMNS_PER_PRODUCT]
                )
            )
            block = np.zeros(
                (n_candidates, min(_COLUMNS_PER_PRODUCT, n_columns - block_start)),
                np.float32,
            )
            block[candidate_indices[entries], columns[entries] - block_start] = (
                frequencies[entries]
            )
            containment += block @ np.sign(block).T
        with np.errstate(divide="ignore"):
            return (
                np.flatnonzero(is_candidate),
                1 / containment + 1 / containment.T - 1 <= 1 / threshold,
            )


def meets_threshold(similarity, threshold: float):
    """Check whether `similarity` (a number or Spark column) is at least `threshold`, within floating-point tolerance."""
    return similarity >= threshold - _FLOAT64_TOLERANCE


def _slice_shingles(
    column: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Texts.of(pc.utf8_lower(column)).tokens()
    hashes, is_shingle_start = words.ngrams(words_per_shingle)
    has_words = np.diff(words.offsets) > 0
    is_shingle_start[words.offsets[:-1][has_words]] = True
    keys = (
        words.rows[is_shingle_start].astype(np.uint64) << _HASH_BITS
        | hashes[is_shingle_start] >> _ROW_BITS
    )
    keys = np.sort(
        np.concatenate(
            [keys, np.flatnonzero(~has_words).astype(np.uint64) << _HASH_BITS]
        )
    )
    run_starts, counts = find_runs(differs_from_previous(keys))
    keys = keys[run_starts]
    return keys << _ROW_BITS, counts, np.bincount((keys >> _HASH_BITS).view(np.int64))


def _has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    _, run_lengths = find_runs(differs_from_previous(values))
    return np.repeat(run_lengths > 1, run_lengths)
