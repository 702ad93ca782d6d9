"""Text quality metrics and a calibrated logistic regression over hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tacholab.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    differs_from_previous,
    concat_ranges,
    find_runs,
    mix64,
    segment_sums,
)
from tacholab.llm.kernels.logistic import log_loss, minimise
from tacholab.llm.kernels.texts import Texts, Tokens, iter_slices, sliding_view

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WORD_NGRAM_SIZES = (1, 2)
_BYTE_NGRAM_SIZES = (1, 3)
_SLOT_BITS = 16
# Each feature group has its own hash slots, plus a final zero-weight slot for n-grams that run past the end of the text.
_OVERFLOW_SLOT = 1 << _SLOT_BITS
_WEIGHTS_SHAPE = (
    1 + len(_WORD_NGRAM_SIZES) + len(_BYTE_NGRAM_SIZES),
    _OVERFLOW_SLOT + 1,
)
_HOLDOUT_INTERVAL = 4
# Prevents scaling from amplifying noise when a feature group has near-zero variance in a small sample.
_MIN_VARIANCE = 0.005


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Linear model over relative n-gram frequencies. Features are case-sensitive, and character n-grams use UTF-8 bytes."""

    weights: np.ndarray
    intercept: float

    @staticmethod
    def accepting() -> QualityModel:
        return QualityModel(np.zeros(_WEIGHTS_SHAPE, np.float32), np.inf)

    @staticmethod
    def fit(column: pa.Array, is_good: np.ndarray, l2_penalty: float) -> QualityModel:
        """Fit on 75% of each class, then calibrate with Platt scaling if the holdout set contains both classes."""
        if is_good.all() or not is_good.any():
            return QualityModel.accepting()
        is_holdout = (
            np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good))
            % _HOLDOUT_INTERVAL
            == 0
        )
        model = _fit_logistic_regression(
            column.filter(~is_holdout), is_good[~is_holdout], l2_penalty
        )
        if len(np.unique(is_good[is_holdout])) < 2:
            return model
        margins = model.assess(column.filter(is_holdout)).field("margin").to_numpy()
        slope, intercept = _fit_platt_scaling(margins, is_good[is_holdout])
        return QualityModel(
            (slope * model.weights).astype(np.float32),
            slope * model.intercept + intercept,
        )

    def assess(self, column: pa.Array) -> pa.StructArray:
        """Return the metrics in `METRIC_NAMES` for each text, plus `margin`, the log-odds that it is high quality."""
        batches = [[*(np.zeros(0, np.int64) for _ in METRIC_NAMES), np.zeros(0)]]
        for texts in map(Texts.of, iter_slices(column)):
            words = texts.tokens()
            margins = np.full(texts.n_texts, self.intercept)
            for weights, (slots, offsets) in zip(
                self.weights, _ngram_slots(texts, words)
            ):
                margins += segment_sums(
                    weights.take(slots), offsets, np.float64
                ) / np.maximum(np.diff(offsets), 1)
            batches.append([*_compute_metrics(texts, words), margins])
        return pa.StructArray.from_arrays(
            [np.concatenate(values) for values in zip(*batches)],
            [*METRIC_NAMES, "margin"],
        )


def _compute_metrics(texts: Texts, words: Tokens) -> list[np.ndarray]:
    def count_by_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=texts.n_texts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    word_chars = segment_sums(words.ends - words.starts, words.offsets) - count_bytes(
        ~texts.character_starts()
    )
    is_symbol = np.frombuffer(
        texts.data.tobytes().translate(bytes(byte in SYMBOLS for byte in range(256))),
        bool,
    )

    lines = texts.tokens(b"\n")
    nonblank_lines = np.flatnonzero(
        np.searchsorted(words.starts, lines.ends)
        > np.searchsorted(words.starts, lines.starts)
    )
    line_order, is_line_group_start = _group_hashes(
        lines.hashes[nonblank_lines], lines.rows[nonblank_lines]
    )

    hashes, is_complete = words.ngrams(REPEAT_WINDOW_WORDS)
    window_starts = np.flatnonzero(is_complete)
    window_order, is_window_group_start = _group_hashes(
        hashes[window_starts], words.rows[window_starts]
    )
    _, occurrences = find_runs(is_window_group_start)
    repeat_starts = window_starts[window_order[np.repeat(occurrences > 1, occurrences)]]
    in_repeat = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        in_repeat[repeat_starts + offset] = True

    n_dup_lines = count_by_text(
        lines.rows[nonblank_lines[line_order[~is_line_group_start]]]
    )
    n_repeat_words = count_by_text(words.rows[in_repeat])
    return [
        np.diff(words.offsets),
        word_chars,
        count_bytes(is_symbol),
        n_dup_lines,
        n_repeat_words,
    ]


def _group_hashes(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group by (row, hash), and a mask of the group starts in that order."""
    keys = hashes + mix64(rows.astype(np.uint64))
    order = np.argsort(keys)
    return order, differs_from_previous(keys[order])


def _ngram_slots(
    texts: Texts, words: Tokens
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hash slots and per-text offsets for each feature group.

    The first group encodes only which words of a trigram equal its first word, so that repetition is detected
    regardless of the word.
    """
    yield (words.hashes == words.shifted(1)) + 2 * (
        words.hashes == words.shifted(2)
    ), words.offsets
    for n in _WORD_NGRAM_SIZES:
        hashes, is_complete = words.ngrams(n)
        yield np.where(
            is_complete, (hashes >> 64 - _SLOT_BITS).view(np.int64), _OVERFLOW_SLOT
        ), words.offsets
    blocks = sliding_view(texts.data, "<u8")[: texts.n_bytes]
    for n in _BYTE_NGRAM_SIZES:
        slots = blocks & (1 << 8 * n) - 1
        slots *= GOLDEN_RATIO_64
        slots >>= 64 - _SLOT_BITS
        n_incomplete = np.minimum(np.diff(texts.offsets), n - 1)
        slots[concat_ranges(texts.offsets[1:] - n_incomplete, n_incomplete)] = (
            _OVERFLOW_SLOT
        )
        yield slots.view(np.int64), texts.offsets


def _fit_logistic_regression(
    column: pa.Array, is_good: np.ndarray, l2_penalty: float
) -> QualityModel:
    """Fit with L2 regularisation, centring each feature group and scaling it to a total variance of 1."""
    coo_entries, row_offset = [], 0
    for batch in iter_slices(column):
        texts = Texts.of(batch)
        for group, (slots, offsets) in enumerate(_ngram_slots(texts, texts.tokens())):
            sizes = np.diff(offsets)
            flat_indices, counts = np.unique(
                np.repeat(np.arange(len(batch)), sizes) * _WEIGHTS_SHAPE[1] + slots,
                return_counts=True,
            )
            rows, slots = np.divmod(flat_indices, _WEIGHTS_SHAPE[1])
            coo_entries.append(
                (
                    row_offset + rows,
                    group * _WEIGHTS_SHAPE[1] + slots,
                    (slots != _OVERFLOW_SLOT) * counts / sizes[rows],
                )
            )
        row_offset += len(batch)
    rows, features, values = map(np.concatenate, zip(*coo_entries))
    coo_entries.clear()
    means, mean_squares = (
        np.bincount(features, values**power, np.prod(_WEIGHTS_SHAPE)) / len(column)
        for power in (1, 2)
    )
    variances = (mean_squares - means**2).reshape(_WEIGHTS_SHAPE).sum(axis=1)
    scales = np.repeat(1 / np.sqrt(variances + _MIN_VARIANCE), _WEIGHTS_SHAPE[1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, weights = params[:-1], params[:-1] * scales
        margins = (
            np.bincount(rows, weights[features] * values, len(column))
            - weights @ means
            + params[-1]
        )
        loss, margin_grads = log_loss(margins, is_good)
        gradient = (
            np.bincount(features, margin_grads[rows] * values, len(weights))
            - margin_grads.sum() * means
        ) * scales
        return loss + l2_penalty / 2 * (coefs @ coefs), np.append(
            gradient + l2_penalty * coefs, margin_grads.sum()
        )

    params = minimise(objective, len(scales) + 1, max_steps=60, tolerance=2e-4)
    weights = params[:-1] * scales
    return QualityModel(
        weights.reshape(_WEIGHTS_SHAPE).astype(np.float32),
        float(params[-1] - weights @ means),
    )


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map holdout margins to calibrated log-odds. Label smoothing keeps them finite."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, margin_grads = log_loss(params[0] * margins + params[1], targets)
        return loss, np.array([margin_grads @ margins, margin_grads.sum()])

    slope, intercept = minimise(objective, 2, max_steps=100, tolerance=1e-7)
    return float(slope), float(intercept)
