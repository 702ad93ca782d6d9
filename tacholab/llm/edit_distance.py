"""Bounded edit distance between two strings as a single Spark SQL expression."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EDITS = 14
# Character lookup is linear in the position, so strings are recursively split into smaller chunks.
_CHUNK_SIZES = (1 << 16, 1 << 10, 1 << 4)


def bounded_edit_distance(first: Column, second: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or an arbitrary value above `max_edits` if it exceeds that limit.

    Strips the common prefix and suffix, then applies Hyyrö's banded variant (2003) of Myers' bit-parallel
    algorithm, which terminates a few characters after the limit is exceeded.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The number of edits must be between 0 and {MAX_EDITS}")
    pair = F.struct(first.alias("a"), second.alias("b"))
    stripped_pair = _let(
        _let(pair, lambda p: _strip_common_affix(p, F.left, F.right)),
        lambda p: _strip_common_affix(p, F.right, F.left),
    )
    length_diff = F.abs(F.length(first) - F.length(second))
    return F.when(length_diff > max_edits, length_diff).otherwise(
        _let(stripped_pair, lambda p: _banded_edit_distance(p["a"], p["b"], max_edits))
    )


def common_affix_length(a: Column, b: Column, take_affix: Callable = F.left) -> Column:
    """Find the length of the common prefix by binary search. Pass `F.right` for the common suffix."""

    def find_longest_match(max_length: Column) -> Column:
        def extend_match(match_length: Column, step: Column) -> Column:
            can_extend = (step <= max_length - match_length) & (
                take_affix(a, match_length + step) == take_affix(b, match_length + step)
            )
            return F.when(can_extend, match_length + step).otherwise(match_length)

        return F.aggregate(
            F.lit([1 << bit for bit in reversed(range(31))]), F.lit(0), extend_match
        )

    return _let(F.least(F.length(a), F.length(b)), find_longest_match)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _strip_common_affix(
    pair: Column, take_affix: Callable, take_remainder: Callable
) -> Column:
    """Remove the common prefix or suffix from both strings."""
    a, b = pair["a"], pair["b"]
    return _let(
        common_affix_length(a, b, take_affix),
        lambda affix_length: F.struct(
            take_remainder(a, F.length(a) - affix_length).alias("a"),
            take_remainder(b, F.length(b) - affix_length).alias("b"),
        ),
    )


def _banded_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Compute the banded edit distance by scanning `b`. State bit k tracks diagonal k - `max_edits` of the DP matrix.

    `up` and `down` are the bit vectors of +1 and -1 vertical deltas. `cost` is the current cell on the diagonal that
    ends at the final distance, and never decreases.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1

    def make_state(
        vertical_pos: Column, vertical_neg: Column, cost: Column, target_bit: Column
    ) -> Column:
        return F.struct(
            vertical_pos.alias("up"),
            vertical_neg.alias("down"),
            cost.alias("cost"),
            target_bit.alias("goal"),
        )

    def advance_state(state: Column, match_mask: Column) -> Column:
        def build_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = state["down"].bitwiseOR(
                diagonal_zero.bitwiseOR(state["up"]).bitwiseXOR(band_mask)
            )
            shifted_diagonal = F.shiftright(diagonal_zero, 1)
            vertical_pos = diagonal_zero.bitwiseAND(state["up"]).bitwiseOR(
                shifted_diagonal.bitwiseOR(horizontal_pos).bitwiseXOR(band_mask)
            )
            cost = state["cost"] + (diagonal_zero.bitwiseAND(state["goal"]) == 0).cast(
                "int"
            )
            return make_state(
                vertical_pos,
                shifted_diagonal.bitwiseAND(horizontal_pos),
                cost,
                state["goal"],
            )

        carry_bits = (match_mask.bitwiseAND(state["up"]) + state["up"]).bitwiseXOR(
            state["up"]
        )
        return _let(
            carry_bits.bitwiseOR(match_mask)
            .bitwiseOR(state["down"])
            .bitwiseAND(band_mask),
            build_next_state,
        )

    def build_match_masks(chunk_pair: Column) -> Column:
        def build_mask(pos: Column) -> Column:
            target_char = F.substring(chunk_pair[1], pos, 1)
            return sum(
                F.when(
                    F.substring(chunk_pair[0], pos + k, 1) == target_char, 1 << k
                ).otherwise(0)
                for k in range(band_width)
            )

        return F.transform(F.sequence(F.lit(1), F.length(chunk_pair[1])), build_mask)

    def scan(start_state: Column, pair: Column, chunk_sizes: Sequence[int]) -> Column:
        if not chunk_sizes:
            return F.aggregate(build_match_masks(pair), start_state, advance_state)

        def scan_chunk(state: Column, pos: Column) -> Column:
            chunks = F.array(
                F.substring(pair[0], pos, chunk_sizes[0] + band_width),
                F.substring(pair[1], pos, chunk_sizes[0]),
            )
            return F.when(state["cost"] > max_edits, state).otherwise(
                _let(
                    chunks, lambda chunk_pair: scan(state, chunk_pair, chunk_sizes[1:])
                )
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.length(pair[1]), F.lit(chunk_sizes[0])),
            start_state,
            scan_chunk,
        )

    length_diff = F.length(a) - F.length(b)
    padding_mask = (1 << max_edits) - 1
    target_bit = F.call_function("shiftleft", F.lit(1), length_diff + max_edits)
    initial_state = make_state(
        F.lit(band_mask - padding_mask),
        F.lit(padding_mask),
        F.abs(length_diff),
        target_bit,
    )
    final_state = scan(
        initial_state, F.array(F.concat(F.lit(" " * max_edits), a), b), _CHUNK_SIZES
    )
    return F.when(b == "", F.length(a)).otherwise(final_state["cost"])
