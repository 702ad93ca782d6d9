"""Array expressions on a signal segment, indexed by absolute position in the full series."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longer than any series, yet small enough that sums of such lengths cannot overflow.
UNBOUNDED = 1e15
_MAX_ARRAY_LENGTH = 1 << 30


def samples_in(seconds: float) -> Column:
    """Convert a duration to a sample count at the row's `fs_hz`, rounding down."""
    return F.expr(f"floor(least({float(seconds)!r}D * fs_hz, {UNBOUNDED!r}D))")


def samples_to_ms(samples: Column) -> Column:
    """Convert a sample count to milliseconds. Thresholds are compared exactly, so the order of operations matters."""
    return samples / F.col("fs_hz") * 1000.0


def span(first: Column, stop: Column, origin: Column) -> Column:
    """Convert the position range `[first, stop)` to slice bounds for an array that begins at `origin`.

    Returns a struct of the clipped `start` plus the `index` and `size` for `slice`, which clips the upper bound itself.
    """
    start = F.greatest(first, origin)
    return F.struct(
        start.alias("start"),
        (start - origin + 1).cast("int").alias("index"),
        F.least(F.greatest(stop - start, F.lit(0)), F.lit(_MAX_ARRAY_LENGTH))
        .cast("int")
        .alias("size"),
    )


@dataclass(frozen=True)
class SignalSegment:
    """Consecutive samples in the array column `values`, with the first sample's position in the column `start`."""

    values: str
    start: str

    def at(self, position: Column) -> Column:
        """Return the sample at `position`, or null if the position is null."""
        return F.get(self.values, (position - F.col(self.start)).cast("int"))

    def cut(self, bounds: Column) -> Column:
        """Slice the samples using a `span` whose origin is this segment's start."""
        return F.slice(self.values, bounds["index"], bounds["size"])

    def between(self, first: Column, stop: Column) -> Column:
        """Return the samples in `[first, stop)`, clipped to this segment."""
        return self.cut(span(first, stop, F.col(self.start)))


def first_extremum_position(
    values: Column, start: Column, extremum_fn: Callable[[Column], Column]
) -> Column:
    """Return the first position of the `F.array_min` or `F.array_max` value, or null with fewer than two samples."""
    return F.when(
        F.size(values) > 1, start + F.array_position(values, extremum_fn(values)) - 1
    )


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def steps_to_crossing(array_col: str, fraction: float) -> Column:
    """Count the steps until `array_col` reaches the level at `fraction` of the way from its last value to its first."""
    peak = f"get({array_col}, 0)"
    baseline = f"try_element_at({array_col}, -1)"
    threshold = f"named_struct('level', {baseline} + {float(fraction)!r}D * ({peak} - {baseline}), 'is_trough', {peak} < {baseline})"
    crossed = f"transform({array_col}, x -> if(mark.is_trough, x >= mark.level, x <= mark.level))"
    # The outer single-element `transform` binds the threshold to `mark`, so it is evaluated once instead of per sample.
    position = f"transform(array({threshold}), mark -> array_position(array_append({crossed}, true), true))[0]"
    return F.expr(f"least({position}, size({array_col})) - 1")
