"""Heart rate and time-domain heart rate variability (HRV), computed from beat positions alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.functions.stretch import samples_to_ms
from tacholab.operators import ordered
from tacholab.operators.ecg.screening import has_valid_sampling_rate
from tacholab.operators.ecg.settings import Rhythm
from tacholab.operators.schema import require_columns

MS_PER_MINUTE = 60_000.0
# pNN50 counts the differences between successive RR intervals that exceed this threshold.
LARGE_CHANGE_MS = 50.0
# Monitor beat marks are partitioned into ranges of 2**20 samples, about an hour at common sampling rates.
_PARTITION_BITS = 20


@dataclass(frozen=True)
class Beats:
    """Ordered beat positions, each with its preceding RR interval.

    `rows` has the group keys, `fs_hz`, `r_sample` and `beat_index`, plus `rr_samples`, `rr_ms` and `is_valid`, which
    are null on a recording's first beat.
    """

    rows: DataFrame
    groups: ordered.OrderedGroups

    @classmethod
    def of_linked(
        cls, rows: DataFrame, groups: ordered.OrderedGroups, rhythm: Rhythm = Rhythm()
    ) -> Beats:
        """Build from rows that already have the previous beat's position in `previous_r`."""
        rr_samples = F.col("r_sample") - F.col("previous_r")
        rr_ms = samples_to_ms(rr_samples)
        return cls(
            rows.withColumns(
                {
                    "rr_samples": rr_samples,
                    "rr_ms": rr_ms,
                    "is_valid": is_valid(rr_ms, rhythm),
                }
            ),
            groups,
        )

    @classmethod
    def of_monitors(
        cls, beat_marks: DataFrame, recordings: DataFrame, rhythm: Rhythm = Rhythm()
    ) -> Beats:
        """Build from wearable monitor beat marks, sorting and deduplicating them. Keep only `beat_only_recordings`."""
        require_columns(beat_marks, ("record_id", "r_sample"), "beat marks")
        # A sorted set per partition deduplicates before the shuffle and gives each mark but the first its predecessor.
        partitions = (
            beat_marks.withColumn(
                ordered.PARTITION_COLUMN, F.shiftright("r_sample", _PARTITION_BITS)
            )
            .where(ordered.keys_not_null(["record_id", ordered.PARTITION_COLUMN]))
            .groupBy("record_id", ordered.PARTITION_COLUMN)
            .agg(F.sort_array(F.collect_set("r_sample")).alias("marks"))
        )
        boundaries = (
            ordered.OrderedGroups(["record_id"], [ordered.PARTITION_COLUMN], None)
            .look(
                partitions.select(
                    "record_id",
                    ordered.PARTITION_COLUMN,
                    F.size("marks").alias("n"),
                    F.array_max("marks").alias("last"),
                ),
                n_before=ordered.prefix_sum(F.col("n")),
                last_before=ordered.lag_value(F.col("last")),
            )
            .join(beat_only_recordings(recordings), "record_id")
        )
        with_boundaries = partitions.join(
            boundaries, ["record_id", ordered.PARTITION_COLUMN]
        )
        mark_idx = F.col("place")
        with_previous = with_boundaries.select(
            "*", F.posexplode("marks").alias("place", "r_sample")
        ).select(
            "record_id",
            ordered.PARTITION_COLUMN,
            "fs_hz",
            "r_sample",
            (F.col("n_before") + mark_idx).alias("beat_index"),
            F.coalesce(F.get("marks", mark_idx - 1), "last_before").alias("previous_r"),
        )
        return cls.of_linked(
            with_previous,
            ordered.OrderedGroups(
                ["record_id"], ["r_sample"], ordered.PARTITION_COLUMN
            ),
            rhythm,
        )

    @property
    def keys(self) -> list[str]:
        return list(self.groups.keys)

    @property
    def intervals(self) -> DataFrame:
        """The beats that end an RR interval, with a zero-based `rr_index`."""
        return self.rows.where(F.col("rr_samples").isNotNull()).withColumn(
            "rr_index", F.col("beat_index") - 1
        )

    @property
    def valid_intervals(self) -> DataFrame:
        return self.rows.where("is_valid")

    def in_windows(self, seconds: float) -> Beats:
        """Regroup the RR intervals by `window_no`, the tumbling window in which they end."""
        windowed = self.intervals.withColumn("window_no", period_no(seconds))
        return Beats(
            windowed,
            ordered.OrderedGroups([*self.keys, "window_no"], self.groups.order, None),
        )


def beat_only_recordings(recordings: DataFrame) -> DataFrame:
    """Return `record_id` and `fs_hz` for the catalogue's beat-only recordings that have a valid sampling rate."""
    require_columns(recordings, ("record_id", "record_kind", "fs_hz"), "recordings")
    return recordings.where(
        (F.col("record_kind") == "beats") & has_valid_sampling_rate()
    ).select("record_id", "fs_hz")


def period_no(seconds: float) -> Column:
    """Return the index of the fixed-length period containing `r_sample`, counted from the start of the recording."""
    return F.floor(F.col("r_sample") / (seconds * F.col("fs_hz")))


def is_valid(rr_ms: Column, rhythm: Rhythm) -> Column:
    """Check whether an RR interval is physiologically plausible, rather than a missed or double-counted beat."""
    return rr_ms.between(MS_PER_MINUTE / rhythm.max_bpm, MS_PER_MINUTE / rhythm.min_bpm)


def poincare_pairs(beats: Beats) -> DataFrame:
    """Pair each RR interval with the next, valid or not, and add the recording's min and max for the plot axes."""
    rr_ms = F.col("rr_ms")
    window_functions = {
        "next_rr_ms": ordered.lead_value(rr_ms),
        "next_is_valid": ordered.lead_value(F.col("is_valid")),
        "min_rr_ms": ordered.group_aggregate(F.min, rr_ms),
        "max_rr_ms": ordered.group_aggregate(F.max, rr_ms),
    }
    paired = beats.groups.look(beats.intervals, **window_functions).where(
        F.col("next_rr_ms").isNotNull()
    )
    return paired.select(
        *beats.keys, "rr_index", "rr_ms", "is_valid", *window_functions
    )


def heart_rate(beats: Beats) -> DataFrame:
    """Compute `n_beats`, `rejected_beats`, the mean valid RR interval and the heart rate for each group with beats.

    The mean and the heart rate are null unless the group has at least two valid intervals.
    """
    valid = F.col("is_valid")
    mean_rr_ms = F.when(F.count_if(valid) > 1, F.avg(F.when(valid, F.col("rr_ms"))))
    return beats.rows.groupBy(*beats.keys).agg(
        F.count("*").alias("n_beats"),
        F.count_if(~valid).alias("rejected_beats"),
        mean_rr_ms.alias("mean_rr_ms"),
        (MS_PER_MINUTE / mean_rr_ms).alias("heart_rate_bpm"),
    )


def time_variability(beats: Beats) -> DataFrame:
    """Compute `n_valid`, `sdnn_ms`, `rmssd_ms` and `pnn50_pct` for each group with valid RR intervals.

    Invalid intervals are filtered out first, so the intervals on either side of one are treated as consecutive.
    """
    with_previous = beats.groups.look(
        beats.valid_intervals, previous_rr_ms=ordered.lag_value(F.col("rr_ms"))
    )
    rr_diff = F.abs(F.col("rr_ms") - F.col("previous_rr_ms"))
    return with_previous.groupBy(*beats.keys).agg(
        F.count("*").alias("n_valid"),
        F.stddev_samp("rr_ms").alias("sdnn_ms"),
        F.sqrt(F.avg(rr_diff * rr_diff)).alias("rmssd_ms"),
        F.try_divide(
            100.0 * F.count_if(rr_diff > LARGE_CHANGE_MS), F.count(rr_diff)
        ).alias("pnn50_pct"),
    )
