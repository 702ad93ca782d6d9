"""Data quality checks that decide which series can be filtered and analysed. A series is one lead of one recording."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.functions.cells import array_literal
from tacholab.functions.iir import NYQUIST_MARGIN, get_pad_length
from tacholab.functions.numeric import is_finite
from tacholab.operators.ecg.settings import QRS_BAND, Band, EcgSettings
from tacholab.operators.schema import require_columns
from tacholab.runtime.scratch import materialize_with_metrics

OK = "ok"
NO_LEAD = "no_lead"
LEAD = "lead_name"
# Series are partitioned across tasks and joined in blocks of this many samples.
BLOCK_SAMPLES = 2048
SAMPLE_COUNTS_SCHEMA = "n_samples bigint, n_missing bigint, first_idx bigint, last_idx bigint, lowest double, highest double"

# Maximum number of unusable series to broadcast, longest first. The rest are dropped when the samples are joined to
# the tiles of the usable series.
_BROADCAST_SERIES = 10_000
_MAX_UNUSABLE_FRACTION = 0.2
_MIN_MAX_AGGREGATES = {
    "first_idx": (F.min, "sample_idx"),
    "last_idx": (F.max, "sample_idx"),
    "lowest": (F.min, "mv"),
    "highest": (F.max, "mv"),
}


def has_valid_sampling_rate() -> Column:
    """Check whether the row's `fs_hz` is a finite, positive number."""
    return F.coalesce((F.col("fs_hz") > 0) & is_finite(F.col("fs_hz")), F.lit(False))


def screen_series(
    samples: DataFrame,
    recordings: DataFrame,
    record_key: str = "record_id",
    settings: EcgSettings = EcgSettings(),
) -> DataFrame:
    """Return one row per series with its `fs_hz`, `mains_hz`, `n_samples`, `n_missing` and `status`.

    `recordings` has one row per `record_key` with `fs_hz` and, optionally, `mains_hz`. Duplicate sample rows count
    once. `status` is the first match among 'no_rate', 'low_rate', 'gaps', 'missing_values', 'too_short', 'flat'
    and 'ok'.
    """
    return screen_sample_counts(
        sample_counts(samples, record_key), recordings, record_key, settings
    )


def screen_sample_counts(
    counts: DataFrame, recordings: DataFrame, record_key: str, settings: EcgSettings
) -> DataFrame:
    """Run the `screen_series` checks on `sample_counts` output. Series with null counts get the status 'no_lead'."""
    require_columns(recordings, (record_key, "fs_hz"), "recordings")
    mains_hz = (
        F.col("mains_hz")
        if "mains_hz" in recordings.columns
        else F.lit(None).cast("double")
    )
    rates = recordings.select(record_key, "fs_hz", mains_hz.alias("mains_hz"))
    return (
        counts.join(rates, record_key, "left")
        .withColumn(
            "mains_hz",
            F.coalesce("mains_hz", F.lit(float(settings.notch.default_mains_hz))),
        )
        .select(
            record_key,
            LEAD,
            "fs_hz",
            "mains_hz",
            "n_samples",
            "n_missing",
            _status(settings.band).alias("status"),
        )
    )


@dataclass(frozen=True)
class Signals:
    """A table of samples with the materialized screening results and size metrics for its series."""

    samples: DataFrame
    series: DataFrame
    keys: tuple[str, str]
    n_usable_blocks: int
    longest: int
    n_unusable_samples: int

    @classmethod
    def screened(
        cls,
        samples: DataFrame,
        recordings: DataFrame,
        record_key: str = "record_id",
        settings: EcgSettings = EcgSettings(),
        leads: Sequence[str] | None = None,
        expected: DataFrame | None = None,
    ) -> Signals:
        """Screen all series, or only the selected `leads`.

        Every selected lead gets a status for each recording in `expected`, which defaults to `samples`.
        """
        if leads is None:
            return cls.of(
                samples,
                screen_series(samples, recordings, record_key, settings),
                record_key,
            )
        selected_samples = samples.where(F.col(LEAD).isin(*leads))
        counts = sample_counts(selected_samples, record_key)
        expected_keys = (expected or samples).select(record_key).distinct()
        expected_keys = expected_keys.withColumn(
            LEAD, F.explode(array_literal(dict.fromkeys(leads), "string"))
        )
        counts = expected_keys.join(counts, [record_key, LEAD], "left")
        return cls.of(
            selected_samples,
            screen_sample_counts(counts, recordings, record_key, settings),
            record_key,
        )

    @classmethod
    def of(cls, samples: DataFrame, series: DataFrame, record_key: str) -> Signals:
        """Build from existing screening results, materializing them and collecting size metrics."""
        usable_length = F.when(F.col("status") == OK, F.col("n_samples"))
        metrics = {
            "n_usable_blocks": F.sum(F.ceil(usable_length / BLOCK_SAMPLES)),
            "longest": F.max(usable_length),
            "n_unusable_samples": F.sum(
                F.when(F.col("status") != OK, F.col("n_samples"))
            ),
        }
        series, metrics = materialize_with_metrics(series, "series", **metrics)
        return cls(
            samples,
            series,
            (record_key, LEAD),
            **{name: value or 0 for name, value in metrics.items()},
        )

    @property
    def usable(self) -> DataFrame:
        """The rows of `series` that passed screening."""
        return self.series.where(F.col("status") == OK)

    def samples_worth_moving(self) -> DataFrame:
        """Drop samples of the longest unusable series, if enough are unusable to justify a broadcast anti join."""
        if (
            self.n_unusable_samples
            <= _MAX_UNUSABLE_FRACTION * self.n_usable_blocks * BLOCK_SAMPLES
        ):
            return self.samples
        unusable = self.series.where(F.col("status") != OK).orderBy(
            F.desc("n_samples"), *self.keys
        )
        return self.samples.join(
            F.broadcast(unusable.limit(_BROADCAST_SERIES)), list(self.keys), "left_anti"
        )


def sample_counts(samples: DataFrame, record_key: str) -> DataFrame:
    """Compute the `SAMPLE_COUNTS_SCHEMA` columns for each series.

    Sample indices are counted in 64-bit bitmaps, which shrinks the shuffle by a factor of 64.
    """
    require_columns(samples, (record_key, LEAD, "sample_idx", "mv"), "samples")
    bit_mask = F.expr("shiftleft(1L, int(sample_idx & 63))")
    partial_counts = samples.groupBy(
        record_key, LEAD, F.shiftright("sample_idx", 6)
    ).agg(
        F.bit_count(F.bit_or(bit_mask)).alias("n_samples"),
        F.bit_count(
            F.bit_or(F.when(is_finite(F.col("mv")), 0).otherwise(bit_mask))
        ).alias("n_missing"),
        *(
            agg_fn(source).alias(name)
            for name, (agg_fn, source) in _MIN_MAX_AGGREGATES.items()
        ),
    )
    return merge_sample_counts(partial_counts, record_key)


def merge_sample_counts(partial_counts: DataFrame, record_key: str) -> DataFrame:
    """Merge partial counts into one row per series. The partial counts must cover disjoint sample indices."""
    return partial_counts.groupBy(record_key, LEAD).agg(
        *(F.sum(name).alias(name) for name in ("n_samples", "n_missing")),
        *(
            agg_fn(name).alias(name)
            for name, (agg_fn, _) in _MIN_MAX_AGGREGATES.items()
        ),
    )


def _status(band: Band) -> Column:
    nyquist = F.col("fs_hz") / 2
    mains = F.col("mains_hz")
    n_samples = F.col("n_samples")
    bands_in_range = (nyquist > QRS_BAND.high_hz) & (
        nyquist * NYQUIST_MARGIN > band.low_hz
    )
    notch_in_range = (mains > 0) & (mains < nyquist)
    # A lower-order band-pass could handle shorter series, but they stay excluded to keep collections comparable.
    pad_length = get_pad_length(2 * max(band.order, Band().order))
    return (
        F.when(n_samples.isNull(), NO_LEAD)
        .when(~has_valid_sampling_rate(), "no_rate")
        .when(~(bands_in_range & notch_in_range), "low_rate")
        .when((F.col("first_idx") != 0) | (F.col("last_idx") != n_samples - 1), "gaps")
        .when(F.col("n_missing") > 0, "missing_values")
        .when(n_samples <= pad_length, "too_short")
        .when(F.col("lowest") == F.col("highest"), "flat")
        .otherwise(OK)
    )
