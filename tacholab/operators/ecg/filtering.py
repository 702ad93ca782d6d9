"""Zero-phase filters that remove baseline drift, noise and mains interference."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tacholab.functions import iir
from tacholab.functions.stretch import UNBOUNDED
from tacholab.operators.ecg.screening import Signals
from tacholab.operators.ecg.settings import Band, EcgSettings, Notch
from tacholab.operators.ecg.tiles import (
    CURVE,
    PASSES,
    Tile,
    TileStep,
    explode_samples,
    process_tiles,
)

FILTERED = "filtered_mv"

# Number of time constants after which a filter's impulse response has decayed below double precision.
_TIME_CONSTANTS = 53 * math.log(2)
_DESIGN_CACHE_SIZE = 64
_LONGEST_NOTCH_OVERLAP = 1 << 18


def band_pass(band: Band, source: str = "raw", target: str = FILTERED) -> TileStep:
    """Return a step that band-pass filters a tile's `source` curve into `target`."""

    def prepare():
        design_filter = lru_cache(_DESIGN_CACHE_SIZE)(iir.butterworth_band)
        return lambda tile: {
            target: design_filter(band.low_hz, band.high_hz, band.order, tile["fs_hz"])(
                tile[source]
            )
        }

    return TileStep(_settling_samples(_band_decay(band)), {target: CURVE}, prepare)


def mains_notch(notch: Notch, source: str = "raw", target: str = FILTERED) -> TileStep:
    """Return a step that applies a notch filter at the tile's mains frequency.

    Near the Nyquist frequency, or with a very high quality factor, the notch can take hours of signal to settle. In
    that case its state is propagated between tiles.
    """

    def prepare():
        design_filter = lru_cache(_DESIGN_CACHE_SIZE)(iir.notch)

        def compute(tile: Tile) -> Tile:
            notch_filter = design_filter(tile["mains_hz"], notch.quality, tile["fs_hz"])
            if tile.get("halo") is None:
                return {target: notch_filter(tile[source])}
            filtered, reports = _filter_tile_with_state(
                notch_filter, tile, tile[source]
            )
            return {target: filtered} | {
                f"{name}_report": report.tobytes()
                for name, report in zip(PASSES, reports)
            }

        return compute

    settling_samples = _settling_samples(_notch_decay(notch))
    propagates_state = F.least(settling_samples, "n_samples") > _LONGEST_NOTCH_OVERLAP
    outputs = {target: CURVE} | {f"{name}_report": BinaryType() for name in PASSES}
    overlap = F.when(propagates_state, iir.get_pad_length(2) + 1).otherwise(
        settling_samples
    )
    return TileStep(overlap, outputs, prepare, propagates_state, _LONGEST_NOTCH_OVERLAP)


def cleaning_steps(settings: EcgSettings) -> list[TileStep]:
    """Return the band-pass step followed by the notch step. Removing baseline drift first reduces notch ringing."""
    return [band_pass(settings.band), mains_notch(settings.notch, source=FILTERED)]


def filtered_samples(signals: Signals, steps: Sequence[TileStep]) -> DataFrame:
    """Apply `steps` and return one row per sample of each usable series with the resulting `filtered_mv`."""
    return explode_samples(
        process_tiles(signals, steps, [FILTERED]), signals.keys, [FILTERED]
    )


def _filter_tile_with_state(
    iir_filter: iir.ZeroPhaseFilter, tile: Tile, curve: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Filter a tile's core and halo. Each pass reports its state where the next tile's halo begins in its direction."""
    core_start, core_stop, halo, origin = (
        tile[name] for name in ("core_start", "core_stop", "halo", "raw_start")
    )
    boundaries = [
        core_start - halo,
        core_stop + halo,
        core_stop - halo,
        core_start + halo,
    ]
    start, stop, next_start, previous_stop = np.clip(boundaries, 0, tile["n_samples"])
    initial_states = [
        (
            None
            if at_series_edge
            else (
                np.frombuffer(tile[f"{name}_state"])
                if f"{name}_state" in tile
                else np.zeros(2)
            )
        )
        for name, at_series_edge in zip(PASSES, (start == 0, stop == tile["n_samples"]))
    ]
    segment = curve[start - origin : stop - origin]
    filtered, reports = iir_filter.resumed(
        segment, initial_states, (next_start - start, stop - previous_stop)
    )
    return (
        np.pad(filtered, (start - origin, origin + len(curve) - stop), mode="edge"),
        reports,
    )


def _settling_samples(decay_per_sample: Column) -> Column:
    return F.ceil(
        _TIME_CONSTANTS
        / F.greatest(decay_per_sample, F.lit(_TIME_CONSTANTS / UNBOUNDED))
    )


def _band_decay(band: Band) -> Column:
    """Return a lower bound on the decay per sample of the band-pass filter's slowest pole.

    A pole at angular frequency w with damping ratio z decays by at least z * sin(w). All poles lie between the band
    edges, and their damping is at least that of the prototype's least damped pole times the relative bandwidth.
    """
    low = math.pi * band.low_hz / F.col("fs_hz")
    high = F.least(
        math.pi * band.high_hz / F.col("fs_hz"), F.lit(math.pi * iir.NYQUIST_MARGIN / 2)
    )
    damping = (
        math.sin(math.pi / (2 * band.order)) * F.sin(high - low) / F.sin(high + low)
    )
    return damping * F.least(F.sin(2 * low), F.sin(2 * high))


def _notch_decay(notch: Notch) -> Column:
    """Return the decay per sample of the notch filter's slower pole. Near the Nyquist frequency both poles are real."""
    angle = 2 * math.pi * F.col("mains_hz") / F.col("fs_hz")
    gain = 1 / (1 + F.tan(angle / (2 * notch.quality)))
    pole_midpoint = F.abs(gain * F.cos(angle))
    pole_product = 2 * gain - 1
    discriminant = pole_midpoint * pole_midpoint - pole_product
    return -F.log(
        F.when(discriminant < 0, F.sqrt(pole_product)).otherwise(
            pole_midpoint + F.sqrt(discriminant)
        )
    )
