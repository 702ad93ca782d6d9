"""Settings for the signal processing pipeline. Durations are in seconds and are rounded down to whole samples."""

from __future__ import annotations

from dataclasses import astuple, dataclass


def _check(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Band:
    """A zero-phase Butterworth band-pass filter. The default removes baseline drift and muscle noise."""

    low_hz: float = 0.5
    high_hz: float = 40.0
    order: int = 4

    def __post_init__(self) -> None:
        _check(0 < self.low_hz < self.high_hz, "A band needs 0 < low_hz < high_hz")
        _check(self.order >= 1, "A band needs an order of at least 1")


@dataclass(frozen=True)
class Notch:
    """A zero-phase notch filter at the recording's mains frequency, or at `default_mains_hz` if that is unknown."""

    default_mains_hz: float = 50.0
    quality: float = 30.0

    def __post_init__(self) -> None:
        _check(self.default_mains_hz > 0, "The mains frequency must be positive")
        _check(self.quality >= 1, "A notch needs a quality factor of at least 1")


@dataclass(frozen=True)
class Detector:
    """Beat detector settings. A candidate peak must reach `threshold` times the maximum energy of its series."""

    energy_window_s: float = 0.15
    min_distance_s: float = 0.2
    search_radius_s: float = 0.4
    threshold: float = 0.5

    def __post_init__(self) -> None:
        _check(min(astuple(self)) >= 0, "Detector settings cannot be negative")


@dataclass(frozen=True)
class BeatWindow:
    """The signal window extracted around each R peak."""

    before_s: float = 0.25
    after_s: float = 0.4

    def __post_init__(self) -> None:
        _check(min(astuple(self)) >= 0, "A beat window cannot be negative")


@dataclass(frozen=True)
class WaveSearch:
    """Wave search windows, as distances from the R peak or, for the P onset and T offset, from the wave's own peak.

    The P search starts at least `p_clearance_s` after the previous beat, and the T search stops `t_clearance_s` before
    the next. A wave ends where the signal returns to within `edge_fraction` of the wave's amplitude.
    """

    q_search_s: float = 0.05
    s_search_s: float = 0.06
    p_near_s: float = 0.10
    p_far_s: float = 0.28
    t_near_s: float = 0.15
    t_far_s: float = 0.40
    p_clearance_s: float = 0.10
    t_clearance_s: float = 0.05
    p_onset_search_s: float = 0.08
    t_offset_search_s: float = 0.15
    st_offset_s: float = 0.06
    edge_fraction: float = 0.5

    def __post_init__(self) -> None:
        _check(min(astuple(self)) >= 0, "Wave search settings cannot be negative")
        _check(
            self.p_near_s < self.p_far_s and self.t_near_s < self.t_far_s,
            "A near limit must be below its far one",
        )


@dataclass(frozen=True)
class IntervalLimits:
    """Inclusive limits in milliseconds. Out-of-range values are treated as landmark detection errors and nulled."""

    pr_ms: tuple[float, float] = (80.0, 300.0)
    qrs_ms: tuple[float, float] = (40.0, 200.0)
    qtc_ms: tuple[float, float] = (300.0, 600.0)


@dataclass(frozen=True)
class Rhythm:
    """The heart rate range for valid RR intervals, and the resampling rate for spectral analysis."""

    min_bpm: float = 30.0
    max_bpm: float = 220.0
    grid_hz: float = 4.0

    def __post_init__(self) -> None:
        _check(
            0 < self.min_bpm <= self.max_bpm,
            "Heart rate limits need 0 < min_bpm <= max_bpm",
        )
        _check(self.grid_hz > 0, "The grid rate must be positive")


@dataclass(frozen=True)
class EcgSettings:
    """All settings for a full ECG analysis."""

    band: Band = Band()
    notch: Notch = Notch()
    detector: Detector = Detector()
    window: BeatWindow = BeatWindow()
    waves: WaveSearch = WaveSearch()
    limits: IntervalLimits = IntervalLimits()
    rhythm: Rhythm = Rhythm()


# The frequency band that contains most of a QRS complex's energy (Pan and Tompkins, 1985).
QRS_BAND = Band(low_hz=5.0, high_hz=15.0, order=2)

DETECTOR_PRESETS = {
    "default": Detector(),
    "narrow": Detector(energy_window_s=0.1, min_distance_s=0.2, search_radius_s=0.15),
    "wide": Detector(energy_window_s=0.25, min_distance_s=0.4, search_radius_s=0.6),
}
