"""The NumPy helpers that tasks apply to tiles and batches."""

import math
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tacholab.functions import iir
from tacholab.functions.maxima import (
    find_local_maxima,
    moving_mean,
    refine_peak_positions,
    suppress_non_maxima,
)
from tests.brute_force import waveforms

hypothesis_settings = settings(database=None, deadline=None, derandomize=True)
coarse_curves = st.lists(st.integers(0, 4), min_size=1, max_size=60).map(
    lambda values: np.array(values, dtype=float)
)


def measure_frequency_response(zero_phase_filter, hz: float, fs: float) -> complex:
    """The filter's gain on a tone, measured away from the ends; a delay would make it complex."""
    tone = np.exp(2j * np.pi * hz * np.arange(int(200 * fs)) / fs)
    middle = len(tone) // 2
    return (zero_phase_filter(tone.real) + 1j * zero_phase_filter(tone.imag))[
        middle
    ] / tone[middle]


@pytest.mark.parametrize("order", [1, 2, 3, 4, 6])
@pytest.mark.parametrize("fs", [100.0, 1000.0])
def test_band_pass_halves_its_edges_without_delay(order, fs):
    band = iir.butterworth_band(0.5, 40.0, order, fs)
    assert [
        measure_frequency_response(band, hz, fs) for hz in (0, 0.5, 40)
    ] == pytest.approx([0, 0.5, 0.5], abs=1e-9)


def test_upper_edge_stays_below_the_nyquist_frequency():
    assert measure_frequency_response(
        iir.butterworth_band(0.5, 40.0, 4, 60.0), 29.7, 60.0
    ) == pytest.approx(0.5)


def test_notch_removes_its_tone_and_keeps_a_constant():
    notch = iir.notch(60.0, 30.0, 360.0)
    assert [
        measure_frequency_response(notch, hz, 360.0) for hz in (60, 0)
    ] == pytest.approx([0, 1], abs=1e-9)


@pytest.mark.parametrize("length", [28, 64, 65, 3000])
@pytest.mark.parametrize("fs", [101.0, 250.0, 1000.0])
def test_filters_match_a_sample_by_sample_recursion_up_to_the_ends(length, fs):
    signal = np.random.default_rng(length).normal(3, 1, length)
    for order in (3, 4):
        expected = waveforms.apply_bandpass_filter(signal, fs, order=order)
        assert iir.butterworth_band(0.5, 40.0, order, fs)(signal) == pytest.approx(
            expected, abs=1e-10
        )
    assert iir.notch(50.0, 30.0, fs)(signal) == pytest.approx(
        waveforms.apply_notch_filter(signal, fs, 50.0), abs=1e-10
    )


@hypothesis_settings
@given(coarse_curves, st.integers(1, 150))
def test_moving_mean_divides_by_the_full_width_at_the_ends(curve, width):
    expected = [
        curve[max(i - width // 2, 0) : i + (width - 1) // 2 + 1].sum() / width
        for i in range(len(curve))
    ]
    assert moving_mean(curve, width).tolist() == expected


def test_a_curve_shorter_than_the_window_has_no_maxima_from_rounding():
    assert len(set(moving_mean(np.random.default_rng(0).random(28), 150))) == 1


@pytest.mark.parametrize("width", range(29, 54))
def test_a_level_top_extends_over_the_zero_with_which_a_short_curve_begins(width):
    curve = np.append(0.0, np.random.default_rng(width).random(27))
    first = 27 - (width - 1) // 2
    last = width // 2 + 1
    assert find_local_maxima(moving_mean(curve, width)).tolist() == (
        [(first + last) // 2] if last < 27 else []
    )


@hypothesis_settings
@given(coarse_curves)
def test_level_tops_count_once_and_ends_never(curve):
    runs = [
        list(places) for _, places in groupby(range(len(curve)), curve.__getitem__)
    ][1:-1]
    expected = [
        (run[0] + run[-1]) // 2
        for run in runs
        if curve[run[0] - 1] < curve[run[0]] > curve[run[-1] + 1]
    ]
    assert find_local_maxima(curve).tolist() == expected


def test_a_suppressed_maximum_suppresses_nothing_and_the_later_wins_a_tie():
    positions = np.array([0, 8, 16, 40, 45, 55])
    heights = np.array([3.0, 2.0, 1.0, 5.0, 5.0, 1.0])
    standing, _ = suppress_non_maxima(positions, heights, 10, np.zeros(6, dtype=bool))
    assert positions[standing].tolist() == [0, 16, 45, 55]


@hypothesis_settings
@given(coarse_curves, st.integers(2, 5), st.integers(0, 60))
def test_verdicts_reached_on_part_of_a_curve_hold_for_the_whole(heights, distance, cut):
    positions = np.arange(len(heights))
    truth, _ = suppress_non_maxima(positions, heights, distance, positions < 0)
    standing, undecided = suppress_non_maxima(
        positions[:cut], heights[:cut], distance, positions[:cut] >= cut - distance
    )
    assert (standing == truth[:cut])[~undecided].all()


@hypothesis_settings
@given(coarse_curves, st.integers(1, 6), st.integers(0, 3))
def test_summits_are_the_rounded_vertex_of_a_parabola(curve, radius, origin):
    series = waveforms.Series(np.arange(30.0), 250.0)
    series.x = [-math.inf] * origin + curve.tolist()
    positions = np.arange(radius, len(curve))
    expected = [
        series.summit(position + origin, radius) - origin for position in positions
    ]
    assert refine_peak_positions(curve, positions, radius, origin).tolist() == expected
