"""Reference heart rate variability (HRV) metrics computed from RR intervals in samples."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq

from tacholab.sources.tables import table_path


def filter_valid_intervals(intervals: list[int], fs: float) -> list[int]:
    return [rr for rr in intervals if 60000 / 220 <= rr / fs * 1000 <= 2000]


def compute_welch_spectrum(valid_rr: list[int], fs: float) -> list[dict]:
    """Estimate the power spectral density with Welch's method, using an explicit DFT."""
    if len(valid_rr) < 4:
        return []
    beat_offsets = list(accumulate(valid_rr[1:], initial=0))
    n_points = math.ceil(4 * beat_offsets[-1] / Fraction(fs))
    resampled = np.interp(
        np.arange(n_points) * fs / 4,
        beat_offsets,
        [(rr - valid_rr[0]) / fs * 1000 for rr in valid_rr],
    )
    size = min(256, n_points)
    j, k = np.arange(size), np.arange(size // 2 + 1)
    hann_window = np.sin(np.pi * j / size) ** 2
    segments = np.array(
        [
            resampled[start : start + size]
            for start in range(0, n_points - size + 1, size - size // 2)
        ]
    )
    dft = (
        (segments - segments.mean(axis=1, keepdims=True))
        * hann_window
        @ np.exp(-2j * np.pi * np.outer(j, k) / size)
    )
    power = (
        (abs(dft) ** 2).mean(axis=0)
        / (4 * sum(hann_window**2))
        * np.where((k == 0) | (2 * k == size), 1, 2)
    )
    return [
        {
            "bin_no": b,
            "exact_hz": Fraction(4 * b, size),
            "freq_hz": 4 * b / size,
            "density": p,
            "n_segments": len(dft),
        }
        for b, p in enumerate(power)
    ]


def compute_hrv_metrics(intervals: list[int], fs: float) -> dict:
    """Return all heart rate and HRV metrics, omitting any that are undefined."""
    valid_rr = filter_valid_intervals(intervals, fs)
    metrics = {
        "n_intervals": len(intervals),
        "n_valid": len(valid_rr),
        "rejected_beats": len(intervals) - len(valid_rr),
    }
    if len(valid_rr) > 1:
        rr_ms = [rr / fs * 1000 for rr in valid_rr]
        successive_diffs = [abs(later - earlier) for earlier, later in pairwise(rr_ms)]
        metrics |= {
            "mean_rr_ms": statistics.fmean(rr_ms),
            "heart_rate_bpm": 60000 / statistics.fmean(rr_ms),
            "sdnn_ms": statistics.stdev(rr_ms),
            "rmssd_ms": math.hypot(*successive_diffs)
            / math.sqrt(len(successive_diffs)),
            "pnn50_pct": statistics.fmean(
                100 * (diff > 50) for diff in successive_diffs
            ),
        }
    bins = compute_welch_spectrum(valid_rr, fs)
    for name, low, high in (("lf_power", "0.04", "0.15"), ("hf_power", "0.15", "0.4")):
        band = [
            (row["freq_hz"], row["density"])
            for row in bins
            if Fraction(low) <= row["exact_hz"] < Fraction(high)
        ]
        if band:
            metrics[name] = math.fsum(
                (f1 - f0) * (d0 + d1) / 2 for (f0, d0), (f1, d1) in pairwise(band)
            )
    if "lf_power" in metrics and metrics.get("hf_power", 0) >= 1e-9:
        metrics["lf_hf_ratio"] = metrics["lf_power"] / metrics["hf_power"]
    return metrics


def monitor_results(data_dir: str) -> dict[str, list[dict]]:
    """Return the expected rows of the spectral and windowed monitor queries, keyed by query name."""
    r_peaks = defaultdict(set)
    for row in pq.read_table(
        table_path(data_dir, "monitor_beats"), columns=["record_id", "r_sample"]
    ).to_pylist():
        r_peaks[row["record_id"]].add(row["r_sample"])
    results = defaultdict(list)
    for record in pq.read_table(table_path(data_dir, "ecg_records")).to_pylist():
        fs, key = record["fs_hz"], {"record_id": record["record_id"]}
        if record["record_kind"] != "beats" or not 0 < (fs or 0) < math.inf:
            continue
        windows = defaultdict(list)
        for earlier, later in pairwise(sorted(r_peaks[record["record_id"]])):
            windows[math.floor(later / (300 * fs))].append(later - earlier)
        intervals = [rr for window in windows.values() for rr in window]
        results["rr_spectrum"] += [
            key | row
            for row in compute_welch_spectrum(filter_valid_intervals(intervals, fs), fs)
        ]
        results["lf_hf_ratio"].append(key | compute_hrv_metrics(intervals, fs))
        results["record_features"].append(
            key
            | {"n_beats": len(r_peaks[record["record_id"]])}
            | compute_hrv_metrics(intervals, fs)
        )
        results["hrv_windows"] += [
            key | {"window_no": window_no} | compute_hrv_metrics(window, fs)
            for window_no, window in windows.items()
        ]
    return results
