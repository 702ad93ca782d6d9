"""Reference ECG signal pipeline that processes one full series at a time, sample by sample."""

from __future__ import annotations

import cmath
import math
import statistics
from bisect import bisect, insort
from collections import defaultdict
from functools import cached_property
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow.parquet as pq

from tacholab.sources.tables import table_path
from tests.brute_force import rhythm

MEASURES = "pr_interval_ms qrs_duration_ms qt_interval_ms qtc_ms st_elevation_mv p_amplitude_mv t_amplitude_mv".split()
FEATURES = (
    "heart_rate_bpm mean_rr_ms sdnn_ms rmssd_ms pnn50_pct lf_hf_ratio n_beats rejected_beats".split()
    + MEASURES
)
WINDOWS = {
    "default": (0.15, 0.2, 0.4),
    "narrow": (0.1, 0.2, 0.15),
    "wide": (0.25, 0.4, 0.6),
}


def apply_zero_phase_filter(values, zeros, poles, gain) -> list[float]:
    """Filter the reflection-padded signal forward and backward, with one first-order section per zero-pole pair."""
    values, pad_len = list(values), 3 * (len(poles) + 1)
    left_pad = [2 * values[0] - values[k] for k in range(pad_len, 0, -1)]
    right_pad = [2 * values[-1] - values[-1 - k] for k in range(1, pad_len + 1)]
    signal = np.array(left_pad + values + right_pad, dtype=complex)
    for _ in range(2):
        for zero, pole in zip(zeros, poles):
            feedforward = (signal - zero * np.append(signal[0], signal[:-1])).tolist()
            steady_state = feedforward[0] / (1 - pole)
            signal = np.array(
                list(
                    accumulate(
                        feedforward, lambda y, x: pole * y + x, initial=steady_state
                    )
                )[1:]
            )
        signal = gain * signal[::-1]
    return signal.real[pad_len:-pad_len].tolist()


def apply_bandpass_filter(values, fs, low=0.5, high=40.0, order=4) -> list[float]:
    lower, upper = (
        math.tan(math.pi * cutoff / fs) for cutoff in (low, min(high, 0.99 * fs / 2))
    )
    prototype_poles = [
        1j * cmath.exp(1j * math.pi * (k + 0.5) / order) for k in range(order)
    ]
    analog_poles = [
        complex(s)
        for p in prototype_poles
        for s in np.roots([1, -p * (upper - lower), lower * upper])
    ]
    gain = (upper - lower) ** order / math.prod(1 - s for s in analog_poles)
    analog_poles.sort(key=abs)
    return apply_zero_phase_filter(
        values,
        [1] * order + [-1] * order,
        [(1 + s) / (1 - s) for s in analog_poles],
        gain,
    )


def apply_notch_filter(values, fs, mains_hz, quality=30) -> list[float]:
    angle = 2 * math.pi * mains_hz / fs
    gain = 1 / (1 + math.tan(angle / (2 * quality)))
    poles = [
        complex(pole)
        for pole in np.roots([1, -2 * gain * math.cos(angle), 2 * gain - 1])
    ]
    return apply_zero_phase_filter(
        values, [cmath.exp(1j * angle), cmath.exp(-1j * angle)], poles, gain
    )


def get_series_status(
    samples: dict[int, float | None], fs: float | None, mains_hz: float
) -> str:
    values = list(samples.values())
    if not 0 < (fs or 0) < math.inf:
        return "no_rate"
    failures = {
        "low_rate": fs <= 30 or not 0 < mains_hz < fs / 2,
        "gaps": set(samples) != set(range(len(samples))),
        "missing_values": any(
            value is None or not math.isfinite(value) for value in values
        ),
        "too_short": len(values) <= 27,
        "flat": len(set(values)) == 1,
    }
    return next((name for name, failed in failures.items() if failed), "ok")


class Series:
    """A valid ECG series, with methods for each analysis stage."""

    def __init__(self, raw, fs, mains_hz=50.0, order=4):
        self.raw, self.fs = list(raw), fs
        self.banded = apply_bandpass_filter(raw, fs, order=order)
        self.x = apply_notch_filter(self.banded, fs, mains_hz)

    def n(self, seconds: float) -> int:
        return math.floor(seconds * self.fs)

    @cached_property
    def slopes(self) -> list[float]:
        return [0.0] + [
            (b - a) ** 2
            for a, b in pairwise(apply_bandpass_filter(self.x, self.fs, 5.0, 15.0, 2))
        ]

    def energy(self, window_s: float = 0.15) -> list[float]:
        m = self.n(window_s)
        return [
            sum(self.slopes[max(i - m // 2, 0) : i + (m - 1) // 2 + 1]) / m
            for i in range(len(self.x))
        ]

    def candidates(
        self, window_s: float = 0.15, distance_s: float = 0.2
    ) -> dict[int, float]:
        energy = self.energy(window_s)
        runs = [
            (height, list(indices))
            for height, indices in groupby(range(len(energy)), energy.__getitem__)
        ]
        threshold = max(energy) / 2
        local_maxima = [
            (height, (indices[0] + indices[-1]) // 2)
            for (prev_height, _), (height, indices), (next_height, _) in zip(
                runs, runs[1:], runs[2:]
            )
            if prev_height < height > next_height and height >= threshold
        ]
        accepted: list[int] = []
        for _, idx in sorted(local_maxima, reverse=True):
            pos = bisect(accepted, idx)
            if all(
                abs(idx - other) >= self.n(distance_s)
                for other in accepted[max(pos - 1, 0) : pos + 1]
            ):
                insort(accepted, idx)
        return {idx: energy[idx] for idx in accepted}

    def peaks(
        self, candidates, distance_s: float = 0.2, radius_s: float = 0.4
    ) -> list[int]:
        refined_peaks = sorted(
            {self.summit(idx, self.n(radius_s)) for idx in candidates}
        )
        close_pairs = [
            pair
            for pair in pairwise(refined_peaks)
            if pair[1] - pair[0] < self.n(distance_s)
        ]
        suppressed = {
            min(reversed(pair), key=self.x.__getitem__) for pair in close_pairs
        }
        return [idx for idx in refined_peaks if idx not in suppressed]

    def beats(self, peaks: list[int]) -> list[dict]:
        peak_triples = zip([-math.inf, *peaks], peaks, [*peaks[1:], math.inf])
        return [
            {"beat_index": index} | self._beat(*triple)
            for index, triple in enumerate(peak_triples)
        ]

    def rhythm(self, peaks: list[int]) -> dict:
        return {"n_beats": len(peaks)} | rhythm.compute_hrv_metrics(
            [b - a for a, b in pairwise(peaks)], self.fs
        )

    def features(self, peaks: list[int]) -> dict:
        metrics = self.rhythm(peaks)
        return metrics | (
            compute_medians(self.beats(peaks)) if metrics["n_valid"] > 1 else {}
        )

    def summit(self, idx: int, radius: int) -> int:
        window = range(idx - radius, idx + radius)
        if window.start < 0 or window.stop > len(self.x):
            return idx
        peak = max(window, key=self.x.__getitem__)
        if peak in (window[0], window[-1]):
            return peak
        rise = self.x[peak] - self.x[peak - 1]
        fall = self.x[peak] - self.x[peak + 1]
        return round(peak + (rise - fall) / (2 * (rise + fall)))

    def _places(self, start, stop) -> range:
        return range(max(start, 0), min(stop, len(self.x)))

    def _edge(self, peak: int | None, max_offset: int) -> int | None:
        if peak is None:
            return None
        indices = list(
            self._places(peak, peak + max_offset + 1)
            if max_offset > 0
            else self._places(peak + max_offset, peak + 1)[::-1]
        )
        height = self.x[peak] - self.x[indices[-1]]
        threshold = self.x[indices[-1]] + height / 2
        return next(
            (
                i
                for i in indices
                if math.copysign(1, height) * (self.x[i] - threshold) <= 0
            ),
            indices[-1],
        )

    def _beat(self, prev_r, r: int, next_r) -> dict:
        x, n = self.x, self.n
        search_windows = [
            (min, self._places(r - n(0.05), r)),
            (min, self._places(r, r + n(0.06))),
            (max, self._places(max(r - n(0.28), prev_r + n(0.1)), r - n(0.1))),
            (max, self._places(r + n(0.15), min(r + n(0.4), next_r - n(0.05)))),
        ]
        q, s, p, t = (
            extremum(window, key=x.__getitem__) if len(window) > 1 else None
            for extremum, window in search_windows
        )
        p_onset = self._edge(p, -n(0.08))
        t_offset = self._edge(t, n(0.15))
        baseline = statistics.median(
            [x[i] for i in self._places(r - n(0.28), r - n(0.1))] or x[:1]
        )
        qrs_onset = r if q is None else q
        rr = r - prev_r if prev_r >= 0 else next_r - r

        def duration(start, end, low=-math.inf, high=math.inf, rr_s=1.0):
            ms = (
                None
                if None in (start, end)
                else (end - start) / self.fs * 1000 / math.sqrt(rr_s)
            )
            return ms if ms is not None and low <= ms <= high else None

        def amplitude(idx, offset=0):
            return None if idx is None else x[min(idx + offset, len(x) - 1)] - baseline

        values = [
            duration(p_onset, qrs_onset, 80, 300),
            duration(q, s, 40, 200),
            duration(qrs_onset, t_offset),
            duration(qrs_onset, t_offset, 300, 600, rr / self.fs),
            amplitude(s, n(0.06)),
            amplitude(p),
            amplitude(t),
        ]
        indices = {
            "r": r,
            "q": q,
            "s": s,
            "p_peak": p,
            "t_peak": t,
            "p_onset": p_onset,
            "t_offset": t_offset,
        }
        fiducial_points = {f"{name}_sample": idx for name, idx in indices.items()}
        return (
            fiducial_points
            | {"r_mv": x[r], "baseline_mv": baseline}
            | dict(zip(MEASURES, values))
        )


def compute_medians(beats: list[dict]) -> dict:
    non_null_values = {
        name: [beat[name] for beat in beats if beat[name] is not None]
        for name in MEASURES
    }
    return {
        name: statistics.median(values)
        for name, values in non_null_values.items()
        if values
    }


def build_feature_row(
    values: list, fs: float | None, order: int = 4, windows=WINDOWS["default"]
) -> dict:
    """Return the status and features of an uploaded lead."""
    row = {"status": get_series_status(dict(enumerate(values)), fs, 50.0), "fs_hz": fs}
    if row["status"] == "ok":
        series = Series(values, fs, order=order)
        row |= series.features(
            series.peaks(series.candidates(*windows[:2]), *windows[1:])
        )
    return row


def series_results(series: Series, mains_hz: float) -> dict[str, list[dict]]:
    """Return the expected rows of each waveform query for one series, without the key columns."""
    fs, x = series.fs, series.x
    candidates = series.candidates()
    peaks = series.peaks(candidates)
    beats, peak_set = series.beats(peaks), set(peaks)
    n_before, n_after = series.n(0.25), series.n(0.4)
    waves = {
        r: x[r - n_before : r + n_after]
        for r in peaks
        if n_before <= r <= len(x) - n_after
    }
    annotated = [
        {
            "sample_idx": i,
            "time_s": i / fs,
            "raw": raw,
            "filtered": x[i],
            "r_peak": i in peak_set,
        }
        for i, raw in enumerate(series.raw)
    ]
    signals = {
        "bandpass": series.banded,
        "notch": apply_notch_filter(series.raw, fs, mains_hz),
        "preprocess_signal": x,
    }
    sweep = {name: series.candidates(*windows[:2]) for name, windows in WINDOWS.items()}
    return {
        **{
            name: [{"sample_idx": i, "filtered_mv": mv} for i, mv in enumerate(signal)]
            for name, signal in signals.items()
        },
        **dict.fromkeys(
            "detect_qrs delineate_beats wave_bounds beat_intervals export_beat_intervals".split(),
            beats,
        ),
        "qrs_energy": [
            {"sample_idx": i, "slope_energy": series.slopes[i], "energy": e}
            for i, e in enumerate(series.energy())
        ],
        "peak_candidates": [
            {"sample_idx": idx, "energy": energy} for idx, energy in candidates.items()
        ],
        "refine_peaks": [
            {
                "sample_idx": idx,
                "r_sample": (r := series.summit(idx, n_after)),
                "r_mv": x[r],
            }
            for idx in candidates
        ],
        "detector_settings_sweep": [
            {"setting": name, "n_candidates": len(detections)}
            | series.rhythm(series.peaks(detections, *WINDOWS[name][1:]))
            for name, detections in sweep.items()
        ],
        "segment_beats": [{"r_sample": r, "wave": wave} for r, wave in waves.items()],
        "mean_beat": [
            {
                "point_no": i,
                "rel_time_s": (i - n_before) / fs,
                "mean_mv": statistics.fmean(values),
                "n_waves": len(waves),
            }
            for i, values in enumerate(zip(*waves.values()))
        ],
        "beat_shape_match": [
            {
                "r_sample": r,
                "correlation": (
                    np.corrcoef(wave, template)[0, 1]
                    if min(np.ptp(wave), np.ptp(template)) >= 1e-6
                    else None
                ),
                "rms_diff_mv": np.sqrt(np.mean((wave - template) ** 2)),
            }
            for template in [np.mean(list(waves.values()), axis=0) if waves else None]
            for r, wave in waves.items()
        ],
        "wave_markers": [
            beat
            | {
                "wave_name": name[0].upper(),
                "sample_idx": idx,
                "time_s": idx / fs,
                "filtered_mv": x[idx],
            }
            for beat in beats
            for name in ("p_peak", "q", "r", "s", "t_peak")
            if (idx := beat[f"{name}_sample"]) is not None
        ],
        "median_intervals": [{"n_beats": len(peaks)} | compute_medians(beats)],
        "export_annotated_signal": annotated,
        "time_slice": [row for row in annotated if row["time_s"] <= 10],
        "analyze_ecg": [{"status": "ok", "fs_hz": fs} | series.features(peaks)],
    }


def table_results(data_dir: str) -> dict[str, list[dict]]:
    """Return the expected rows of every waveform query for the tables in `data_dir`."""
    records_by_id = {
        row["record_id"]: row
        for row in pq.read_table(table_path(data_dir, "ecg_records")).to_pylist()
    }
    samples = pq.read_table(table_path(data_dir, "ecg_samples")).to_pandas()
    results = defaultdict(list)
    peaks = defaultdict(dict)
    for (record_id, lead), rows in samples.groupby(["record_id", "lead_name"]):
        key, record = {"record_id": record_id, "lead_name": lead}, records_by_id.get(
            record_id, {}
        )
        fs = record.get("fs_hz")
        mains_hz = 50.0 if record.get("mains_hz") is None else record["mains_hz"]
        values = dict(zip(rows["sample_idx"], rows["mv"]))
        status = get_series_status(values, fs, mains_hz)
        if status != "ok":
            results["analyze_ecg"].append(key | {"status": status, "fs_hz": fs})
            continue
        lead_results = series_results(
            Series([values[i] for i in range(len(values))], fs, mains_hz), mains_hz
        )
        peaks[record_id][lead] = np.array(
            [beat["r_sample"] for beat in lead_results["detect_qrs"]]
        )
        for name, query_rows in lead_results.items():
            results[name] += [key | row for row in query_rows]
    for record_id, peaks_by_lead in peaks.items():
        results["lead_agreement"] += _compute_lead_agreement(
            record_id,
            peaks_by_lead,
            math.floor(0.15 * records_by_id[record_id]["fs_hz"]),
        )
    results["cohort_feature_summary"] = _compute_cohort_rows(
        [row for row in results["analyze_ecg"] if row["status"] == "ok"]
    )
    return results


def wide_results(data_dir: str) -> dict[str, list[dict]]:
    """Return the expected rows of the queries on wide-format recordings."""
    records = pq.read_table(table_path(data_dir, "ecg_wide_records")).to_pylist()
    sampling_rates = {row["record_id"]: row["fs_hz"] for row in records}
    results = defaultdict(list)
    wide_df = (
        pq.read_table(table_path(data_dir, "ecg_wide"))
        .to_pandas()
        .drop_duplicates()
        .sort_values("sample_idx")
    )
    for record_id, rows in wide_df.groupby("record_id"):
        for lead in ("I", "II", "V5"):
            key, fs = {"record_id": record_id, "lead_name": lead}, sampling_rates.get(
                record_id
            )
            values = [
                value if math.isfinite(value) else None
                for value in rows[f"lead_{lead.lower()}"]
            ]
            if set(values) == {None}:
                results["analyze_chosen_leads"].append(
                    key | {"status": "no_lead", "fs_hz": fs}
                )
                continue
            results["select_leads"] += [
                key | {"sample_idx": i, "mv": mv}
                for i, mv in zip(rows["sample_idx"], values)
            ]
            results["analyze_chosen_leads"].append(key | build_feature_row(values, fs))
    return results


def _compute_lead_agreement(
    record_id: int, peaks_by_lead: dict[str, np.ndarray], tolerance: int
) -> list[dict]:
    rows = []
    for a, b in combinations(sorted(peaks_by_lead), 2):
        is_match = abs(peaks_by_lead[a][:, None] - peaks_by_lead[b]) <= tolerance
        match_counts = int(is_match.any(axis=1).sum()), int(is_match.any(axis=0).sum())
        agreement = (
            sum(match_counts) / sum(is_match.shape) if any(is_match.shape) else None
        )
        columns = "record_id lead_a lead_b beats_a beats_b matched_a matched_b agreement".split()
        rows.append(
            dict(
                zip(
                    columns,
                    (record_id, a, b, *is_match.shape, *match_counts, agreement),
                )
            )
        )
    return rows


def _compute_cohort_rows(valid_rows: list[dict]) -> list[dict]:
    rows = []
    for lead in {row["lead_name"] for row in valid_rows}:
        for name in FEATURES:
            values = [
                row[name]
                for row in valid_rows
                if row["lead_name"] == lead and row.get(name) is not None
            ]
            rows.append({"lead_name": lead, "feature": name, "n": len(values)})
            if values:
                rows[-1] |= dict(
                    zip(
                        ("q1", "median_value", "q3"),
                        np.quantile(values, [0.25, 0.5, 0.75]),
                    )
                )
                rows[-1] |= {
                    "mean_value": np.mean(values),
                    "std": np.std(values, ddof=1) if values[1:] else None,
                }
    return rows
