"""Reference parsers that read uploaded files one character or value at a time."""

from __future__ import annotations

import math
import re
import statistics
import string
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq

from tacholab.functions.cells import MISSING_TOKENS
from tacholab.operators.listings.columns import (
    RAW_COLUMNS,
    HEADER_TO_COLUMN,
    NUMERIC_RAW_COLUMNS,
)
from tacholab.sources.tables import table_path
from tests.brute_force.waveforms import WINDOWS, build_feature_row


def parse_csv(text: str) -> tuple[str | None, list[list[str]]]:
    """Parse CSV text and return its error status, if any, and its records, starting with the header."""
    text = text.removeprefix("\ufeff")
    records, cells, state, line_length, pos = [], [""], "start", 0, 0
    while pos < len(text):
        char = (
            "\r\n" if state != "quoted" and text.startswith("\r\n", pos) else text[pos]
        )
        pos += len(char)
        if state != "quoted" and char.endswith("\n"):
            records += [cells] if line_length else []
            cells, state, line_length = [""], "start", 0
            continue
        line_length += 1
        if state != "quoted" and char == ",":
            cells, state = [*cells, ""], "start"
        elif char == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        else:
            cells[-1] += char
            state = "quoted" if state == "quoted" else "plain"
    records += [cells] if line_length else []
    if not records:
        return "empty", []
    is_malformed = state == "quoted" or any(
        len(record) > len(records[0]) for record in records
    )
    return "malformed" if is_malformed else None, records


def records_to_dicts(records: list[list[str]]) -> list[dict[str, str | None]]:
    header = records[0]
    return [
        {name: (record + [None] * len(header))[header.index(name)] for name in header}
        for record in records[1:]
    ]


def non_missing_cells(record: dict[str, str | None]) -> frozenset[tuple[str, str]]:
    return frozenset(
        (name, cell)
        for name, cell in record.items()
        if cell not in (None, *MISSING_TOKENS)
    )


def number(cell: str | None) -> float | None:
    trimmed = (cell or "").strip(string.whitespace)
    try:
        return (
            float(trimmed)
            if set(trimmed) <= set("0123456789+-.eE") and math.isfinite(float(trimmed))
            else None
        )
    except ValueError:
        return None


def cleaned(row: dict) -> dict | None:
    """Parse and trim a raw listing, returning None if it fails validation."""
    cells = {
        name: None if row[name] in MISSING_TOKENS else row[name] for name in RAW_COLUMNS
    }
    row = row | {
        name: number(cell) if name in NUMERIC_RAW_COLUMNS else cell and cell.strip()
        for name, cell in cells.items()
    }
    is_valid_year = row["model_year"] is None or 1950 <= row["model_year"] <= 2027
    return (
        row
        if (row["selling_price"] or 0) > 0
        and (row["mileage"] or 0) >= 0
        and is_valid_year
        else None
    )


def listing_file_results(data_dir: str) -> dict[str, list[dict]]:
    results, seen = defaultdict(list), set()
    for file in (
        pq.read_table(table_path(data_dir, "listing_files"))
        .sort_by("file_id")
        .to_pylist()
    ):
        error, records = parse_csv(file["file_content"])
        report = {"file_id": file["file_id"], "status": error}
        results["validate_listing_files"].append(report)
        if error:
            continue
        missing = sorted(HEADER_TO_COLUMN.keys() - records[0])
        extra = sorted(records[0] - HEADER_TO_COLUMN.keys())
        report |= {
            "missing_columns": missing,
            "extra_columns": extra,
            "n_rows": len(records) - 1,
        }
        report["status"] = "missing_columns" if missing else "ok"
        for row_no, record in enumerate(
            [] if missing else records_to_dicts(records), 1
        ):
            cells = dict(non_missing_cells(record))
            row = {"file_id": file["file_id"], "row_no": row_no} | {
                c: cells.get(h) for h, c in HEADER_TO_COLUMN.items()
            }
            results["read_listings_csv"].append(row)
            if frozenset(cells.items()) not in seen and cleaned(row):
                seen.add(frozenset(cells.items()))
                results["load_and_clean_files"].append(cleaned(row))
    return results


def signal_file_results(data_dir: str) -> dict[str, list[dict]]:
    results = defaultdict(list)
    for file in pq.read_table(table_path(data_dir, "ecg_csv_files")).to_pylist():
        (error, records), time_column = (
            parse_csv(file["file_content"]),
            file["time_column"],
        )
        status = error or (
            "ok"
            if time_column is None or time_column in records[0]
            else "no_time_column"
        )
        report = {"file_id": file["file_id"], "status": status}
        results["infer_sampling_rate"].append(report)
        if status != "ok":
            continue
        rows = records_to_dicts(records)
        times = [number(row.get(time_column)) for row in rows]
        steps = [
            curr - prev for prev, curr in pairwise(times) if None not in (prev, curr)
        ]
        median_step = statistics.median(steps) if steps else None
        inferred_fs = float(round(1 / median_step)) if (median_step or 0) > 0 else 250.0
        fs = inferred_fs if file["stated_fs_hz"] is None else file["stated_fs_hz"]
        report |= {
            "n_rows": len(rows),
            "median_step_s": median_step,
            "inferred_fs_hz": inferred_fs,
            "fs_hz": fs,
        }
        if time_column is None:
            times = [i / fs if 0 < fs < math.inf else None for i in range(len(rows))]
        for lead in set(records[0]) - {time_column} if rows else ():
            key, values = {"file_id": file["file_id"], "lead_name": lead}, [
                number(row[lead]) for row in rows
            ]
            results["read_signal_csv"] += [
                key | {"sample_idx": i, "fs_hz": fs, "time_s": times[i], "mv": mv}
                for i, mv in enumerate(values)
            ]
            results["analyze_csv_uploads"].append(key | build_feature_row(values, fs))
    return results


def wfdb_results(data_dir: str) -> dict[str, list[dict]]:
    uploads = pq.read_table(table_path(data_dir, "ecg_record_files")).to_pylist()
    uploads.sort(key=lambda file: (file["received_at"], file["file_id"]))
    files = {file["file_name"]: file["file_content"] for file in uploads}
    results = defaultdict(list)
    for name in (name for name in files if name.endswith(".hea")):
        record = {"record_name": name.removesuffix(".hea")}
        report, leads = _read_recording(files[name], files)
        results["validate_wfdb_records"].append(record | report)
        for lead, values in leads.items():
            key, fs = record | {"lead_name": lead}, report["fs_hz"]
            results["ingest_wfdb"] += [
                key | {"sample_idx": i, "fs_hz": fs, "time_s": i / fs, "mv": mv}
                for i, mv in enumerate(values)
            ]
            results["analyze_wfdb_uploads"].append(key | build_feature_row(values, fs))
        if "II" in leads:
            results["lead_two_rhythm_report"].append(
                record | build_feature_row(leads["II"], fs, 3, WINDOWS["wide"])
            )
        elif leads:
            results["lead_two_rhythm_report"].append(record | {"status": "no_lead"})
    return results


def _read_recording(
    header: bytes, files: dict[str, bytes]
) -> tuple[dict, dict[str, list]]:
    try:
        record_line, *signal_lines = [
            line
            for line in map(str.strip, header.decode().split("\n"))
            if line and line[0] != "#"
        ]
        _, n_leads, fs, n_samples = record_line.split()[:4]
        metadata = {
            "n_leads": int(n_leads),
            "fs_hz": float(fs),
            "n_samples": int(n_samples),
        }
        leads = dict(map(_read_lead, signal_lines))
    except ValueError:
        return {"status": "bad_header"}, {}
    if (
        min(metadata.values()) <= 0
        or not len(signal_lines) == len(leads) == metadata["n_leads"]
    ):
        return {"status": "bad_header"}, {}
    storage_specs = {storage_spec for storage_spec, _, _ in leads.values()}
    data_file, fmt, offset = min(storage_specs)
    if len(storage_specs) > 1 or fmt not in (16, 212):
        return metadata | {"status": "unsupported"}, {}
    if data_file not in files:
        return metadata | {"status": "no_data"}, {}
    data = files[data_file][offset:]
    bits = 16 if fmt == 16 else 12
    count = len(leads) * metadata["n_samples"]
    if len(data) * 8 < count * bits:
        return metadata | {"status": "truncated"}, {}

    def decode_sample(i: int) -> int:
        if fmt == 16:
            unsigned = data[2 * i] + 256 * data[2 * i + 1]
        else:
            unsigned = (
                data[i // 2 * 3 + 2 * (i % 2)]
                + 256 * divmod(data[i // 2 * 3 + 1], 16)[1 - i % 2]
            )
        return unsigned - 2**bits * (unsigned >= 2 ** (bits - 1))

    return metadata | {"status": "ok"}, {
        name: [
            None if v == -(2 ** (bits - 1)) else (v - baseline) / gain
            for v in map(decode_sample, range(i, count, len(leads)))
        ]
        for i, (name, (_, gain, baseline)) in enumerate(leads.items())
    }


def _read_lead(line: str) -> tuple[str, tuple]:
    (
        data_file,
        format_spec,
        gain_spec,
        bits,
        adc_zero,
        first_value,
        checksum,
        block_size,
        name,
    ) = line.split(None, 8)
    _, adc_zero, *_ = map(int, (bits, adc_zero, first_value, checksum, block_size))
    fmt, _, offset = format_spec.partition("+")
    gain, *baseline = re.split(r"[()]", gain_spec.partition("/")[0])
    storage_spec = (data_file, int(fmt), int(offset or 0))
    return name, (
        storage_spec,
        float(gain) or 200.0,
        int(baseline[0]) if baseline else adc_zero,
    )
