"""Builders for small test tables that cover edge cases.

All data is synthetic: the vehicles, the ECG recordings and the deliberately corrupted files.
"""

from __future__ import annotations

import csv
import io
import math
import random
import struct
from datetime import UTC, datetime, timedelta
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tacholab.operators.listings.columns import (
    RAW_COLUMNS,
    HEADER_TO_COLUMN,
    NUMERIC_RAW_COLUMNS,
)
from tacholab.sources.tables import SCHEMAS, table_path

START = datetime(2026, 3, 1, tzinfo=UTC)
HEADERS = list(HEADER_TO_COLUMN)
LONG_RECORD, SWELLING_RECORD = 1, 2

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EDGE_CASE_CELLS = {
    "model_year": [
        *"1949 1950 2014 2018 2021 2023 2025 2026 2027 2028 3000 2020.5".split(),
        None,
    ],
    "selling_price": [
        *"0 -100 NaN Infinity 1e999 12,500".split(),
        " 9500.25\t",
        "1.5E4",
        "+.5e4",
        "7000.",
        "9e5",
    ],
    "mileage": [
        "-1",
        "-0",
        "abc",
        "1d",
        "0x10",
        "\u0661\u0662",
        "12\xa0",
        "5\n",
        "",
        " NA ",
    ],
    "engine_size": ["0", "0.0", ".8", "2.0L"],
    "owners": ["2.5", "1e1", "one"],
    "accident_history": ["2", "1.0", "Yes"],
    "make": [
        *("  Aldra ", "\tAldra\u3000", "\xa0Aldra", "aldra"),
        *("C\xe9lor", "Ce\u0301lor", " ", "NA", " NA", "\U0001f697"),
    ],
    "fuel_type": ["petrol", " ", "a.b`c", None],
    "body_type": ["Van | long", "\uffe6", None],
    "service_history": ["full service", "Full Service "],
    "model_name": ["x" * 5000, 'say "hi",\nbye', None],
    "location_name": ["Four"] * 4 + ["Five"] * 5 + [" "] * 6,
}


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def write_tables(folder: str, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), table_path(str(folder), name))
    return str(folder)


def write_all_tables(folder: str) -> None:
    records, samples = make_waveforms()
    monitor_records, monitor_beats = make_monitor_marks()
    tables = {
        "listings": listings(),
        "listing_files": listing_files(),
        "listing_updates": listing_updates(),
        "price_requests": price_requests(),
        "ecg_records": records + monitor_records,
        "ecg_samples": samples,
        "ecg_wide_records": [
            {"record_id": n, "fs_hz": 250.0 * (n != 3)} for n in (1, 2, 3, 5, 9)
        ],
        "ecg_wide": make_wide_rows(),
        "monitor_beats": monitor_beats,
        "ecg_record_files": make_wfdb_files(),
        "ecg_csv_files": make_signal_files(),
    }
    write_tables(
        folder,
        **{
            name: random.Random(0).sample(rows, len(rows))
            for name, rows in tables.items()
        },
    )


def make_vehicle(seed: int, **cells: str | None) -> dict[str, str | None]:
    """Generate a raw listing whose price decreases with age and accidents and increases with horsepower."""
    rng = random.Random(seed)
    age = rng.randrange(22)
    horsepower = rng.randrange(80, 400)
    has_accident = rng.random() < 0.3
    row = {
        "make": rng.choice(["Aldra", "Aldra", "Brenn", "Corvo"]),
        "model_name": rng.choice("AB"),
        "model_year": 2026 - age // 4 * 4,
        "fuel_type": rng.choice(["Petrol", "Diesel", "Electric"]),
        "transmission": rng.choice(["Manual", "Automatic", "N/A"]),
        "engine_size": rng.choice([1.2, 1.6, 2.0, 3.0, None]),
        "mileage": rng.randrange(200_000),
        "horsepower": rng.choice([horsepower] * 6 + ["null"]),
        "torque": rng.choice([rng.randrange(100, 500), None]),
        "owners": rng.randrange(1, 5),
        "accident_history": rng.choice([int(has_accident)] * 6 + [None]),
        "service_history": rng.choice(
            ["No Service", "Partial Service", "Full Service", None]
        ),
        "color": rng.choice(["Black", "Black, matte", "Red", ""]),
        "body_type": rng.choice(["SUV", "Sedan", "Coupe"]),
        "drivetrain": rng.choice(["FWD", "AWD"]),
        "fuel_efficiency": round(rng.uniform(15, 55), 1),
        "location_name": f"Town {rng.randrange(12)}",
        "selling_price": round(
            math.exp(
                10 - age / 10 + horsepower / 400 - has_accident / 4 + rng.gauss(0, 0.08)
            )
        ),
    }
    return {
        name: None if value is None else str(value) for name, value in row.items()
    } | cells


def make_edge_case_vehicles() -> list[dict]:
    overrides = [
        {name: value} for name, values in _EDGE_CASE_CELLS.items() for value in values
    ]
    return [
        make_vehicle(1000 + seed, **override) for seed, override in enumerate(overrides)
    ]


def listings() -> list[dict]:
    rows = [make_vehicle(seed) for seed in range(300)] + make_edge_case_vehicles()
    rows += rows[:5] + [rows[7]] * 30 + rows[-40:-20]
    rows += [
        make_vehicle(8, color="NA"),
        make_vehicle(8, color=None),
        make_vehicle(9, make="Brenn"),
        make_vehicle(9, make="Brenn "),
    ]
    rows += [
        make_vehicle(400 + seed, make=f"Rare {seed}", color=f"Rare {seed}")
        for seed in range(12)
    ]
    rows.append(dict.fromkeys(RAW_COLUMNS))
    return [
        {
            "listing_id": 7 * index - 20,
            "listed_at": START + timedelta(minutes=19 * index) if index % 50 else None,
        }
        | row
        for index, row in enumerate(rows)
    ]


def to_csv_text(header: list[str], rows: list[dict], **dialect) -> str:
    buffer = io.StringIO()
    records = (
        [row.get(HEADER_TO_COLUMN.get(name, name)) for name in header] for row in rows
    )
    csv.writer(buffer, **{"lineterminator": "\n"} | dialect).writerows(
        [header, *records]
    )
    return buffer.getvalue()


def listing_files() -> list[dict]:
    base_rows = [make_vehicle(seed) for seed in range(8)]
    valid_csv = to_csv_text(HEADERS, base_rows)
    contents = [
        valid_csv,
        valid_csv,
        to_csv_text(HEADERS[::-1], base_rows[4:] + make_edge_case_vehicles()),
        "\ufeff\r\n"
        + to_csv_text(
            HEADERS,
            base_rows[:2] + [make_vehicle(20)],
            lineterminator="\r\n\r\n",
            quoting=csv.QUOTE_ALL,
        ),
        to_csv_text(
            [*HEADERS, "Notes", "Lot"],
            [
                base_rows[0] | {"Notes": "NA"},
                base_rows[0] | {"Notes": "dent", "Lot": "7"},
            ],
        ),
        to_csv_text(
            ["Lot", "Notes", *HEADERS],
            [
                base_rows[0] | {"Notes": "dent", "Lot": "7"},
                base_rows[0] | {"Lot": "dent"},
            ],
        ),
        to_csv_text(
            [*HEADERS, "Second", ""], [make_vehicle(21) | {"Second": "Ignored"}]
        ).replace("Second", "Make"),
        to_csv_text(HEADERS[::-1], [])
        + '5000,17" wheels\n6000,"Old"town,\n7000,a\rb\n \n""\n8000',
        to_csv_text(HEADERS, []),
        to_csv_text(HEADERS[:-2], base_rows),
        valid_csv.replace("Make", "make").replace("Year", " Year"),
        to_csv_text(HEADERS, base_rows[:1], delimiter=";"),
        valid_csv + "," * 18 + "\n",
        valid_csv + 'Aldra,"never closed\n',
        "",
        "\ufeff\n\r\n",
    ]
    return [
        {
            "file_id": index - 3,
            "file_name": "stock.csv",
            "received_at": START,
            "file_content": content,
        }
        for index, content in enumerate(contents)
    ]


def listing_updates() -> list[dict]:
    tombstone = dict.fromkeys(RAW_COLUMNS)
    # (listing ID, change time in hours from START, new column values)
    changes = [
        (1, 5, make_vehicle(500, make="Moved")),
        (8, 5, tombstone),
        (15, 5, tombstone),
        (22, 5, make_vehicle(501)),
        (29, -999, make_vehicle(502, selling_price="0")),
        (5000, 1, tombstone),
        (5001, 1, make_vehicle(503, make="Brief")),
        (5002, 1, make_vehicle(504, make="Corvo", selling_price="1e25")),
        (1, 2, make_vehicle(505)),
        (8, 2, make_vehicle(506)),
        (15, 9, make_vehicle(507, selling_price="0.1")),
        (22, 5, make_vehicle(508, make=None)),
        (5001, 2, tombstone),
        (5002, 2, tombstone),
        (5003, 1, make_vehicle(0)),
    ]
    rows = [
        {
            "update_id": update_id,
            "listing_id": listing_id,
            "changed_at": START + timedelta(hours=hour),
        }
        | {"withdrawn": values is tombstone, **values}
        for update_id, (listing_id, hour, values) in enumerate(changes)
    ]
    return rows + rows[::4]


def price_requests() -> list[dict]:
    def make_typed_vehicle(seed: int) -> dict:
        vehicle = make_vehicle(seed, horsepower="150")
        return {
            name: value and float(value) if name in NUMERIC_RAW_COLUMNS else value
            for name, value in vehicle.items()
        }

    overrides = [
        {},
        {"make": "Unheard of"},
        {"make": " Aldra", "color": "NA"},
        {"mileage": math.nan, "engine_size": math.inf, "accident_history": math.nan},
        {"model_year": 3000.0, "engine_size": 0.0, "mileage": -1.0},
        {"model_year": -math.inf},
        dict.fromkeys(RAW_COLUMNS),
    ]
    rows = [
        {"request_id": n, "requested_at": START}
        | make_typed_vehicle(600 + n)
        | override
        for n, override in enumerate(overrides * 2)
    ]
    return rows + rows[:3]


def make_synthetic_ecg(
    seconds: float, fs: float, seed: int, cycle_s: float = 0.8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a noisy ECG signal built from Gaussian P, Q, R, S and T waves, along with its R-peak times."""
    rng = np.random.default_rng(seed)
    time = np.arange(round(seconds * fs)) / fs
    beat_times = np.cumsum(
        rng.uniform(0.9, 1.1, int(seconds / cycle_s * 1.2) + 2)
    ) * cycle_s - rng.uniform(0.4, 0.7)
    signal = 0.2 * np.sin(time) + rng.normal(0, 0.01, len(time))
    waves = [
        (-0.18, 0.15, 0.02),
        (-0.03, -0.1, 0.01),
        (0, 1, 0.012),
        (0.035, -0.25, 0.01),
        (0.26, 0.3, 0.05),
    ]
    for offset, amplitude, width in waves:
        nearest_beat = beat_times[
            np.searchsorted((beat_times[1:] + beat_times[:-1]) / 2, time - offset)
        ]
        signal += amplitude * np.exp(
            -(((time - offset - nearest_beat) / width) ** 2) / 2
        )
    return signal, beat_times[beat_times < seconds]


def make_waveforms() -> tuple[list[dict], list[dict]]:
    def make_signal(seconds: float, fs: float, seed: int, **kwargs) -> np.ndarray:
        return make_synthetic_ecg(seconds, fs, seed, **kwargs)[0]

    long_signal = make_signal(330, 125, 1)
    long_signal[15_000:33_000] *= 0.05
    lead_i = make_signal(6, 250, 2)
    lead_ii = make_signal(6, 250, 2) * 1.3 + make_signal(6, 250, 3) * 0.1
    spike_signal = make_signal(8, 200, 4) + 9 * (abs(np.arange(1600) - 700) < 4)
    indices = np.arange(26_000)
    # Each energy peak of this tone is slightly higher than the last, so non-maximum suppression cascades across all tiles.
    ramped_tone = (
        np.sin(2 * np.pi * indices / 14 + 0.3)
        * (1 + indices / 400_000)
        * np.minimum(indices[::-1] / 300, 1)
    )
    # Record ID -> (sampling rate, mains frequency, leads)
    recordings = {
        LONG_RECORD: (125.0, 50.0, {"II": long_signal, "V5": make_signal(140, 125, 1)}),
        SWELLING_RECORD: (125.0, 60.0, {"II": ramped_tone}),
        3: (
            250.0,
            None,
            {
                "I": lead_i,
                "II": lead_ii,
                "III": lead_ii - lead_i,
                "aVR": lead_i - lead_ii / 2,
                "aVL": -(lead_i + lead_ii) / 2,
            },
        ),
        4: (
            200.0,
            60.0,
            {
                "": spike_signal,
                ' a,"b"\r\n': make_signal(5, 200, 5, cycle_s=0.3),
                "ii": make_signal(1, 200, 6),
            },
        ),
        5: (
            101.0,
            50.0,
            {
                "II": make_signal(20, 101, 7),
                "V1": np.random.default_rng(8).normal(size=2000),
            },
        ),
        6: (31.5, 10.0, {"II": make_signal(30, 31.5, 9)}),
        7: (
            1000.0,
            50.0,
            {
                "II": make_signal(4, 1000, 10) + 500,
                "V1": lead_ii[:28],
                "V2": lead_ii[:27],
                "V3": np.ones(90),
            },
        ),
        8: (
            250.0,
            50.0,
            {
                "I": [*lead_i[:40], None],
                "II": [*lead_ii[:39], math.nan, 0, 1],
                "aVF": [math.inf, *lead_i[:40]],
            },
        ),
        9: (100.0, 50.0, {"II": lead_ii[:99]}),
        10: (30.0, 10.0, {"II": lead_ii[:99]}),
        11: (0.0, 50.0, {"II": lead_ii[:99]}),
        12: (math.nan, 50.0, {"II": lead_ii[:99]}),
        13: (250.0, 0.0, {"II": lead_ii[:99]}),
        14: (250.0, 50.0, {}),
    }
    records = [
        {
            "record_id": record_id,
            "record_kind": "waveform",
            "started_at": START,
            "fs_hz": fs,
            "mains_hz": mains_hz,
        }
        for record_id, (fs, mains_hz, _) in recordings.items()
    ]
    indexed_leads = [
        *(
            (record_id, lead, enumerate(values))
            for record_id, (*_, leads) in recordings.items()
            for lead, values in leads.items()
        ),
        (3, "V1", enumerate(lead_ii[:64], 1)),
        (3, "V2", zip([-1, *range(1, 64)], lead_ii)),
        (99, "II", enumerate(lead_ii[:64])),
    ]
    samples = [
        {"record_id": record_id, "lead_name": lead, "sample_idx": sample_idx, "mv": mv}
        for record_id, lead, values in indexed_leads
        for sample_idx, mv in values
    ]
    return records, samples + samples[::9] + [samples[5]] * 500


def make_wide_rows() -> list[dict]:
    signal = make_synthetic_ecg(6, 250, seed=8)[0].tolist()
    recordings = {
        1: {
            "lead_i": signal,
            "lead_ii": signal[::-1],
            "lead_v5": [math.nan] * len(signal),
            "lead_v1": signal,
        },
        2: {"lead_ii": signal, "lead_v5": [*signal[:-2], None, math.inf]},
        3: {"lead_ii": signal},
        4: {"lead_ii": signal[:40], "lead_avr": signal[:40]},
        5: {"lead_ii": [math.nan] * 3},
    }
    rows = [
        {
            "record_id": record_id,
            "sample_idx": sample_idx,
            "marker": "note",
            **dict(zip(columns, values)),
        }
        for record_id, columns in recordings.items()
        for sample_idx, values in enumerate(zip(*columns.values()))
    ]
    return rows + rows[::7]


def make_monitor_marks() -> tuple[list[dict], list[dict]]:
    rng = random.Random(1)
    weights = [2000, 30, 30, 1]
    irregular_intervals = [
        rng.choices([rng.randrange(700, 950), 150, 2600, 3_000_000], weights)[0]
        for _ in range(9000)
    ]
    # Record ID -> (record kind, sampling rate, first R-peak sample, subsequent RR intervals in samples)
    recordings = {
        101: ("beats", 1000.0, -5000, irregular_intervals),
        102: ("beats", 250.0, 7, []),
        103: ("beats", 250.0, 7, [200]),
        104: ("beats", 250.0, 0, [200, 20, 210, 190]),
        105: ("beats", 250.0, 0, [500, 501, 68, 69, 200, 210]),
        106: ("beats", 1000.0, 0, [800, 850, 800, 851] * 3),
        107: ("beats", 360.0, 0, [301] * 400),
        108: ("beats", 128.5, 0, [rng.randrange(90, 120) for _ in range(80)]),
        109: ("beats", 250.0, 0, [10, 10, 100_000, 10]),
        110: ("beats", 0.0, 0, [200] * 9),
        111: ("beats", None, 0, [200] * 9),
        112: ("beats", math.inf, 0, [200] * 9),
        113: ("Beats", 250.0, 0, [200] * 9),
        114: (None, None, 0, [200] * 9),
        115: ("beats", 250.0, None, []),
    }
    records = [
        {"record_id": record_id, "record_kind": kind, "started_at": START, "fs_hz": fs}
        for record_id, (kind, fs, *_) in recordings.items()
        if kind
    ]
    beats = [
        {"record_id": record_id, "r_sample": r_sample, "received_at": START}
        for record_id, (*_, first_sample, rr_intervals) in recordings.items()
        for r_sample in accumulate(rr_intervals, initial=first_sample)
    ]
    return records, beats + [
        beat | {"received_at": START + timedelta(hours=6)} for beat in beats[::7]
    ]


def make_wfdb_files() -> list[dict]:
    def encode_format_16(values: list[int]) -> bytes:
        return struct.pack(f"<{len(values)}h", *values)

    def encode_format_212(values: list[int]) -> bytes:
        pairs = zip(values[::2], [*values[1::2], 0])
        triples = [
            (a & 255, (a >> 8 & 15) | (b >> 8 & 15) << 4, b & 255) for a, b in pairs
        ]
        return bytes(byte for triple in triples for byte in triple)[
            : math.ceil(1.5 * len(values))
        ]

    def make_header(name: str, record_spec: str, *lead_specs: str) -> tuple[str, bytes]:
        return f"{name}.hea", "\n".join([f"{name} {record_spec}", *lead_specs]).encode()

    lead_i, lead_ii = (
        (200 * make_synthetic_ecg(8.004, 250, seed)[0]).astype(int).tolist()
        for seed in (11, 12)
    )
    interleaved = [value for pair in zip(lead_i, lead_ii) for value in pair]
    format_lead = "{} 16 0 0 0 0 {}".format
    files = [
        make_header(
            "plain",
            "2 250 2001",
            format_lead("plain.dat 16 200/mV", "I"),
            format_lead("plain.dat 16 100.0(-37)/uV", "II"),
        ),
        make_header(
            "odd",
            "1 250.0 2001 12:00:00\r",
            "# resting\r",
            " \r",
            "odd.dat\t212 0 12 5 0 0 0  II \r\n",
        ),
        make_header(
            "offset",
            "2 250 2001",
            format_lead("shared.mat 16+24 -200", "V1, left"),
            format_lead("shared.mat 16+24 200", "II"),
        ),
        make_header("borrower", "1 250 900", format_lead("odd.dat 212+3 200", "V1")),
        make_header("mended", "1 250"),
        make_header("spoilt", "1 250 2001", format_lead("spoilt.dat 16 200", "II")),
        ("spoilt.dat", encode_format_16(lead_i)),
        ("mended.dat", encode_format_16(lead_ii)),
        make_header(
            "shrunk",
            "2 250 2001",
            format_lead("shrunk.dat 16 200", "I"),
            format_lead("shrunk.dat 16 200", "II"),
        ),
        ("shrunk.dat", encode_format_16(interleaved)),
        make_header("invalid", "1 250 3", format_lead("invalid.dat 212 200", "II")),
        make_header(
            "twins",
            "2 250 9",
            format_lead("plain.dat 16 200", "I"),
            format_lead("plain.dat 16 200", "I"),
        ),
        make_header(
            "mixed",
            "2 250 9",
            format_lead("plain.dat 16 200", "I"),
            format_lead("plain.dat 16+2 200", "II"),
        ),
        make_header("other", "1 250 9", format_lead("plain.dat 80 200", "I")),
        make_header("still", "1 0 9", format_lead("plain.dat 16 200", "I")),
        make_header("nameless", "1 250 9", format_lead("plain.dat 16 200", "")),
        make_header("alone", "1 250 9", format_lead("PLAIN.dat 16 200", "I")),
        make_header(
            "endless", "1 250 9000000000000000000", format_lead("plain.dat 16 200", "I")
        ),
        ("garbled.hea", b"\xff\xfe 1 250 9\n"),
        ("blank.hea", b""),
        ("orphan.dat", encode_format_16(lead_i)),
        ("plain.dat", encode_format_16(interleaved) + b"spare"),
        ("odd.dat", encode_format_212(lead_ii)),
        ("shared.mat", bytes(24) + encode_format_16([*interleaved[:-1], -32768])),
        ("invalid.dat", encode_format_212([2047, -2048, -2047])),
        ("spoilt.dat", encode_format_16(lead_i)[:-1]),
        make_header("mended", "1 250 2001", format_lead("mended.dat 16 200", "II")),
        make_header("shrunk", "1 250 2001", format_lead("mended.dat 16 200", "I")),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "received_at": START + timedelta(days=file_id // 26),
            "file_content": data,
        }
        for file_id, (name, data) in enumerate(files)
    ]


def make_signal_files() -> list[dict]:
    values = make_synthetic_ecg(6, 200, 13)[0].round(4)

    def make_csv(header: str, row_template: str, step: float = 0.005) -> str:
        return "\n".join(
            [
                header,
                *(
                    row_template.format(t=round(i * step, 3), mv=mv)
                    for i, mv in enumerate(values)
                ),
            ]
        )

    # (time column, stated sampling rate, file content)
    files = [
        ("t", None, make_csv("t,II", "{t},{mv}")),
        ("t", None, make_csv("t,II", "{t},{mv}")),
        (
            "t",
            250.0,
            "\ufeff" + make_csv('"Chest, mV",t,V1,V1\r', '"{mv}",1{t}e0,0,{mv}\r\n\r'),
        ),
        (None, None, make_csv("I,", "{mv}, {mv} ")),
        (None, 0.0, make_csv("I", "{mv}")),
        ("ms", None, make_csv("ms,II", "{t},{mv}", step=5)),
        ("t", None, make_csv("t,II", "{t},{mv}", step=0)),
        ("t", None, "t,I,II\n0,1,1d\n0.4,2\n,3,3\n1,4,\n1.4,5,5\n1.2,6,6\n3,7,7"),
        ("time", None, make_csv("t,II", "{t},{mv}")),
        ("t", None, "t,II\n0,1"),
        ("t", None, "t,II\n"),
        ("t", None, "t\n0\n1"),
        ("t", None, "t,II\n0,1,2"),
        (None, None, ""),
    ]
    columns = ("time_column", "stated_fs_hz", "file_content")
    return [
        {"file_id": file_id, "file_name": "trace.csv", "received_at": START}
        | dict(zip(columns, file))
        for file_id, file in enumerate(files)
    ]
