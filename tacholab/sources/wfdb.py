"""Recordings in WFDB format: a text header `NAME.hea` that describes a binary data file.

Headers are parsed and paired with their data by ordinary expressions and a join. Data files are then cut into pieces
of bounded size, spread over the cluster and decoded piece by piece. The pieces of a loose file are byte ranges
that follow from its header, so no task reads more of it than it decodes. Signal formats 16 and 212 are supported.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType

from tacholab.functions.cells import DECIMAL_PATTERN, strip_white_space
from tacholab.functions.numeric import integer_divide
from tacholab.operators.reshape import with_columns_no_pushdown
from tacholab.sources.files import (
    default_task_count,
    read_byte_range,
    spread,
    with_content,
)
from tacholab.sources.uploads import is_manifest

HEADER_SUFFIX = ".hea"
SUFFIXES = (HEADER_SUFFIX, ".dat", ".mat")
OK = "ok"

# Per supported signal format: the bytes that one value takes, and the stored value that marks an invalid sample.
BYTES_PER_VALUE = {16: 2.0, 212: 1.5}
INVALID_VALUE = {16: -32768, 212: -2048}
# The gain, in stored units per millivolt, of a lead whose header gives 0.
DEFAULT_GAIN = 200.0

_VALUES_PER_PIECE = 1 << 18
# Python may receive all of a task's pieces in one batch, so a task gets only about this many bytes of them.
_BYTES_PER_TASK = 4 << 20
_INTEGER = r"[+-]?\d+"
# name, lead count, rate, samples per lead, and perhaps more
_RECORD_LINE = (
    rf"(?s)\A\S+\s+({_INTEGER})\s+({DECIMAL_PATTERN})\s+({_INTEGER})(?:\s.*)?\z"
)
# data file, format[+offset], gain[(baseline)][/unit], bits, zero, first value, checksum, block size, lead name
_LEAD_LINE = (
    rf"(?s)\A(\S+)\s+({_INTEGER})(?:\+(\d+))?\s+({DECIMAL_PATTERN})(?:\(({_INTEGER})\))?(?:/\S+)?"
    rf"\s+{_INTEGER}\s+({_INTEGER})(?:\s+{_INTEGER}){{3}}\s+(\S.*)\z"
)


def normalize_header_suffix(files: DataFrame) -> DataFrame:
    """For loose files, whose names some file systems report in capitals: `NAME.HEA` becomes `NAME.hea`."""
    return files.withColumn(
        "file_name",
        F.regexp_replace("file_name", rf"(?i)\{HEADER_SUFFIX}\z", HEADER_SUFFIX),
    )


def get_latest_versions(files: DataFrame) -> DataFrame:
    """The last file received under each name, the larger id on a tie, with its `n_bytes` and its content or place."""
    held = ("root", "path") if is_manifest(files) else ("file_content",)
    sized = (
        files
        if is_manifest(files)
        else files.withColumn("n_bytes", F.octet_length("file_content"))
    )
    version = F.struct("received_at", "file_id")
    return sized.groupBy("file_name").agg(
        *(F.max_by(name, version).alias(name) for name in (*held, "n_bytes"))
    )


def read_headers(files: DataFrame) -> DataFrame:
    """Parse the latest version of each header.

    The columns are `record_name`, `n_leads`, `fs_hz`, `n_samples`, `leads`, the first lead's `data_file`, `format`
    and `offset`, and `defect`, which is 'bad_header', 'unsupported' or null.
    """
    name = F.col("file_name")
    lines = F.col("lines")
    leads = F.col("leads")
    text = F.try_validate_utf8(F.col("file_content").cast("string"))
    meaningful = F.filter(
        F.transform(F.split(text, "\n"), lambda line: strip_white_space(line)),
        lambda line: (line != "") & ~line.startswith("#"),
    )

    def record_field(group: int, kind: str) -> Column:
        return F.regexp_extract(F.get(lines, 0), _RECORD_LINE, group).try_cast(kind)

    fields = {
        "n_leads": record_field(1, "int"),
        "fs_hz": record_field(2, "double"),
        "n_samples": record_field(3, "long"),
        "leads": F.transform(
            F.slice(lines, 2, F.size(lines)), lambda line: _parse_lead(line)
        ),
    }
    well_formed = (
        (F.least(F.col("n_leads"), "fs_hz", "n_samples") > 0)
        & F.col("n_samples").isNotNull()
        & (F.size(leads) == F.col("n_leads"))
        & (
            F.size(F.array_remove(F.array_distinct(leads["lead_name"]), ""))
            == F.col("n_leads")
        )
    )
    storage = F.get(leads, 0)["storage"]
    supported = (F.size(F.array_distinct(leads["storage"])) == 1) & storage[
        "format"
    ].isin(*BYTES_PER_VALUE)
    defect = F.when(
        well_formed, F.when(supported, None).otherwise("unsupported")
    ).otherwise("bad_header")
    headers = get_latest_versions(files.where(name.endswith(HEADER_SUFFIX)))
    headers = (with_content(headers) if is_manifest(files) else headers).select(
        F.left(name, F.length(name) - len(HEADER_SUFFIX)).alias("record_name"),
        meaningful.alias("lines"),
    )
    return with_columns_no_pushdown(headers, fields).select(
        "record_name",
        *fields,
        *(storage[part].alias(part) for part in ("data_file", "format", "offset")),
        defect.alias("defect"),
    )


def join_data_files(headers: DataFrame, files: DataFrame) -> DataFrame:
    """Add each header's data file, and `status`: its defect, 'no_data', 'truncated' or 'ok'."""
    data = get_latest_versions(files).withColumnRenamed("file_name", "data_file")
    needed = F.col("offset") + _lookup_by_format(BYTES_PER_VALUE) * F.col(
        "n_leads"
    ) * F.col("n_samples")
    status = F.coalesce(
        "defect",
        F.when(F.col("n_bytes").isNull(), "no_data").when(
            F.col("n_bytes") < needed, "truncated"
        ),
        F.lit(OK),
    )
    # Broken headers name no data file. Joining them under their own names keeps them from piling up on one key.
    wanted = F.when(F.col("defect").isNull(), F.col("data_file")).otherwise(
        F.col("record_name")
    )
    return (
        headers.withColumn("data_file", wanted)
        .join(data, "data_file", "left")
        .withColumn("status", status)
    )


def read_recordings(files: DataFrame) -> DataFrame:
    """One row per header among the uploads, paired with its data and judged."""
    return join_data_files(read_headers(files), files)


def build_validation_report(recordings: DataFrame) -> DataFrame:
    """Each recording's `status` and, unless the header is broken, its `n_leads`, `fs_hz` and `n_samples`."""
    readable = F.col("status") != "bad_header"
    figures = (
        F.when(readable, F.col(name)).alias(name)
        for name in ("n_leads", "fs_hz", "n_samples")
    )
    return recordings.select("record_name", "status", *figures)


def read_samples(recordings: DataFrame, *carried: str) -> DataFrame:
    """The readable recordings as `record_name`, `lead_name`, `sample_idx`, `fs_hz`, `time_s` and `mv`.

    An invalid sample keeps its row, with a null `mv`. A filter on `lead_name` takes effect before the rows are made.
    """

    def decode(pieces: pa.Array, formats: pa.Array) -> pa.Array:
        values = [
            _decode_samples(piece.as_py(), kind.as_py())
            for piece, kind in zip(pieces, formats)
        ]
        return pa.array(values, pa.list_(pa.int16()))

    lead = F.col("lead")
    position = F.col("sample_idx")
    first = F.col("first_idx")
    value = F.get(
        "values", ((position - first) * F.col("n_leads") + F.col("lead_no")).cast("int")
    )
    return (
        _pieces(recordings.where(F.col("status") == OK), carried)
        .withColumn(
            "values", F.arrow_udf(decode, ArrayType(ShortType()))("piece", "format")
        )
        .select("*", F.posexplode("leads").alias("lead_no", "lead"))
        .withColumn("sample_idx", F.explode(F.sequence(first, F.col("last_idx"))))
        .select(
            "record_name",
            lead["lead_name"].alias("lead_name"),
            position,
            "fs_hz",
            (position / F.col("fs_hz")).alias("time_s"),
            F.when(
                value != _lookup_by_format(INVALID_VALUE),
                (value - lead["baseline"]) / lead["gain"],
            ).alias("mv"),
            *carried,
        )
    )


def _parse_lead(line: Column) -> Column:
    """One lead line as a struct; its `lead_name` is empty if the line does not follow the format."""
    data_file, signal_format, offset, gain, baseline, zero, name = (
        F.regexp_extract(line, _LEAD_LINE, group) for group in range(1, 8)
    )

    def number(text: Column) -> Column:
        return F.when(text != "", text.cast("double"))

    storage = F.struct(
        data_file.alias("data_file"),
        signal_format.try_cast("int").alias("format"),
        F.coalesce(number(offset), F.lit(0.0)).alias("offset"),
    )
    return F.struct(
        name.alias("lead_name"),
        F.when(number(gain) != 0, number(gain)).otherwise(DEFAULT_GAIN).alias("gain"),
        F.coalesce(number(baseline), number(zero)).alias("baseline"),
        storage.alias("storage"),
    )


def _lookup_by_format(values: dict[int, float]) -> Column:
    return F.coalesce(
        *(F.when(F.col("format") == kind, value) for kind, value in values.items())
    )


def _pieces(recordings: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Cut the data into pieces of an even number of positions, so that every piece starts on a whole byte."""
    positions = 2 * F.greatest(
        integer_divide(F.lit(_VALUES_PER_PIECE // 2), F.col("n_leads")), F.lit(1)
    )
    position_bytes = _lookup_by_format(BYTES_PER_VALUE) * F.col("n_leads")
    first = F.col("first_idx")
    final = F.col("n_samples") - 1
    last = F.least(first + positions - 1, final)
    pieces = recordings.withColumn(
        "first_idx", F.explode(F.sequence(F.lit(0), final, positions))
    )
    pieces = pieces.withColumn("last_idx", last)
    start = F.col("offset") + first * position_bytes
    length = F.ceil((last - first + 1) * position_bytes)
    kept = (
        "record_name",
        *carried,
        "fs_hz",
        "n_leads",
        "leads",
        "format",
        "first_idx",
        "last_idx",
    )
    if is_manifest(recordings):
        return spread(pieces, length).select(
            *kept, read_byte_range(start, length).alias("piece")
        )
    piece = F.substring(
        "file_content", (start + 1).cast("int"), length.cast("int")
    ).alias("piece")
    # Sized by the pieces' few bytes, adaptive execution would merge tasks that make many rows.
    n_bytes = recordings.agg(F.sum(position_bytes * F.col("n_samples"))).first()[0] or 0
    n_tasks = max(
        math.ceil(n_bytes / _BYTES_PER_TASK),
        default_task_count(recordings.sparkSession),
    )
    return pieces.select(*kept, piece).repartition(n_tasks, "record_name", first)


def _decode_samples(piece: bytes, signal_format: int) -> np.ndarray:
    if signal_format == 16:
        return np.frombuffer(piece, "<i2")
    low, shared, high = (
        np.frombuffer(piece + bytes(-len(piece) % 3), np.uint8)
        .reshape(-1, 3)
        .astype(np.int16)
        .T
    )
    unsigned = np.column_stack(
        [low | (shared & 0x0F) << 8, high | (shared & 0xF0) << 4]
    ).ravel()
    return (unsigned ^ 0x800) - 0x800
