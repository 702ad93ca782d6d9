"""Parse CSV files, stored in a column or listed in a manifest, each with its own header.

Spark's CSV reader applies one header to all the files it reads, cannot report a validation result per file, and does
not split a file with multiline cells. Here a small file is split into records by one task, inside the JVM. A large
file is first split into chunks at record boundaries, so that it is processed in parallel across the cluster. The chunks
of a file listed in a manifest are byte ranges, which are read by the task that parses them and never shuffled.

A cell that starts with a double quote may contain commas, line breaks and doubled quotes; other quotes are literal.
Lines end in LF or CRLF. A leading byte-order mark and empty lines are skipped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacholab.operators import ordered
from tacholab.operators.reshape import with_columns_no_pushdown, union_all
from tacholab.runtime.scratch import materialize
from tacholab.sources.csv_ranges import compute_record_ranges
from tacholab.sources.files import (
    MAX_RANGE_BYTES,
    read_byte_range,
    spread,
    with_content,
)
from tacholab.sources.uploads import is_manifest

OK = "ok"
CHUNK_KEY = ["file_id", "piece_no"]

_LARGE_FILE_BYTES = 4 << 20
_RECORDS_PER_PIECE = 5000
_RANGE_BYTES = 2 << 20
# Metadata columns that `plan_chunks` computes for each chunk of a large file.
_PLAN_COLUMN_TYPES = {
    "piece_no": "int",
    "start": "bigint",
    "end": "bigint",
    "header": "array<string>",
    "defect": "string",
    "lines_before": "bigint",
    "previous_record": "string",
    "n_records": "bigint",
}

# Every quantifier is possessive, so matching takes linear time and constant stack space on cells of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL_IN_FILE = rf'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_RECORD = rf"({_CELL_IN_FILE}(?:,{_CELL_IN_FILE})*+)(?:\r?\n|\z)"
_EMPTY_LINES = r"(?:\r?\n)*+"
_CLOSED_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_CELL_AFTER_COMMA = rf",({_CLOSED_CELL})"
_BALANCED_QUOTES = rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'


class SplitFiles(NamedTuple):
    """Chunked files: `whole` holds the small files, one chunk each, and `cut` the chunks of large files, if any.

    Instead of `file_content`, a chunk has its `piece_no`, the raw text of its data `records`, its record offset
    `records_before` and the `previous_record`. It also has its file's `header`, `n_records` and `defect`: 'empty' if
    there is no header, 'malformed' if a quote is unclosed or a record has more cells than the header, 'unreadable' if
    the file was deleted after listing or has a record larger than a gigabyte, otherwise null.
    `cut_keys` holds only the keys of the chunks in `cut`. `n_bytes` is the total file size, or 0 for streaming input.
    """

    whole: DataFrame
    cut: DataFrame | None = None
    cut_keys: DataFrame | None = None
    n_bytes: int = 0

    @property
    def pieces(self) -> DataFrame:
        return self.whole if self.cut is None else self.whole.unionByName(self.cut)


def split_files(files: DataFrame) -> SplitFiles:
    """Split batch or streaming uploads into records. A streaming manifest must consist of rows from `plan_chunks`."""
    if files.isStreaming:
        return (
            _read_chunks(files)
            if is_manifest(files)
            else SplitFiles(_distribute_records(_with_records(files)))
        )
    size = F.col("n_bytes") if is_manifest(files) else F.octet_length("file_content")
    is_large = size > _LARGE_FILE_BYTES
    n_bytes, n_large = files.agg(
        F.zeroifnull(F.sum(size)), F.count_if(is_large)
    ).first()
    if is_manifest(files):
        return _read_chunks(plan_chunks(files))._replace(n_bytes=n_bytes)
    if not n_large:
        return SplitFiles(_as_single_chunks(files), n_bytes=n_bytes)
    return SplitFiles(
        _as_single_chunks(files.where(~is_large)),
        *_split_into_chunks(files.where(is_large)),
        n_bytes,
    )


def plan_chunks(files: DataFrame) -> DataFrame:
    """Expand a manifest to one row per small file, with a null `piece_no`, and one per byte range of a large file."""
    is_large = F.col("n_bytes") > _LARGE_FILE_BYTES
    small_files = files.where(~is_large).withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in _PLAN_COLUMN_TYPES.items()}
    )
    if files.where(is_large).isEmpty():
        return small_files
    return union_all(
        [
            small_files,
            materialize(
                _plan_ranges(files.where(is_large)).select(*small_files.columns),
                "pieces",
            ),
        ]
    )


def split_cells(record: Column) -> Column:
    """Split a record into an array of unquoted cells."""
    return F.when(
        record.contains('"'), F.transform(_extract_raw_cells(record), _unquote)
    ).otherwise(F.split(record, ","))


def find_column_index(header: Column, name: Column) -> Column:
    """Return the zero-based index of the first column with this name, or -1 if there is none."""
    return (F.array_position(header, name) - 1).cast("int")


def _as_single_chunks(files: DataFrame) -> DataFrame:
    return _with_records(files).selectExpr(
        "*",
        "0 AS piece_no",
        "0L AS records_before",
        "string(NULL) AS previous_record",
        "bigint(size(records)) AS n_records",
    )


def _plan_ranges(files: DataFrame) -> DataFrame:
    """Count each range's lines in one pass, then derive file-level metadata from the per-range statistics."""
    ranges = materialize(compute_record_ranges(files, _RANGE_BYTES), "ranges")
    size = F.col("end") - F.col("start")
    range_defect = F.when(F.col("ends_quoted"), "malformed").when(
        size > MAX_RANGE_BYTES, "unreadable"
    )
    lines = F.col("lines")
    file_window = Window.partitionBy("file_id").orderBy("piece_no")
    range_stats = _with_range_lines(
        ranges.withColumn("defect", range_defect)
    ).withColumns(
        {
            "n_lines": F.size(lines).cast("long"),
            "first_line": F.get(lines, 0),
            "last_line": F.try_element_at(lines, F.lit(-1)),
            "width": F.array_max(F.transform(lines, _count_cells)),
        }
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_metadata = range_stats.drop("lines").withColumns(
        {
            "first_line": F.first("first_line", ignorenulls=True).over(full_window),
            "last_line": F.last("last_line", ignorenulls=True).over(preceding_window),
            "lines_before": F.zeroifnull(F.sum("n_lines").over(preceding_window)),
            "n_lines": F.sum("n_lines").over(full_window),
            **{name: F.max(name).over(full_window) for name in ("defect", "width")},
        }
    )
    content_defect = F.when(F.col("n_lines") == 0, "empty").when(
        F.col("width") > F.size("header"), "malformed"
    )
    return range_metadata.withColumn(
        "header", split_cells(F.col("first_line"))
    ).withColumns(
        {
            "defect": F.coalesce("defect", content_defect),
            "previous_record": F.when(F.col("lines_before") > 1, F.col("last_line")),
            "n_records": F.greatest(F.col("n_lines") - 1, F.lit(0)),
        }
    )


def _with_range_lines(ranges: DataFrame) -> DataFrame:
    """Read each range and split it into `lines`. Ranges with a `defect` are not read."""
    size = F.when(F.col("defect").isNull(), F.col("end") - F.col("start")).otherwise(0)
    text_df = spread(ranges, size).withColumn(
        "text", read_byte_range(F.col("start"), size).cast("string")
    )
    return text_df.withColumn("lines", _split_lines(F.col("text"))).drop("text")


def _read_chunks(chunk_plan: DataFrame) -> SplitFiles:
    small_files = _as_single_chunks(
        with_content(
            chunk_plan.where(F.col("piece_no").isNull()).drop(*_PLAN_COLUMN_TYPES)
        )
    )
    ranges = chunk_plan.where(F.col("piece_no").isNotNull())
    if not chunk_plan.isStreaming and ranges.isEmpty():
        return SplitFiles(small_files)
    lines = F.col("lines")
    lines_before = F.col("lines_before")
    chunk_columns = {
        "records": F.slice(
            lines, F.when(lines_before == 0, 2).otherwise(1), F.size(lines)
        ),
        "records_before": F.greatest(lines_before - 1, F.lit(0)),
    }
    large_file_chunks = (
        _with_range_lines(ranges)
        .withColumns(chunk_columns)
        .select(*small_files.columns)
    )
    return SplitFiles(small_files, large_file_chunks, ranges.select(*CHUNK_KEY))


def _distribute_records(files: DataFrame) -> DataFrame:
    """Repartition records in chunks for parallel parsing. Streams cannot rejoin chunks, so one task splits a file."""
    records_before = F.col("records_before")
    n_records = F.size("records").cast("long")
    offsets = F.sequence(
        F.lit(0), F.greatest(n_records - 1, F.lit(0)), F.lit(_RECORDS_PER_PIECE)
    )
    chunks = files.select(
        "*",
        n_records.alias("n_records"),
        F.posexplode(offsets).alias("piece_no", "records_before"),
    )
    chunk_columns = {
        "previous_record": F.get("records", (records_before - 1).cast("int")),
        "records": F.slice(
            "records", (records_before + 1).cast("int"), F.lit(_RECORDS_PER_PIECE)
        ),
    }
    return chunks.withColumns(chunk_columns).repartition(*CHUNK_KEY)


def _split_into_chunks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into standalone CSV chunks by repeating the header, then compute and join file-level metadata."""
    text = F.col("file_content")
    chunk_index = F.col("piece_no")
    chunk_texts = F.regexp_extract_all(
        text, F.lit(rf"{_EMPTY_LINES}(?:{_RECORD}){{1,{_RECORDS_PER_PIECE}}}+"), 0
    )
    raw_chunks = (
        files.withColumn("file_content", _strip_bom())
        .withColumn(
            "header_line", F.regexp_extract(text, rf"\A{_EMPTY_LINES}{_RECORD}", 0)
        )
        .select(
            "*",
            F.posexplode(F.array_remove(chunk_texts, "")).alias("piece_no", "stretch"),
        )
        .withColumn(
            "file_content",
            F.concat_ws(
                "\n",
                F.lit(""),
                F.when(chunk_index > 0, F.col("header_line")),
                "stretch",
            ),
        )
        .drop("header_line", "stretch")
    )
    chunks = _with_records(
        materialize(raw_chunks.repartition("file_id", chunk_index), "pieces")
    )
    last_record = F.try_element_at("records", F.lit(-1))
    chunk_stats = chunks.select(
        "file_id",
        chunk_index,
        "defect",
        F.size("records").alias("n"),
        last_record.alias("last"),
    )
    windowed_stats = ordered.OrderedGroups(["file_id"], ["piece_no"], None).look(
        chunk_stats,
        defect=ordered.group_aggregate(F.max, F.col("defect")),
        records_before=ordered.prefix_sum(F.col("n")),
        previous_record=ordered.lag_value(F.col("last")),
        n_records=ordered.group_aggregate(F.sum, F.col("n")),
    )
    chunk_metadata = materialize(windowed_stats.drop("n", "last"), "piece-links")
    return chunks.drop("defect").join(chunk_metadata, CHUNK_KEY), chunk_metadata.select(
        *CHUNK_KEY
    )


def _with_records(files: DataFrame) -> DataFrame:
    lines = F.col("lines")
    is_malformed = F.exists(
        lines, lambda record: _is_malformed(record, F.size("header"))
    )
    defect = (
        F.when(lines.isNull(), "unreadable")
        .when(F.size(lines) == 0, "empty")
        .when(is_malformed, "malformed")
    )
    return (
        with_columns_no_pushdown(files, {"lines": _split_lines(_strip_bom())})
        .withColumn("header", split_cells(F.get(lines, 0)))
        .withColumns({"records": F.slice(lines, 2, F.size(lines)), "defect": defect})
        .drop("file_content", "lines")
    )


def _split_lines(text: Column) -> Column:
    """Split CSV text into an array of raw records, dropping empty lines."""
    plain_lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    all_lines = F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD), 1)
    ).otherwise(plain_lines)
    return F.array_remove(all_lines, "")


def _strip_bom() -> Column:
    content = F.col("file_content").cast("string")
    return F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )


def _extract_raw_cells(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_CELL_AFTER_COMMA), 1
    )


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        cell.startswith('"'),
        F.concat(unescaped, F.regexp_extract(cell, _QUOTED_CELL, 2)),
    ).otherwise(cell)


def _count_cells(record: Column) -> Column:
    n_commas = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), F.size(_extract_raw_cells(record))).otherwise(
        n_commas + 1
    )


def _is_malformed(record: Column, width: Column) -> Column:
    return (record.contains('"') & ~record.rlike(_BALANCED_QUOTES)) | (
        _count_cells(record) > width
    )
