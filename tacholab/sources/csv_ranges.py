"""Find record boundaries in a CSV file of any size, without any task reading more than a few megabytes of it.

A line break ends a record only outside quotes, and the quote state depends on all preceding bytes. Each byte range is
therefore scanned speculatively from both initial states. A range either resets the state to a fixed value, preserves
it or flips it, and a prefix scan over these transitions resolves the actual initial state of every range.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tacholab.operators.reshape import arrow_schema
from tacholab.sources.files import spread

# Starting outside quotes, match a literal quote in the middle of a cell, or a complete quoted cell.
_QUOTES = rb'(?<![,\n])"|"(?:[^"]++|"")*+"'
_UP_TO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|' + _QUOTES + rb")*+")
_REST_OF_RECORD = re.compile(rb'(?:[^"\n]++|' + _QUOTES + rb")*+\n")
_SCAN_SCHEMA = "start_if_plain bigint, ends_quoted_if_plain boolean, start_if_quoted bigint, ends_quoted_if_quoted boolean"
_PROBE_BYTES = 4096


def compute_record_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split the non-empty files of a manifest at record boundaries, into chunks of about `range_bytes`.

    Each chunk has its file's columns, a `piece_no` increasing from 0, byte offsets `start` and `end` (exclusive), and
    `ends_quoted`, which is true if the file ends inside quotes. The first chunk starts after any byte-order mark. The
    prefix scan uses one window partition per file, with one small metadata row per range.
    """
    ranges = files.select(
        "*",
        F.posexplode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(range_bytes))),
    )
    ranges = spread(ranges.withColumnRenamed("pos", "piece_no"), F.lit(range_bytes))
    scan_type = pa.struct(arrow_schema(_SCAN_SCHEMA))

    @F.arrow_udf(_SCAN_SCHEMA)
    def scan_ranges(roots: pa.Array, paths: pa.Array, offsets: pa.Array) -> pa.Array:
        get_file_system = cache(lambda root: fs.FileSystem.from_uri(root)[0])
        results = []
        for root, path, offset in zip(
            *(column.to_pylist() for column in (roots, paths, offsets))
        ):
            with get_file_system(root).open_input_file(path) as file:
                results.append(tuple(_scan(file, offset, offset + range_bytes)))
        return pa.array(results, scan_type)

    file_window = Window.partitionBy("file_id").orderBy("piece_no")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    if_plain = F.col("ends_quoted_if_plain")
    if_quoted = F.col("ends_quoted_if_quoted")
    is_flipped = F.col("is_flipped")
    # A range's initial quote state is the state after the last reset, inverted once for each flip since then.
    last_reset_state = F.last(
        F.when(if_plain == if_quoted, if_plain != is_flipped), ignorenulls=True
    ).over(preceding_window)
    return (
        ranges.withColumn("scan", scan_ranges("root", "path", "col"))
        .select(*files.columns, "piece_no", "scan.*")
        .withColumn(
            "is_flipped",
            F.count_if(if_plain & ~if_quoted).over(preceding_window) % 2 == 1,
        )
        .withColumn(
            "starts_quoted", F.coalesce(last_reset_state, F.lit(False)) != is_flipped
        )
        .select(
            *files.columns,
            "piece_no",
            F.expr("if(starts_quoted, start_if_quoted, start_if_plain)").alias("start"),
            F.last(F.when(F.col("starts_quoted"), if_quoted).otherwise(if_plain))
            .over(full_window)
            .alias("ends_quoted"),
        )
        .where(F.col("start").isNotNull())
        .withColumn("end", F.coalesce(F.lead("start").over(file_window), "n_bytes"))
    )


def _scan(file: pa.NativeFile, start: int, end: int) -> Iterator[int | bool | None]:
    """Yield the range's first record offset and whether it ends inside quotes, for an unquoted then a quoted start."""
    is_first = start == 0
    bom_length = len(codecs.BOM_UTF8) * (
        start <= 3 and file.read_at(3, 0) == codecs.BOM_UTF8
    )
    start, end = (
        _skip_quotes(file, max(offset, bom_length)) for offset in (start, end)
    )
    content = file.read_at(end - start, start) if end > start else b""
    for prefix in (file.read_at(1, start - 1) if start > bom_length else b"\n", b'\n"'):
        text = prefix + content
        record_match = _REST_OF_RECORD.match(text, 1)
        yield (
            start
            if is_first
            else record_match and start + record_match.end() - len(prefix)
        )
        yield _UP_TO_OPEN_QUOTE.match(text, 1).end() < len(text)


def _skip_quotes(file: pa.NativeFile, offset: int) -> int:
    """Advance `offset` until it does not follow a quote, because a quote's meaning depends on the next byte."""
    while 0 < offset < file.size():
        probe = file.read_at(_PROBE_BYTES, offset - 1)
        if not probe.startswith(b'"'):
            break
        offset += len(probe) - len(probe.lstrip(b'"'))
    return min(offset, file.size())
