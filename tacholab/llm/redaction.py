"""Redact personal data by replacing its spans with placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span from `find_personal_data` with a placeholder for its kind, such as `<email>`.

    Overlapping spans are merged into one placeholder with the first span's kind. A null text returns null.
    """

    def make_state(redacted: Column, position: Column) -> Column:
        return F.struct(redacted.alias("done"), position.cast("int").alias("position"))

    def redact_span(acc: Column, span: Column) -> Column:
        position = acc["position"]
        prefix = F.substring(text, position + 1, (span["start"] - position).cast("int"))
        segment = F.when(
            span["start"] >= position, F.format_string("%s<%s>", prefix, span["kind"])
        ).otherwise("")
        return make_state(
            F.concat(acc["done"], segment), F.greatest(position, span["end"])
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr(text, acc["position"] + 1))

    return F.aggregate(
        spans, make_state(F.lit(""), F.lit(0)), redact_span, append_remainder
    )
