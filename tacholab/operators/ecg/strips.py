"""Pack per-sample rows into short arrays (strips), the format used to shuffle waveforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRIP_BITS = 5
STRIP_SAMPLES = 1 << _STRIP_BITS


def pack_strips(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series and `strip_no` with a `samples` array: NaN for a null value, null for a missing row.

    One slot per position keeps the aggregation buffer at a fixed size, so partial aggregation packs and deduplicates
    the rows before the shuffle.
    """
    slot_exprs = ", ".join(
        f"max(if(slot = {slot}, mv, NULL))" for slot in range(STRIP_SAMPLES)
    )
    return (
        samples.selectExpr(
            *keys,
            f"shiftright(sample_idx, {_STRIP_BITS}) AS strip_no",
            f"int(sample_idx & {STRIP_SAMPLES - 1}) AS slot",
            "coalesce(double(mv), double('nan')) AS mv",
        )
        .groupBy(*keys, "strip_no")
        .agg(F.expr(f"array({slot_exprs})").alias("samples"))
    )
