"""Operators that select, derive and compare the leads of a recording."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacholab.functions.numeric import null_if_not_finite, integer_divide
from tacholab.functions.stretch import samples_in
from tacholab.operators.ecg.screening import BLOCK_SAMPLES, LEAD
from tacholab.operators.ecg.strips import STRIP_SAMPLES, pack_strips
from tacholab.operators.ordered import rows_per_task
from tacholab.operators.schema import require_columns
from tacholab.operators.skew import salted_join
from tacholab.runtime.scratch import materialize_with_metrics

_MEASURED_LEAD_COLUMNS = {"I": "lead_i", "II": "lead_ii"}
_DERIVED_LEAD_COLUMNS = {
    "III": "lead_iii",
    "aVR": "lead_avr",
    "aVL": "lead_avl",
    "aVF": "lead_avf",
}
# Broadcast the lead presence table for up to this many recordings. Above that, salt the join for long recordings.
_BROADCAST_RECORDINGS = 500_000
_MIN_SAMPLES_PER_TASK = 50_000


def select_leads(
    wide: DataFrame, leads: Sequence[str], record_key: str = "record_id"
) -> DataFrame:
    """Unpivot the selected leads from wide to long format: the record key, `lead_name`, `sample_idx` and `mv`.

    Lead 'aVR' maps to the column `lead_avr`, and so on. NaN and infinite values become null, and a lead that is null
    throughout a recording produces no rows for that recording. Duplicate rows are removed.
    """
    columns = {lead: f"lead_{lead.lower()}" for lead in leads}
    if not columns:
        raise ValueError("Choose at least one lead")
    require_columns(
        wide, (record_key, "sample_idx", *columns.values()), "wide recordings"
    )
    values = [
        null_if_not_finite(F.col(f"`{column}`").cast("double"))
        for column in columns.values()
    ]
    has_lead = F.array(*(F.count(value) > 0 for value in values)).alias("has_lead")
    lead_presence = wide.groupBy(record_key).agg(has_lead, F.count("*").alias("n_rows"))
    n_samples = F.zeroifnull(
        F.sum(F.col("n_rows") * F.size(F.array_remove("has_lead", False)))
    )
    lead_presence, metrics = materialize_with_metrics(
        lead_presence, "recorded-leads", recordings=F.count("*"), samples=n_samples
    )
    # Size tasks by sample count: samples compress so well that sizing by shuffle bytes gives tens of millions per task.
    min_tasks = min(
        metrics["samples"] // _MIN_SAMPLES_PER_TASK + 1,
        wide.sparkSession.sparkContext.defaultParallelism,
    )
    n_tasks = max(math.ceil(metrics["samples"] / rows_per_task(wide)), min_tasks)

    rows = wide.select(
        record_key,
        "sample_idx",
        *(f"`{column}`" for column in dict.fromkeys(columns.values())),
    )
    if metrics["recordings"] <= _BROADCAST_RECORDINGS:
        rows = rows.join(F.broadcast(lead_presence), record_key)
    else:
        rows = salted_join(rows, lead_presence, record_key, "n_rows", "sample_idx")

    lead_structs = (
        F.struct(F.lit(lead).alias(LEAD), value.alias("mv"))
        for lead, value in zip(columns, values)
    )
    partition_keys = [record_key, "block_no"]
    return (
        # Co-locate adjacent samples so that they compress well and can be packed before later shuffles.
        rows.withColumn("block_no", integer_divide(F.col("sample_idx"), BLOCK_SAMPLES))
        .repartition(n_tasks, *partition_keys)
        .select(
            *partition_keys,
            "sample_idx",
            "has_lead",
            F.posexplode(F.array(*lead_structs)).alias("lead_no", "cell"),
        )
        .where(F.get("has_lead", F.col("lead_no")))
        .select(*partition_keys, f"cell.{LEAD}", "sample_idx", "cell.mv")
        .distinct()
        .drop("block_no")
    )


def derive_limb_leads(samples: DataFrame, record_key: str = "record_id") -> DataFrame:
    """Derive leads III, aVR, aVL and aVF at every sample index present in both lead I and lead II."""
    pivoted = _pivot_leads(samples, record_key, _MEASURED_LEAD_COLUMNS, min_leads=2)
    derived = (
        value.alias(_DERIVED_LEAD_COLUMNS[lead])
        for lead, value in _derive_limb_leads().items()
    )
    return pivoted.select(
        record_key, "sample_idx", *_MEASURED_LEAD_COLUMNS.values(), *derived
    )


def limb_lead_consistency(
    samples: DataFrame, record_key: str = "record_id"
) -> DataFrame:
    """Compare each recorded dependent limb lead with the one derived from I and II, to help detect swapped cables."""
    diff_columns = (
        (F.col(_DERIVED_LEAD_COLUMNS[lead]) - value).alias(lead)
        for lead, value in _derive_limb_leads().items()
    )
    diff = F.col("gap")
    return (
        _pivot_leads(
            samples,
            record_key,
            _MEASURED_LEAD_COLUMNS | _DERIVED_LEAD_COLUMNS,
            min_leads=3,
        )
        .select(record_key, *diff_columns)
        .unpivot(record_key, list(_DERIVED_LEAD_COLUMNS), LEAD, "gap")
        .where(diff.isNotNull())
        .groupBy(record_key, LEAD)
        .agg(
            F.count("*").alias("n_compared"),
            F.sqrt(F.avg(diff * diff)).alias("rms_diff_mv"),
            F.max(F.abs(diff)).alias("max_diff_mv"),
        )
    )


def lead_agreement(
    series: DataFrame,
    peaks: DataFrame,
    record_key: str = "record_id",
    tolerance_s: float = 0.15,
) -> DataFrame:
    """Compute, for each pair of leads in a recording, the fraction of peaks that have a match in the other lead.

    Peaks are compared only within short time buckets, so the cost per beat does not grow with recording length.
    """
    lead_a, lead_b = F.col("lead_a"), F.col("lead_b")
    beat_counts = series.select(record_key, LEAD).join(
        peaks.groupBy(record_key, LEAD).count(), [record_key, LEAD], "left"
    )
    counts_a, counts_b = (
        beat_counts.fillna(0, "count").toDF(record_key, f"lead_{side}", f"beats_{side}")
        for side in "ab"
    )
    lead = F.col(LEAD)
    other_lead = F.col("partner_lead")
    matches = (
        _match_peaks_across_leads(peaks, record_key, tolerance_s)
        .groupBy(
            record_key,
            F.least(lead, other_lead).alias("lead_a"),
            F.greatest(lead, other_lead).alias("lead_b"),
        )
        .agg(
            F.count_if(lead < other_lead).alias("matched_a"),
            F.count_if(lead > other_lead).alias("matched_b"),
        )
    )
    agreement = F.try_divide(
        F.col("matched_a") + F.col("matched_b"), F.col("beats_a") + F.col("beats_b")
    )
    return (
        counts_a.join(counts_b, record_key)
        .where(lead_a < lead_b)
        .join(matches, [record_key, "lead_a", "lead_b"], "left")
        .fillna(0, ["matched_a", "matched_b"])
        .withColumn("agreement", agreement)
    )


def _match_peaks_across_leads(
    peaks: DataFrame, record_key: str, tolerance_s: float
) -> DataFrame:
    """Return one row per peak for each other lead (`partner_lead`) with at least one peak within the tolerance."""
    r_sample = F.col("r_sample")
    tolerance = samples_in(tolerance_s)

    def to_bucket(position: Column) -> Column:
        return F.floor(position / (8 * tolerance + 1))

    def is_match(peak: Column) -> Column:
        return (peak[LEAD] != F.col(LEAD)) & (
            F.abs(peak.r_sample - r_sample) <= tolerance
        )

    buckets = (
        peaks.withColumn(
            "cell_no",
            F.explode(
                F.sequence(
                    to_bucket(r_sample - tolerance), to_bucket(r_sample + tolerance)
                )
            ),
        )
        .groupBy(record_key, "fs_hz", "cell_no")
        .agg(F.collect_list(F.struct(LEAD, r_sample)).alias("nearby"))
    )
    matching_leads = F.array_distinct(F.filter("nearby", is_match)[LEAD])
    return (
        buckets.select("*", F.inline("nearby"))
        .where(to_bucket(r_sample) == F.col("cell_no"))
        .select(record_key, LEAD, F.explode(matching_leads).alias("partner_lead"))
    )


def _derive_limb_leads() -> dict[str, Column]:
    """Build an expression for each derived limb lead from Einthoven's and Goldberger's equations."""
    lead_i = F.col("lead_i")
    lead_ii = F.col("lead_ii")
    return {
        "III": lead_ii - lead_i,
        "aVR": -(lead_i + lead_ii) / 2,
        "aVL": lead_i - lead_ii / 2,
        "aVF": lead_ii - lead_i / 2,
    }


def _pivot_leads(
    samples: DataFrame, record_key: str, columns: Mapping[str, str], min_leads: int
) -> DataFrame:
    """Pivot to one column per lead and one row per sample index present in both I and II, nulling non-finite values.

    Leads are grouped by strip, and strips with fewer than `min_leads` leads are dropped before they are unpacked.
    """
    lead, slot = F.col(LEAD), F.col("slot")
    return (
        pack_strips(samples.where(lead.isin(*columns)), [record_key, LEAD])
        .groupBy(record_key, "strip_no")
        .agg(
            F.count("*").alias("n_leads"),
            *(
                F.first(F.when(lead == name, F.col("samples")), True).alias(alias)
                for name, alias in columns.items()
            ),
        )
        .where(F.col("n_leads") >= min_leads)
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(STRIP_SAMPLES - 1))))
        .where(F.get("lead_i", slot).isNotNull() & F.get("lead_ii", slot).isNotNull())
        .select(
            record_key,
            (F.col("strip_no") * STRIP_SAMPLES + slot).alias("sample_idx"),
            *(
                null_if_not_finite(F.get(alias, slot)).alias(alias)
                for alias in columns.values()
            ),
        )
    )
