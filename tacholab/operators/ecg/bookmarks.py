"""Incremental beat detection for a growing series, without reprocessing its full history.

A *bookmark* points to a tile that, like its predecessor, is unaffected by later samples and has no undecided maxima.
Non-maximum suppression cannot propagate across two such tiles, so peaks before the bookmark depend on the rest of the
series only through the threshold. The bookmark stores their count and, for the tiles up to and including its own, the
highest threshold, the lowest accepted maximum and the highest rejected maximum. The earlier peaks remain valid while
the series' threshold stays between those two maxima. Otherwise the bookmark is invalidated and the series is
reprocessed from the start, as if it had no bookmark.

Tiles must contain proposals from a single detector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tacholab.operators.ecg import detection
from tacholab.operators.ecg.detection import PROPOSALS
from tacholab.runtime.scratch import materialize

BOOKMARK = "bookmark"
BOOKMARK_TYPE = "struct<tile_no: bigint, beat_index: bigint, threshold: double, weakest_kept: double, tallest_dropped: double>"


def first_required_tile() -> Column:
    """Return the first `tile_no` whose proposals are needed to resume from a row's bookmark."""
    return F.greatest(_bookmark_field("tile_no") - 1, F.lit(0)).alias("tile_no")


def first_unfinalized_beat() -> Column:
    """Return the `beat_index` of the first peak that can still change."""
    return F.zeroifnull(_bookmark_field("beat_index")).alias("beat_index")


def validate_bookmarks(
    bookmarks: DataFrame, tiles: DataFrame, layout: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the bookmark (null if invalidated), `is_void` and `n_final_tiles` for each refiltered series in `layout`.

    `tiles` must contain the current tiles from `first_required_tile` onward.
    """
    is_open = F.col("raw_stop") == F.col("n_samples")
    tile_bounds = layout.groupBy(*keys).agg(
        F.min("tile_no").alias("first_changed"),
        F.min(F.when(is_open, F.col("tile_no"))).alias("n_final_tiles"),
    )
    recent_thresholds = tiles.groupBy(*keys).agg(
        F.max(_proposal_field("min_energy")).alias("threshold")
    )
    threshold = F.greatest("threshold", _bookmark_field("threshold"))
    is_invalid = (threshold > _bookmark_field("weakest_kept")) | (
        threshold <= _bookmark_field("tallest_dropped")
    )
    is_invalid = F.coalesce(
        is_invalid | (F.col("first_changed") <= _bookmark_field("tile_no")),
        F.lit(False),
    )
    series = bookmarks.join(tile_bounds, list(keys)).join(recent_thresholds, list(keys))
    valid_bookmark = F.when(~is_invalid, F.col(BOOKMARK)).alias(BOOKMARK)
    return series.select(
        *keys, valid_bookmark, is_invalid.alias("is_void"), "n_final_tiles"
    )


def resume_peak_detection(
    bookmarks: DataFrame, tiles: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the peaks from `first_unfinalized_beat` onward, with series-wide indices, and each series' next bookmark.

    `bookmarks` must come from `validate_bookmarks`, and `tiles` must start at each bookmark's `first_required_tile`.
    """

    def apply_bookmark_threshold(proposal: Column) -> Column:
        return proposal.withField(
            "min_energy",
            F.greatest(proposal["min_energy"], _bookmark_field("threshold")),
        )

    tiles = detection.peak_order(keys).attach(tiles, bookmarks)
    tiles = tiles.withColumn(
        PROPOSALS, F.transform(PROPOSALS, apply_bookmark_threshold)
    )
    tiles, candidates = detection.store_proposals(tiles, keys)
    peaks = materialize(detection.r_peaks(candidates, keys), "peaks")
    tile_summary = materialize(_ledger(tiles, peaks, keys), "ledger")

    tile_keys = [*keys, "tile_no"]
    beat_index = (F.col("beat_index") + F.col("shift")).alias("beat_index")
    peaks = peaks.join(tile_summary.where("is_open"), tile_keys).select(
        *keys, beat_index, "r_sample", "r_mv"
    )
    energies = tiles.select(*tile_keys, _proposal_field("energy").alias("energy"))
    return peaks, _next_bookmarks(tile_summary.join(energies, tile_keys), keys)


def _bookmark_field(field: str) -> Column:
    return F.col(BOOKMARK)[field]


def _proposal_field(field: str) -> Column:
    return F.col(PROPOSALS)[0][field]


def _ledger(tiles: DataFrame, peaks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise each tile with its series' `threshold`, beat index offset (`shift`) and `next_tile` to bookmark."""
    tile_keys = [*keys, "tile_no"]
    tile_no = F.col("tile_no")
    peak_counts = peaks.groupBy(*tile_keys).agg(
        F.count("*").alias("n_peaks"), F.min("beat_index").alias("first_beat")
    )
    tile_status = tiles.select(
        *tile_keys,
        BOOKMARK,
        _proposal_field("min_energy").alias("min_energy"),
        (
            (_proposal_field("n_undecided") == 0) & (tile_no < F.col("n_final_tiles"))
        ).alias("is_certain"),
        (tile_no >= F.zeroifnull(_bookmark_field("tile_no"))).alias("is_open"),
    )
    series_window = Window.partitionBy(*keys)
    can_bookmark = F.col("is_certain") & F.lag("is_certain").over(
        series_window.orderBy(tile_no)
    )
    return (
        tile_status.join(peak_counts, tile_keys, "left")
        .withColumn("can_be_marked", can_bookmark)
        .withColumns(
            {
                "threshold": F.max("min_energy").over(series_window),
                "shift": first_unfinalized_beat()
                - F.min(F.when(F.col("is_open"), F.col("first_beat"))).over(
                    series_window
                ),
                "next_tile": F.max(F.when(F.col("can_be_marked"), tile_no)).over(
                    series_window
                ),
            }
        )
    )


def _next_bookmarks(tile_summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each series' next bookmark. All fields are null if no tile is eligible."""
    tile_no = F.col("tile_no")
    next_tile = F.col("next_tile")
    threshold = F.col("threshold")
    energies = F.when(tile_no <= next_tile, F.col("energy"))
    accepted_energies = F.filter(energies, lambda energy: energy >= threshold)
    rejected_energies = F.filter(energies, lambda energy: energy < threshold)
    n_newly_finalized = F.sum(
        F.when(F.col("is_open") & (tile_no < next_tile), F.col("n_peaks"))
    )
    bookmark = F.struct(
        F.max(next_tile),
        F.max(F.when(next_tile.isNotNull(), first_unfinalized_beat()))
        + F.zeroifnull(n_newly_finalized),
        F.max(F.when(tile_no <= next_tile, F.col("min_energy"))),
        F.min(F.least(F.array_min(accepted_energies), _bookmark_field("weakest_kept"))),
        F.max(
            F.greatest(
                F.array_max(rejected_energies), _bookmark_field("tallest_dropped")
            )
        ),
    )
    return tile_summary.groupBy(*keys).agg(bookmark.cast(BOOKMARK_TYPE).alias(BOOKMARK))
