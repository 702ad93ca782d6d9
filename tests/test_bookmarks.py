"""Tests that peak detection resumed from a bookmark matches a full recompute, regardless of later tiles."""

import random

from pyspark.sql import functions as F

from tacholab.operators.ecg import bookmarks
from tacholab.operators.ecg.bookmarks import BOOKMARK, BOOKMARK_TYPE
from tacholab.operators.ecg.detection import PROPOSALS_TYPE
from tacholab.runtime.scratch import materialize

KEYS = ["record_id"]
TILE_SIZE = 100
DISTANCE = 10
RADIUS = 25
N_SERIES = 150
TILES_SCHEMA = f"record_id bigint, tile_no bigint, tile_size bigint, fs_hz double, proposals {PROPOSALS_TYPE}"


def make_random_proposals(rng, tile_no, n_tiles):
    """Generate random peak candidates, some undecided, whose refined positions can cluster and cross tile boundaries."""
    positions = [
        tile_no * TILE_SIZE + offset
        for offset in range(5, TILE_SIZE, 15)
        if rng.random() < 0.7
    ]
    energies = [
        rng.uniform(*rng.choices([(0.8, 1), (0.5, 0.6), (1, 2)], [40, 1, 1])[0])
        for _ in positions
    ]
    undecided = [rng.random() < 0.03 for _ in positions]
    refined_positions = [
        min(max(position + rng.randrange(-RADIUS, RADIUS), 0), n_tiles * TILE_SIZE - 1)
        for position in positions
    ]
    heights = [float(position * 37 % 11) for position in refined_positions]
    threshold = max(energies, default=0.0) / 2
    return (
        "default",
        DISTANCE,
        threshold,
        sum(undecided),
        positions,
        energies,
        undecided,
        refined_positions,
        heights,
    )


def peaks_of_whole_series(tiles):
    threshold = max(tile[2] for tile in tiles)
    maxima = (
        entry
        for *_, energies, _, positions, heights in tiles
        for entry in zip(energies, positions, heights)
    )
    candidates = sorted(
        {
            (position, height)
            for energy, position, height in maxima
            if energy >= threshold
        }
    )
    suppressed = {
        a if a[1] < b[1] else b
        for a, b in zip(candidates, candidates[1:])
        if b[0] - a[0] < DISTANCE
    }
    return [
        (beat_index, *peak)
        for beat_index, peak in enumerate(
            peak for peak in candidates if peak not in suppressed
        )
    ]


def test_resumed_peak_detection_matches_full_recompute(spark):
    rng = random.Random(31)
    series = [[] for _ in range(N_SERIES)]
    actual_peaks = [[] for _ in range(N_SERIES)]
    bookmarks_df = spark.range(N_SERIES).select(
        F.col("id").alias(*KEYS), F.lit(None).cast(BOOKMARK_TYPE).alias(BOOKMARK)
    )
    n_resumed = n_invalidated = 0
    for _ in range(4):
        layout = []
        for record_id, record_tiles in enumerate(series):
            # New samples change the last tile. Occasionally all tiles change, as when filter state propagates across tiles.
            first_changed, n_tiles = max(len(record_tiles) - 1, 0) * (
                rng.random() > 0.1
            ), max(len(record_tiles) + rng.randrange(6), 1)
            record_tiles[first_changed:] = [
                make_random_proposals(rng, tile_no, n_tiles)
                for tile_no in range(first_changed, n_tiles)
            ]
            layout += [
                (record_id, tile_no, tile_no + 1, n_tiles)
                for tile_no in range(first_changed, n_tiles)
            ]
        layout = spark.createDataFrame(
            layout,
            "record_id bigint, tile_no bigint, raw_stop bigint, n_samples bigint",
        )
        rows = [
            (n, tile_no, TILE_SIZE, 100.0, [tile])
            for n, record_tiles in enumerate(series)
            for tile_no, tile in enumerate(record_tiles)
        ]
        tiles_df = materialize(spark.createDataFrame(rows, TILES_SCHEMA), "tiles")

        def get_required_tiles(state_df):
            first_tiles_df = state_df.select(
                *KEYS, bookmarks.first_required_tile()
            ).toDF(*KEYS, "first")
            return (
                tiles_df.join(first_tiles_df, KEYS)
                .where("tile_no >= first")
                .drop("first")
            )

        validated_df = materialize(
            bookmarks.validate_bookmarks(
                bookmarks_df, get_required_tiles(bookmarks_df), layout, KEYS
            ),
            "checked",
        )
        peaks_df, bookmarks_df = bookmarks.resume_peak_detection(
            validated_df, get_required_tiles(validated_df), KEYS
        )
        for record_id, first_beat, is_invalidated in validated_df.select(
            *KEYS, bookmarks.first_unfinalized_beat(), "is_void"
        ).collect():
            del actual_peaks[record_id][first_beat:]
            n_resumed = n_resumed + (first_beat > 0)
            n_invalidated = n_invalidated + is_invalidated
        for record_id, *peak in sorted(peaks_df.collect()):
            actual_peaks[record_id].append(tuple(peak))
        assert actual_peaks == list(map(peaks_of_whole_series, series))
    assert n_resumed > 100 and n_invalidated > 30
