"""Streaming jobs for ECG recordings."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tacholab.functions.numeric import integer_divide
from tacholab.functions.stretch import samples_to_ms
from tacholab.operators import ordered
from tacholab.operators.ecg import bookmarks, detection, screening
from tacholab.operators.ecg.analysis import Analysis
from tacholab.operators.ecg.bookmarks import BOOKMARK, BOOKMARK_TYPE
from tacholab.operators.ecg.features import COUNTS, FEATURES
from tacholab.operators.ecg.filtering import cleaning_steps
from tacholab.operators.ecg.rhythm import (
    MS_PER_MINUTE,
    is_valid,
    beat_only_recordings,
    period_no,
)
from tacholab.operators.ecg.screening import BLOCK_SAMPLES, LEAD, OK, Signals
from tacholab.operators.ecg.settings import EcgSettings, Rhythm
from tacholab.operators.ecg.tiles import explode_raw_blocks, process_tiles, tile_layout
from tacholab.operators.reshape import union_all
from tacholab.plans.ecg_uploads import wfdb_signals
from tacholab.runtime.concurrency import run_concurrently
from tacholab.runtime.scratch import materialize, materialize_with_total
from tacholab.runtime.session import without_file_packing
from tacholab.sources import wfdb
from tacholab.sources.incremental import AppendTable, KeyedTable
from tacholab.streaming.job import StreamJob

_SERIES_KEY = ["record_id", LEAD]
_BLOCK_KEY = [*_SERIES_KEY, "block_no"]
# Maximum samples sorted per task (about 150 MB). Samples compress too well to size tasks by bytes on disk.
_SAMPLES_PER_TASK = 1 << 20
# Stored sample indices are joined to a batch as a bitmap of 64-bit words. Broadcast it up to this many words.
_BROADCAST_WORDS = 200_000
_MINUTE_KEY = ["record_id", "minute_no"]
# The lag over a recording's minutes is computed in partitions of 2**16 minutes (about six weeks).
_MINUTE_PART_BITS = 16
# Sentinel minute numbers that sort before and after all real ones.
_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1


class BeatDetectionJob(StreamJob):
    """Reassembles waveforms from out-of-order samples and incrementally updates each series' peaks.

    Each batch filters only the tiles affected by its samples, resumes peak detection from the series' bookmark, and
    writes the peaks that changed. Earlier peak proposals are reread only if the series-wide threshold has crossed one
    of them. While a series has a gap, its peaks remain stored but are excluded from the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        recordings: DataFrame,
        settings: EcgSettings = EcgSettings(),
    ):
        super().__init__(spark, store)
        self._recordings = recordings
        self._settings = settings

        def make_table(
            table_cls: type[AppendTable], name: str, columns: str, *key: str
        ) -> AppendTable:
            return table_cls(
                spark,
                self.path(name),
                f"record_id bigint, lead_name string, {columns}",
                [*_SERIES_KEY, *key],
            )

        self._samples = make_table(
            AppendTable,
            "samples",
            "block_no bigint, sample_idx bigint, mv double",
            "block_no",
        )
        # `searched` is the length of the series when it last passed screening.
        progress_ddl = f"status string, searched bigint, {BOOKMARK} {BOOKMARK_TYPE}"
        self._series = make_table(
            KeyedTable, "series", f"{screening.SAMPLE_COUNTS_SCHEMA}, {progress_ddl}"
        )
        tiles_ddl = f"tile_no bigint, tile_size bigint, fs_hz double, proposals {detection.PROPOSALS_TYPE}"
        self._tiles = make_table(KeyedTable, "tiles", tiles_ddl, "tile_no")
        self._peaks = make_table(
            KeyedTable,
            "peaks",
            "beat_index bigint, r_sample bigint, r_mv double",
            "beat_index",
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"peaks": self.once_per_batch(source, self._samples, self._apply)}

    def result(self) -> DataFrame:
        return self._peaks.read().join(
            self._series.read().where(F.col("status") == OK), _SERIES_KEY, "left_semi"
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, committing each table before the ones it is derived from so that retries are safe."""
        new_samples = materialize(
            self._unknown(batch),
            "fresh",
            options={"maxRecordsPerFile": _SAMPLES_PER_TASK},
        )
        if not self._series.has_batch(batch_id):
            self._advance(new_samples, batch_id)
        self._samples.commit(
            (
                without_file_packing(new_samples)
                if new_samples.count() > _SAMPLES_PER_TASK
                else new_samples
            ),
            batch_id,
        )

    def _unknown(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose sample index is not stored yet, with `block_no` added."""
        batch = batch.withColumn(
            "block_no", integer_divide(F.col("sample_idx"), BLOCK_SAMPLES)
        )
        word_key = [*_SERIES_KEY, "word_no"]
        word_no = F.shiftright("sample_idx", 6)
        bit_mask = F.expr("shiftleft(1L, int(sample_idx & 63))")
        existing = self._samples.lookup(
            batch.select(*_BLOCK_KEY), rows_per_key=BLOCK_SAMPLES
        )
        batch, existing = (
            df.withColumn("word_no", word_no) for df in (batch, existing)
        )
        existing, n_words = materialize_with_total(
            existing.groupBy(*word_key).agg(F.bit_or(bit_mask).alias("known")), "known"
        )
        if n_words <= _BROADCAST_WORDS:
            existing = F.broadcast(existing)
        else:
            n_tasks = math.ceil((batch.count() + n_words) / _SAMPLES_PER_TASK)
            batch, existing = batch.repartition(
                n_tasks, *word_key
            ), existing.repartition(n_tasks, *word_key).hint("merge")
        is_new = F.zeroifnull(F.col("known").bitwiseAND(bit_mask)) == 0
        return (
            batch.join(existing, word_key, "left")
            .where(is_new)
            .select(*_BLOCK_KEY, "sample_idx", "mv")
        )

    def _advance(self, new_samples: DataFrame, batch_id: int) -> None:
        previous = self._series.lookup(new_samples.select(*_SERIES_KEY))
        counts = screening.merge_sample_counts(
            union_all([previous, screening.sample_counts(new_samples, "record_id")]),
            "record_id",
        )
        counts = materialize(
            counts.join(
                previous.select(*_SERIES_KEY, "searched", BOOKMARK), _SERIES_KEY, "left"
            ),
            "counts",
        )
        statuses = screening.screen_sample_counts(
            counts, self._recordings, "record_id", self._settings
        )
        signals = Signals.of(new_samples, statuses, "record_id")
        if signals.n_usable_blocks:
            layout = self._search(
                signals, counts.select(*_SERIES_KEY, "searched"), batch_id
            )
            next_bookmarks = self._judge(
                layout, counts.select(*_SERIES_KEY, BOOKMARK), batch_id
            ).toDF(*_SERIES_KEY, "moved")
            counts = counts.join(next_bookmarks, _SERIES_KEY, "left").withColumn(
                BOOKMARK, F.coalesce("moved", BOOKMARK)
            )
        searched_length = F.when(F.col("status") == OK, F.col("n_samples")).otherwise(
            F.col("searched")
        )
        updated_series = counts.join(
            signals.series.select(*_SERIES_KEY, "status"), _SERIES_KEY
        )
        self._series.commit(
            updated_series.withColumn("searched", searched_length), batch_id
        )

    def _search(
        self, signals: Signals, progress: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert peak proposals for the tiles affected by new samples and return the layout of those tiles.

        A usable series has no gaps, so all of its new samples lie beyond the previously searched length.
        """
        steps = [
            *cleaning_steps(self._settings),
            *detection.proposal_steps({"default": self._settings.detector}),
        ]
        is_affected = F.col("raw_stop") >= F.zeroifnull("searched")
        for step in (step for step in steps if step.is_relayed is not None):
            is_affected |= step.is_relayed
        layout = tile_layout(signals, steps).join(progress, _SERIES_KEY)
        layout = materialize(layout.where(is_affected).drop("searched"), "layout")
        blocks = layout.select(*_SERIES_KEY, explode_raw_blocks().alias("block_no"))
        stored_samples = self._samples.lookup(blocks, rows_per_key=BLOCK_SAMPLES)
        signals = replace(signals, samples=signals.samples.unionByName(stored_samples))
        self._tiles.commit(
            process_tiles(signals, steps, [detection.PROPOSALS], layout=layout),
            batch_id,
        )
        return layout

    def _judge(
        self, layout: DataFrame, bookmarks_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Update the peaks of the series in `layout` and return their next bookmarks."""

        def load_tiles(series: DataFrame) -> DataFrame:
            start_keys = series.select(*_SERIES_KEY, bookmarks.first_required_tile())
            return materialize(
                self._tiles.lookup(start_keys, onwards="tile_no"), "open-tiles"
            )

        tiles = load_tiles(bookmarks_df.join(layout, _SERIES_KEY, "left_semi"))
        bookmarks_df = bookmarks.validate_bookmarks(
            bookmarks_df, tiles, layout, _SERIES_KEY
        )
        bookmarks_df, n_invalid = materialize_with_total(
            bookmarks_df, "bookmarks", F.col("is_void").cast("int")
        )
        peaks, next_bookmarks = bookmarks.resume_peak_detection(
            bookmarks_df, load_tiles(bookmarks_df) if n_invalid else tiles, _SERIES_KEY
        )
        first_unfinalized_beats = bookmarks_df.select(
            *_SERIES_KEY, bookmarks.first_unfinalized_beat()
        )
        self._peaks.replace_groups(
            first_unfinalized_beats, peaks, batch_id, onwards="beat_index"
        )
        return next_bookmarks


class WfdbIngestionJob(StreamJob):
    """Analyses a WFDB recording once its header and data file have arrived, and again when either is re-uploaded.

    Uploads from a table are copied into the store. Files on disk are stored by path only, so they must stay in place.
    """

    def __init__(
        self, spark: SparkSession, store: str, settings: EcgSettings = EcgSettings()
    ):
        super().__init__(spark, store)
        self._settings = settings
        # Index from files to dependent recordings, so a batch can find affected recordings without reading all headers.
        self._uses = AppendTable(
            spark,
            self.path("uses"),
            "file_name string, header_name string",
            ["file_name"],
        )
        features_ddl = ", ".join(
            f"{name} {'bigint' if name in COUNTS else 'double'}" for name in FEATURES
        )
        schema = f"record_name string, lead_name string, status string, fs_hz double, {features_ddl}"
        self._features = KeyedTable(
            spark, self.path("features"), schema, ["record_name", LEAD]
        )

    def planned(self, files: DataFrame) -> DataFrame:
        return wfdb.normalize_header_suffix(files)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"features": self.once_per_batch(source, self._features, self._apply)}

    def result(self) -> DataFrame:
        return self._features.read()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        files = AppendTable(
            self.spark,
            self.path("files"),
            batch.schema.toNullable().toDDL(),
            ["file_name"],
        )
        header_name = F.concat("record_name", F.lit(wfdb.HEADER_SUFFIX))
        dependencies = wfdb.read_headers(batch).select(
            F.explode(F.array(header_name, "data_file")).alias("file_name"),
            header_name.alias("header_name"),
        )
        rows_by_table = {files: batch, self._uses: dependencies}
        run_concurrently(
            self.spark,
            (
                partial(table.commit, df, batch_id)
                for table, df in rows_by_table.items()
            ),
        )

        header_keys = self._uses.lookup(batch.select("file_name")).select(
            F.col("header_name").alias("file_name")
        )
        affected_headers = materialize(
            wfdb.read_headers(files.lookup(header_keys)), "touched"
        )
        data_files = files.lookup(
            affected_headers.select(F.col("data_file").alias("file_name"))
        )
        recordings = materialize(
            wfdb.join_data_files(affected_headers, data_files), "recordings"
        )
        analysis = Analysis.of(wfdb_signals(recordings, self._settings), self._settings)
        features = materialize(analysis.features(analysis.measured_beats()), "features")
        self._features.replace_groups(
            affected_headers.select("record_name"), features, batch_id
        )


class MinuteHeartRateJob(StreamJob):
    """Maintains the heart rate per monitor and minute from beat marks, including late and duplicate ones.

    The streaming state is the set of marks in each minute. The stored table also holds each minute's first and last
    mark, so an RR interval that crosses a minute boundary is corrected when the earlier minute changes. A trailing
    sentinel row per recording holds its latest mark, so a batch never reads back past its own earliest minute.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        recordings: DataFrame,
        rhythm: Rhythm = Rhythm(),
    ):
        super().__init__(spark, store)
        self._recordings = beat_only_recordings(recordings)
        self._rhythm = rhythm
        schema = (
            "record_id bigint, minute_no bigint, n_intervals bigint, rejected_beats bigint, heart_rate_bpm double, "
            "fs_hz double, first_mark bigint, last_mark bigint, previous_mark bigint, "
            "n_inner bigint, n_inner_valid bigint, inner_valid_ms double"
        )
        self._minutes = KeyedTable(spark, self.path("minutes"), schema, _MINUTE_KEY)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        marks = F.col("marks")
        rr_intervals = F.zip_with(
            F.slice(marks, 2, F.size(marks)),
            marks,
            lambda curr, prev: samples_to_ms(curr - prev),
        )
        changed_minutes = (
            source.join(self._recordings, "record_id")
            .groupBy("record_id", period_no(60).alias("minute_no"), "fs_hz")
            .agg(F.sort_array(F.collect_set("r_sample")).alias("marks"))
            .withColumn(
                "valid_ms",
                F.filter(rr_intervals, lambda rr_ms: is_valid(rr_ms, self._rhythm)),
            )
            .select(
                *_MINUTE_KEY,
                "fs_hz",
                F.array_min(marks).alias("first_mark"),
                F.array_max(marks).alias("last_mark"),
                (F.size(marks) - 1).cast("long").alias("n_inner"),
                F.size("valid_ms").cast("long").alias("n_inner_valid"),
                F.aggregate(
                    "valid_ms", F.lit(0.0), lambda acc, rr_ms: acc + rr_ms
                ).alias("inner_valid_ms"),
            )
        )
        return {
            "minutes": self.once_per_batch(changed_minutes, self._minutes, self._apply)
        }

    def result(self) -> DataFrame:
        minutes = self._minutes.read().where(F.col("n_intervals") > 0)
        return minutes.select(
            *_MINUTE_KEY, "n_intervals", "rejected_beats", "heart_rate_bpm"
        )

    def _apply(self, changed: DataFrame, batch_id: int) -> None:
        start_keys = changed.groupBy("record_id").agg(
            F.min("minute_no").alias("minute_no")
        )
        stored = self._minutes.lookup(start_keys, onwards="minute_no")
        unchanged = stored.join(
            changed.select(*_MINUTE_KEY), _MINUTE_KEY, "left_anti"
        ).where(F.col("minute_no") != _AFTER_ALL)
        prior_marks = (
            stored.groupBy("record_id")
            .agg(F.min_by("previous_mark", "minute_no").alias("last_mark"))
            .dropna()
        )
        minutes = union_all(
            [
                prior_marks.withColumn("minute_no", F.lit(_BEFORE_ALL)),
                unchanged.withColumnRenamed("previous_mark", "stored_mark"),
                changed,
                start_keys.withColumns(
                    {"minute_no": F.lit(_AFTER_ALL), "last_mark": F.lit(_AFTER_ALL)}
                ),
            ]
        )
        lagged = ordered.OrderedGroups(
            ["record_id"], ["minute_no"], ordered.PARTITION_COLUMN
        ).look(
            minutes.withColumn(
                ordered.PARTITION_COLUMN, F.shiftright("minute_no", _MINUTE_PART_BITS)
            ),
            previous_mark=ordered.lag_value(F.col("last_mark")),
        )
        needs_update = F.col("n_intervals").isNull() | ~F.col(
            "previous_mark"
        ).eqNullSafe(F.col("stored_mark"))
        needs_update &= F.col("minute_no") != _BEFORE_ALL
        self._minutes.commit(
            lagged.where(needs_update).withColumns(self._figures()), batch_id
        )

    def _figures(self) -> dict[str, Column]:
        """Build a minute's metric columns from the RR intervals within it plus the one ending at its first mark."""
        boundary_rr_ms = samples_to_ms(F.col("first_mark") - F.col("previous_mark"))
        valid_boundary_rr_ms = F.when(
            is_valid(boundary_rr_ms, self._rhythm), boundary_rr_ms
        )
        n_intervals = F.col("n_inner") + boundary_rr_ms.isNotNull().cast("int")
        n_valid = F.col("n_inner_valid") + valid_boundary_rr_ms.isNotNull().cast("int")
        valid_ms = F.col("inner_valid_ms") + F.zeroifnull(valid_boundary_rr_ms)
        return {
            "n_intervals": n_intervals,
            "rejected_beats": n_intervals - n_valid,
            "heart_rate_bpm": F.when(n_valid > 1, MS_PER_MINUTE * n_valid / valid_ms),
        }
