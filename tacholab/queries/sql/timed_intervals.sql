-- Every beat-to-beat interval with its rate and its length in samples.
-- uses: monitored_recordings
SELECT record_id, fs_hz, row_number() OVER marks - 2 AS rr_index, r_sample,
    r_sample - lag(r_sample) OVER marks AS rr_samples, rr_samples / fs_hz * 1000 AS rr_ms,
    rr_ms BETWEEN 60000 / 220 AND 2000 AS is_valid
FROM (SELECT DISTINCT record_id, r_sample FROM monitor_beats) JOIN monitored_recordings USING (record_id)
WINDOW marks AS (PARTITION BY record_id ORDER BY r_sample)
QUALIFY rr_index >= 0
