-- uses: rr_intervals
SELECT record_id,
    (SELECT count(DISTINCT r_sample) FROM monitor_beats WHERE record_id = recording.record_id) AS n_beats,
    count(*) FILTER (NOT is_valid) AS rejected_beats,
    if(count(*) FILTER (is_valid) > 1, avg(rr_ms) FILTER (is_valid), NULL) AS mean_rr_ms,
    60000 / mean_rr_ms AS heart_rate_bpm
FROM monitored_recordings recording LEFT JOIN rr_intervals USING (record_id)
GROUP BY recording.record_id
