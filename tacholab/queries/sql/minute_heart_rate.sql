-- uses: timed_intervals
SELECT record_id, floor(r_sample / (60 * fs_hz))::BIGINT AS minute_no, count(*) AS n_intervals,
    count(*) FILTER (NOT is_valid) AS rejected_beats,
    60000 / if(count(*) FILTER (is_valid) > 1, avg(rr_ms) FILTER (is_valid), NULL) AS heart_rate_bpm
FROM timed_intervals
GROUP BY record_id, minute_no
