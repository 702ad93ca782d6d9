-- uses: rr_intervals
WITH valid AS (
    SELECT record_id, rr_ms, abs(rr_ms - lag(rr_ms) OVER (PARTITION BY record_id ORDER BY rr_index)) AS change
    FROM rr_intervals
    WHERE is_valid
)
SELECT record_id, count(rr_ms) AS n_valid, stddev_samp(rr_ms) AS sdnn_ms, sqrt(avg(change * change)) AS rmssd_ms,
    100 * avg((change > 50)::INT) AS pnn50_pct
FROM monitored_recordings LEFT JOIN valid USING (record_id)
GROUP BY record_id
