-- uses: rr_intervals
SELECT record_id, rr_index, rr_ms, is_valid, lead(rr_ms) OVER along AS next_rr_ms,
    lead(is_valid) OVER along AS next_is_valid,
    min(rr_ms) OVER (PARTITION BY record_id) AS min_rr_ms, max(rr_ms) OVER (PARTITION BY record_id) AS max_rr_ms
FROM rr_intervals
WINDOW along AS (PARTITION BY record_id ORDER BY rr_index)
QUALIFY next_rr_ms IS NOT NULL
