WITH series AS (
    SELECT record_id, lead_name, count(*) AS n_samples, count(*) - count(*) FILTER (isfinite(mv)) AS n_missing,
        min(sample_idx) = 0 AND max(sample_idx) = count(*) - 1 AS is_whole, min(mv) = max(mv) AS is_flat
    FROM (SELECT DISTINCT * FROM ecg_samples)
    GROUP BY record_id, lead_name
)
SELECT record_id, lead_name, fs_hz, mains AS mains_hz, n_samples, n_missing,
    CASE
        WHEN fs_hz IS NULL OR NOT isfinite(fs_hz) OR fs_hz <= 0 THEN 'no_rate'
        WHEN fs_hz <= 30 OR NOT (mains > 0 AND mains < fs_hz / 2) THEN 'low_rate'
        WHEN NOT is_whole THEN 'gaps'
        WHEN n_missing > 0 THEN 'missing_values'
        WHEN n_samples <= 27 THEN 'too_short'
        WHEN is_flat THEN 'flat'
        ELSE 'ok'
    END AS status
FROM (SELECT *, coalesce(mains_hz, 50) AS mains FROM series LEFT JOIN ecg_records USING (record_id))
