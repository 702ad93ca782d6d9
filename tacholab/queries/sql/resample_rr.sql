-- uses: timed_intervals
WITH knots AS (
    SELECT record_id, fs_hz, rr_ms, lead(rr_ms) OVER along AS next_rr_ms, lead(rr_samples) OVER along AS next_samples,
        first(rr_samples) OVER along AS lead_in, (sum(rr_samples) OVER along - lead_in)::DOUBLE AS elapsed
    FROM timed_intervals
    WHERE is_valid
    WINDOW along AS (PARTITION BY record_id ORDER BY rr_index)
), grid AS (
    SELECT record_id, grid_no, grid_no * fs_hz / 4 AS elapsed
    FROM (
        SELECT record_id, fs_hz, unnest(range(ceil(4 * max(elapsed) / fs_hz)::BIGINT)) AS grid_no
        FROM knots
        GROUP BY record_id, fs_hz
        HAVING count(*) >= 4
    )
), points AS (
    SELECT grid.record_id, grid_no, lead_in / fs_hz + grid_no / 4 AS time_s,
        rr_ms + (next_rr_ms - rr_ms) * (grid.elapsed - knots.elapsed) / next_samples AS rr_ms
    FROM grid ASOF JOIN knots ON grid.record_id = knots.record_id AND grid.elapsed >= knots.elapsed
)
SELECT *, rr_ms - avg(rr_ms) OVER (PARTITION BY record_id) AS centered_ms FROM points
