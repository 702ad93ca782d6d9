-- uses: derive_limb_leads
WITH gaps AS (
    SELECT record_id, lead_name, mv - CASE lead_name
        WHEN 'III' THEN lead_iii WHEN 'aVR' THEN lead_avr WHEN 'aVL' THEN lead_avl WHEN 'aVF' THEN lead_avf
    END AS gap
    FROM finite_samples JOIN derive_limb_leads USING (record_id, sample_idx)
)
SELECT record_id, lead_name, count(*) AS n_compared, sqrt(avg(gap * gap)) AS rms_diff_mv, max(abs(gap)) AS max_diff_mv
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
