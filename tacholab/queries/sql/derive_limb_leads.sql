-- uses: finite_samples
SELECT record_id, sample_idx, one.mv AS lead_i, two.mv AS lead_ii, lead_ii - lead_i AS lead_iii,
    -(lead_i + lead_ii) / 2 AS lead_avr, lead_i - lead_ii / 2 AS lead_avl, lead_ii - lead_i / 2 AS lead_avf
FROM finite_samples one JOIN finite_samples two USING (record_id, sample_idx)
WHERE one.lead_name = 'I' AND two.lead_name = 'II'
