-- The distinct samples, with null in place of NaN and infinite values.
SELECT DISTINCT record_id, lead_name, sample_idx, if(isfinite(mv), mv, NULL) AS mv FROM ecg_samples
