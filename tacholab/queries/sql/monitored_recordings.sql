-- The beat-only recordings with a usable sampling rate.
SELECT record_id, fs_hz FROM ecg_records WHERE record_kind = 'beats' AND isfinite(fs_hz) AND fs_hz > 0
