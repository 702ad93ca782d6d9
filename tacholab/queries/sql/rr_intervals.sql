-- uses: timed_intervals
SELECT record_id, rr_index, r_sample, rr_ms, is_valid FROM timed_intervals
