SELECT load_key, company, feed, trailer_id, total_size, base_size, size_diff_pct, partial FROM verdicts
