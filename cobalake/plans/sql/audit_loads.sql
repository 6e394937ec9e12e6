SELECT path, company, feed, file_name AS tab_file, trailer_id, chunk_flag, chunk_index, size_bytes AS file_size,
    total_size, size_diff_pct, partial AS partial_load, include_flag, duplicate AS duplicate_flag, load_class
FROM audited
