SELECT path, load_key, size_bytes AS file_size, total_size FROM totals
