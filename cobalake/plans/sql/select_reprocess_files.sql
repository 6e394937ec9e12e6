SELECT a.path, regexp_replace(a.file_name, '\.tab$', '.bin') AS reprocess_file
FROM audited a JOIN scan_roots r USING (root_id)
WHERE a.load_class = 'EOD' AND list_contains(r.reprocess_types, a.trailer_id)
