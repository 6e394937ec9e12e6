, eod_loads AS (
    SELECT company, feed, trailer_id, load_key, min(run_date) AS rd, min(run_time) AS rt,
        list(file_name ORDER BY chunk_index, file_name) AS names
    FROM audited WHERE load_class = 'EOD'
    GROUP BY company, feed, trailer_id, load_key
)
SELECT company, feed, trailer_id, list(names ORDER BY rd, rt, load_key) AS eod_files
FROM eod_loads GROUP BY company, feed, trailer_id
