WITH f AS (
    SELECT regexp_extract(file_name, '^([^_]*)_([^_]*)_', 2) AS feed,
        nullif(regexp_extract(file_name, '^[^_]*_[^_]*_([0-9]{8})', 1), '') AS cycle_date,
        file_name, landed_at
    FROM extract_files
),
g AS (
    SELECT feed, cycle_date, count(DISTINCT file_name) AS files, count(*) AS copies,
        min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM f GROUP BY feed, cycle_date
)
SELECT g.*, coalesce(g.last_landed > (
    SELECT min(h.first_landed) FROM g h WHERE h.feed = g.feed AND h.cycle_date > g.cycle_date), false) AS late
FROM g
