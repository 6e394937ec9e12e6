WITH files AS (
    SELECT DISTINCT file_name FROM feed_lines WHERE suffix(file_name, '.csv')
),
valid AS (
    SELECT data_file, cycle_date, written_at FROM cycle_controls
    WHERE regexp_full_match(coalesce(cycle_date, ''), '[0-9]{8}') AND try_strptime(cycle_date, '%Y%m%d') IS NOT NULL
),
best AS (
    SELECT data_file, arg_max(cycle_date, (written_at, cycle_date)) AS cycle_date FROM valid GROUP BY data_file
)
SELECT f.file_name,
    coalesce(b.cycle_date, nullif(regexp_extract(f.file_name, '([0-9]{8})', 1), '')) AS cycle_date,
    CASE WHEN b.cycle_date IS NOT NULL THEN 'control'
         WHEN regexp_extract(f.file_name, '([0-9]{8})', 1) <> '' THEN 'name' END AS source
FROM files f LEFT JOIN best b ON b.data_file = f.file_name
