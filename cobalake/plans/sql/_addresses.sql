-- Address change lines parsed in copybook field order, with their files' cycle dates.
WITH stamps AS (
    SELECT f.file_name,
        coalesce(b.cycle_date, nullif(regexp_extract(f.file_name, '([0-9]{8})', 1), '')) AS cycle_date
    FROM (SELECT DISTINCT file_name FROM feed_lines WHERE starts_with(file_name, 'VNT_ADDRCHG_')) f
    LEFT JOIN (
        SELECT data_file, arg_max(cycle_date, (written_at, cycle_date)) AS cycle_date FROM cycle_controls
        WHERE regexp_full_match(coalesce(cycle_date, ''), '[0-9]{8}') AND try_strptime(cycle_date, '%Y%m%d') IS NOT NULL
        GROUP BY data_file) b ON b.data_file = f.file_name
),
raw AS (
    SELECT line_id, file_name, regexp_extract_all(',' || line, ',(\s*"(?:[^"]|"")*"\s*|[^,]*)', 1) AS f
    FROM feed_lines WHERE starts_with(file_name, 'VNT_ADDRCHG_') AND line <> ''
),
fields AS (
    SELECT line_id, file_name,
        list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '\s*"(.*)"\s*') THEN replace(regexp_extract(x, '^\s*"(.*)"\s*$', 1), '""', '"')
                                         WHEN x = '' THEN NULL ELSE x END) AS v
    FROM raw
),
addresses AS (
    SELECT line_id, file_name, s.cycle_date,
        CASE WHEN regexp_full_match(v[1], '[+-]?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS CHG_ID,
        v[2] AS POLICY_NO, v[3] AS ADDR_LINE, v[4] AS CITY, v[5] AS STATE, v[6] AS ZIP,
        CASE WHEN regexp_full_match(v[7], '[+-]?[0-9]+') THEN TRY_CAST(v[7] AS BIGINT) END AS CHG_DATE
    FROM fields JOIN stamps s USING (file_name)
)
