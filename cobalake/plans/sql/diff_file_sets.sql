WITH l AS (
    SELECT DISTINCT regexp_extract(path, '[^/]*$') AS base_name FROM landed_files WHERE starts_with(path, 'landing/')
),
r AS (
    SELECT DISTINCT regexp_extract(path, '[^/]*$') AS base_name FROM landed_files WHERE starts_with(path, 'archive/')
)
SELECT base_name, 'left' AS side FROM (SELECT base_name FROM l EXCEPT SELECT base_name FROM r)
UNION ALL
SELECT base_name, 'right' AS side FROM (SELECT base_name FROM r EXCEPT SELECT base_name FROM l)
