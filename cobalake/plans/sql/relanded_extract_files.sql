SELECT file_name, count(*) AS copies, count(DISTINCT content) = 1 AS same_content,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM extract_files GROUP BY file_name HAVING count(*) > 1
