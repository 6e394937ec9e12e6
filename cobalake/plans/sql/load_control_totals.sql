SELECT
    CASE grouping(company, feed, trailer_id) WHEN 0 THEN 'series' WHEN 1 THEN 'feed' ELSE 'all' END AS level,
    company, feed, trailer_id,
    count(*) AS input_files,
    count(*) FILTER (WHERE load_class = 'EOD') AS eod_files,
    count(*) FILTER (WHERE load_class = 'Duplicate') AS duplicate_files,
    count(*) FILTER (WHERE load_class = 'Partial') AS partial_files
FROM audited
GROUP BY GROUPING SETS ((company, feed, trailer_id), (company, feed), ())
