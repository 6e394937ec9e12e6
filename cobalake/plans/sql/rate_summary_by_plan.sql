WITH rd AS (
    SELECT CASE WHEN length(line) >= 74 THEN line ELSE rpad(line, 74, ' ') END AS t
    FROM feed_lines
    WHERE starts_with(file_name, 'OKM_RATETBL_') AND substr(line, 1, 2) = 'RD'
),
cut AS (
    SELECT substr(t, 3, 6) AS PLAN_CODE,
        CASE WHEN regexp_full_match(substr(t, 27, 8), '[0-9]+') THEN CAST(substr(t, 27, 8) AS BIGINT) END AS EFF_DATE,
        CASE WHEN regexp_full_match(substr(t, 18, 9), '[0-9]+')
             THEN CAST(CAST(CAST(substr(t, 18, 9) AS BIGINT) AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(9, 4)) END AS RATE
    FROM rd
)
SELECT PLAN_CODE, EFF_DATE, count(*) AS lines, min(RATE) AS min_rate, max(RATE) AS max_rate,
    count(*) FILTER (WHERE RATE IS NULL) AS null_rates
FROM cut GROUP BY PLAN_CODE, EFF_DATE
