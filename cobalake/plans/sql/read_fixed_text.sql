WITH rd AS (
    SELECT line_id, file_name, line_no,
        CASE WHEN length(line) >= 74 THEN line ELSE rpad(line, 74, ' ') END AS t
    FROM feed_lines
    WHERE starts_with(file_name, 'OKM_RATETBL_') AND substr(line, 1, 2) = 'RD'
)
SELECT line_id, file_name, line_no,
    substr(t, 3, 6) AS PLAN_CODE,
    CASE WHEN regexp_full_match(substr(t, 9, 3), '[0-9]+') THEN CAST(substr(t, 9, 3) AS BIGINT) END AS ISSUE_AGE,
    substr(t, 12, 1) AS GENDER,
    substr(t, 13, 2) AS RISK_CLASS,
    CASE WHEN regexp_full_match(substr(t, 15, 3), '[0-9]+') THEN CAST(substr(t, 15, 3) AS BIGINT) END AS DURATION,
    CASE WHEN regexp_full_match(substr(t, 18, 9), '[0-9]+')
         THEN CAST(CAST(substr(t, 18, 9) AS BIGINT) AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) END AS RATE,
    CASE WHEN regexp_full_match(substr(t, 27, 8), '[0-9]+') THEN CAST(substr(t, 27, 8) AS BIGINT) END AS EFF_DATE,
    substr(t, 35, 40) AS RATE_DESC
FROM rd
