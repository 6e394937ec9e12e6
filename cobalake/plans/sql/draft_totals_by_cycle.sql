SELECT cycle_date, DRAFT_STATUS, count(*) AS drafts, CAST(sum(DRAFT_AMT) AS DECIMAL(20, 2)) AS total_amount
FROM drafts GROUP BY cycle_date, DRAFT_STATUS
