SELECT cycle_date, count(*) AS "rows" FROM drafts WHERE cycle_date IS NOT NULL GROUP BY cycle_date
