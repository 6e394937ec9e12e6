, cycles AS (
    SELECT cycle_date, count(*) AS n FROM drafts WHERE cycle_date IS NOT NULL GROUP BY cycle_date
)
SELECT substr(cycle_date, 1, 6) AS "month", max(cycle_date) AS cycle_date, arg_max(n, cycle_date) AS "rows"
FROM cycles GROUP BY substr(cycle_date, 1, 6)
