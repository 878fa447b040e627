, spine AS (
    SELECT strftime(m, '%Y-%m') AS year_month, CAST(m AS DATE) AS month_start
    FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2018-09-01', INTERVAL 1 MONTH) t(m)
),
m AS (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_start, count(*) FILTER (WHERE delivery_on_time = 1) AS on_time, count(delivery_on_time) AS known
      FROM fact_orders WHERE purchase_date IS NOT NULL GROUP BY 1)
SELECT s.year_month, coalesce(sum(m.on_time), 0) AS on_time_3m, coalesce(sum(m.known), 0) AS known_3m,
       CAST(sum(m.on_time) AS DOUBLE) / nullif(sum(m.known), 0) AS customer_otd_3m
FROM spine s LEFT JOIN m ON m.month_start BETWEEN CAST(s.month_start - INTERVAL 2 MONTH AS DATE) AND s.month_start
GROUP BY s.year_month ORDER BY s.year_month
