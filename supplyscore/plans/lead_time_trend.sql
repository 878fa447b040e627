, spine AS (
    SELECT strftime(m, '%Y-%m') AS year_month, CAST(m AS DATE) AS month_start
    FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2018-09-01', INTERVAL 1 MONTH) t(m)
),
m AS (SELECT strftime(purchase_date, '%Y-%m') AS year_month, avg(lead_time_days) AS avg_lead_time,
             avg(CASE WHEN delivery_on_time = 0 THEN days_late END) AS avg_days_late, avg(delivery_on_time) AS customer_otd, count(*) AS orders
      FROM period_orders GROUP BY 1)
SELECT s.year_month, m.avg_lead_time, m.avg_days_late, m.customer_otd, coalesce(m.orders, 0) AS orders
FROM spine s LEFT JOIN m USING (year_month) ORDER BY s.year_month
