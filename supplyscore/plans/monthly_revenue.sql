, spine AS (
    SELECT strftime(m, '%Y-%m') AS year_month, CAST(m AS DATE) AS month_start
    FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2018-09-01', INTERVAL 1 MONTH) t(m)
),
mi AS (SELECT strftime(purchase_date, '%Y-%m') AS year_month, sum(price_brl) AS revenue FROM period_items GROUP BY 1),
mo AS (SELECT strftime(purchase_date, '%Y-%m') AS year_month, count(*) AS orders FROM period_orders GROUP BY 1)
SELECT s.year_month, mi.revenue, coalesce(mo.orders, 0) AS orders
FROM spine s LEFT JOIN mi USING (year_month) LEFT JOIN mo USING (year_month) ORDER BY s.year_month
