, spine AS (
    SELECT strftime(m, '%Y-%m') AS year_month, CAST(m AS DATE) AS month_start
    FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2018-09-01', INTERVAL 1 MONTH) t(m)
),
m AS (SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_start, sum(price_brl) AS revenue FROM fact_order_items GROUP BY 1)
SELECT s.year_month, cur.revenue, prev.revenue AS revenue_py,
       CASE WHEN prev.revenue IS NULL OR prev.revenue = 0 THEN NULL
            ELSE CAST(coalesce(cur.revenue, 0) - prev.revenue AS DOUBLE) / CAST(prev.revenue AS DOUBLE) END AS revenue_yoy
FROM spine s LEFT JOIN m cur ON cur.month_start = s.month_start
LEFT JOIN m prev ON prev.month_start = CAST(s.month_start - INTERVAL 12 MONTH AS DATE)
ORDER BY s.year_month
