, spine AS (
    SELECT strftime(m, '%Y-%m') AS year_month, CAST(m AS DATE) AS month_start
    FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2018-09-01', INTERVAL 1 MONTH) t(m)
),
mo AS (SELECT strftime(purchase_date, '%Y-%m') AS year_month, avg(delivery_on_time) AS customer_otd FROM period_orders GROUP BY 1),
mi AS (SELECT strftime(purchase_date, '%Y-%m') AS year_month, avg(handover_on_time) AS supplier_otd FROM period_items GROUP BY 1)
SELECT s.year_month, mo.customer_otd, mi.supplier_otd, 0.92::DOUBLE AS target
FROM spine s LEFT JOIN mo USING (year_month) LEFT JOIN mi USING (year_month) ORDER BY s.year_month
