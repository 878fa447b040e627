, cur AS (SELECT sum(price_brl) AS revenue, avg(handover_on_time) AS supplier_otd FROM period_items),
py AS (SELECT sum(price_brl) AS revenue_py FROM fact_order_items WHERE purchase_date BETWEEN DATE '2016-01-01' AND DATE '2017-08-31'),
o AS (SELECT count(*) AS orders, avg(delivery_on_time) AS customer_otd, avg(is_complaint) AS complaint_rate FROM period_orders)
SELECT cur.revenue, o.orders, o.customer_otd, cur.supplier_otd, o.complaint_rate, py.revenue_py,
       CASE WHEN py.revenue_py IS NULL OR py.revenue_py = 0 THEN NULL
            ELSE CAST(coalesce(cur.revenue, 0) - py.revenue_py AS DOUBLE) / CAST(py.revenue_py AS DOUBLE) END AS revenue_yoy
FROM cur, py, o
