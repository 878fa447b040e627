, periods AS (
    SELECT * FROM (VALUES ('2017', DATE '2017-01-01', DATE '2017-12-31', 0), ('2018 Jan-Aug', DATE '2018-01-01', DATE '2018-08-31', 1),
                          ('2017 Jan-Aug', DATE '2017-01-01', DATE '2017-08-31', 2)) v(period, d0, d1, pos)
),
po AS (SELECT p.period, count(*) AS orders, avg(o.delivery_on_time) AS customer_otd
       FROM periods p JOIN fact_orders o ON o.purchase_date BETWEEN p.d0 AND p.d1 GROUP BY p.period),
pi AS (SELECT p.period, sum(i.price_brl) AS revenue, avg(i.handover_on_time) AS supplier_otd
       FROM periods p JOIN fact_order_items i ON i.purchase_date BETWEEN p.d0 AND p.d1 GROUP BY p.period)
SELECT p.period, coalesce(po.orders, 0) AS orders, pi.revenue, po.customer_otd, pi.supplier_otd
FROM periods p LEFT JOIN po USING (period) LEFT JOIN pi USING (period) ORDER BY p.pos
