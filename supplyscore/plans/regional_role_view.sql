, allowed AS (SELECT customer_id FROM clean_customers WHERE state = 'PQ'),
o AS (SELECT count(*) AS orders, avg(delivery_on_time) AS customer_otd, avg(is_complaint) AS complaint_rate
      FROM period_orders WHERE customer_id IN (SELECT customer_id FROM allowed)),
i AS (SELECT sum(price_brl) AS revenue, avg(handover_on_time) AS supplier_otd
      FROM period_items WHERE customer_id IN (SELECT customer_id FROM allowed))
SELECT o.orders, i.revenue, o.customer_otd, i.supplier_otd, o.complaint_rate FROM o, i
