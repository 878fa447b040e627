SELECT c.state, count(*) AS orders, avg(o.delivery_on_time) AS customer_otd
FROM period_orders o LEFT JOIN clean_customers c ON c.customer_id = o.customer_id
GROUP BY c.state HAVING count(*) >= 500
ORDER BY customer_otd ASC NULLS LAST, c.state NULLS LAST
