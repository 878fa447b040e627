SELECT p.category, count(*) AS order_items, sum(i.price_brl) AS revenue, avg(i.handover_on_time) AS supplier_otd,
       avg(i.is_complaint) AS supplier_complaint_rate
FROM period_items i LEFT JOIN clean_products p ON p.product_id = i.product_id
GROUP BY p.category ORDER BY order_items DESC, p.category NULLS FIRST
