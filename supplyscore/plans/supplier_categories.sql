, chosen AS (SELECT seller_id FROM period_members WHERE seller_id IS NOT NULL ORDER BY order_items DESC, seller_id LIMIT 1)
SELECT p.category, count(*) AS order_items, avg(i.handover_on_time) AS supplier_otd
FROM period_items i JOIN chosen c ON c.seller_id = i.seller_id LEFT JOIN clean_products p ON p.product_id = i.product_id
GROUP BY p.category ORDER BY order_items DESC, p.category NULLS FIRST
