, chosen AS (SELECT seller_id FROM period_members WHERE seller_id IS NOT NULL ORDER BY order_items DESC, seller_id LIMIT 1)
SELECT c.seller_id, p.city, p.state, count(i.seller_id) AS order_items, sum(i.price_brl) AS revenue, avg(i.handover_on_time) AS supplier_otd,
       count(*) FILTER (WHERE i.handover_on_time = 0) AS late_handovers, avg(i.seller_processing_days) AS avg_processing_days,
       avg(i.is_complaint) AS supplier_complaint_rate
FROM chosen c LEFT JOIN period_items i ON i.seller_id = c.seller_id LEFT JOIN seller_places p ON p.seller_id = c.seller_id
GROUP BY c.seller_id, p.city, p.state
