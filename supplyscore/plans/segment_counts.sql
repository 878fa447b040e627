SELECT abc_class, otd_status, count(*) AS sellers, count(*) FILTER (WHERE order_items >= 20) AS relevant_sellers
FROM period_abc WHERE seller_id IS NOT NULL AND order_items > 0
GROUP BY abc_class, otd_status ORDER BY abc_class NULLS FIRST, otd_status NULLS FIRST
