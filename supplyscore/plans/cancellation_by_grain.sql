SELECT 'order' AS grain, count(*) AS rows, count(*) FILTER (WHERE is_canceled = 1) AS canceled,
       CAST(count(*) FILTER (WHERE is_canceled = 1) AS DOUBLE) / nullif(count(*), 0) AS rate FROM fact_orders
UNION ALL
SELECT 'item', count(*), count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')),
       CAST(count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS DOUBLE) / nullif(count(*), 0) FROM fact_order_items
