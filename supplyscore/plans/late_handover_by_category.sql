SELECT p.category, count(*) AS order_items, count(*) FILTER (WHERE i.handover_on_time = 0) AS late_handovers,
       CAST(count(*) FILTER (WHERE i.handover_on_time = 0) AS DOUBLE) / nullif(count(i.handover_on_time), 0) AS late_rate,
       CAST(count(*) FILTER (WHERE i.handover_on_time = 0) AS DOUBLE)
           / nullif(sum(count(*) FILTER (WHERE i.handover_on_time = 0)) OVER (), 0) AS share
FROM period_items i LEFT JOIN clean_products p ON p.product_id = i.product_id
GROUP BY p.category ORDER BY late_handovers DESC, p.category NULLS FIRST
