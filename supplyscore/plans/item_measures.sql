SELECT count(*) AS order_items, sum(price_brl) AS revenue, sum(freight_brl) AS freight,
       count(DISTINCT seller_id) + CASE WHEN count(*) FILTER (WHERE seller_id IS NULL) > 0 THEN 1 ELSE 0 END AS active_suppliers,
       CAST(sum(price_brl) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       CAST(sum(freight_brl) AS DOUBLE) / nullif(coalesce(sum(price_brl), 0) + sum(freight_brl), 0) AS freight_share,
       avg(handover_on_time) AS supplier_otd, count(*) FILTER (WHERE handover_on_time = 0) AS late_handovers,
       avg(seller_processing_days) AS avg_processing_days, avg(is_complaint) AS supplier_complaint_rate
FROM period_items
