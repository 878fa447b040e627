, chosen AS (SELECT seller_id FROM period_members WHERE seller_id IS NOT NULL ORDER BY order_items DESC, seller_id LIMIT 1),
m AS (SELECT strftime(i.purchase_date, '%Y-%m') AS year_month, count(*) AS order_items, avg(i.handover_on_time) AS supplier_otd,
             count(*) FILTER (WHERE i.handover_on_time = 0) AS late_handovers, avg(i.seller_processing_days) AS avg_processing_days
      FROM period_items i JOIN chosen c ON c.seller_id = i.seller_id GROUP BY 1)
SELECT year_month, order_items, supplier_otd, late_handovers, avg_processing_days,
       coalesce(supplier_otd = min(supplier_otd) OVER (), false) AS is_worst,
       order_items = max(order_items) OVER () AS is_busiest
FROM m ORDER BY year_month
