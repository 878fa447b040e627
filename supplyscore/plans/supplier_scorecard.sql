SELECT a.seller_id, p.state, a.order_items, a.revenue, a.abc_class, a.supplier_otd, a.avg_processing_days,
       a.supplier_complaint_rate, a.otd_status
FROM period_abc a LEFT JOIN seller_places p ON p.seller_id = a.seller_id
WHERE a.seller_id IS NOT NULL AND a.order_items >= 20
ORDER BY a.revenue DESC NULLS LAST, a.seller_id
