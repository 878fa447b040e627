SELECT seller_id, supplier_otd, supplier_complaint_rate, revenue,
       CASE WHEN supplier_otd IS NULL OR supplier_complaint_rate IS NULL THEN NULL
            WHEN supplier_otd < 0.90 AND supplier_complaint_rate > 0.12 THEN 'critical'
            WHEN supplier_otd < 0.90 THEN 'late'
            WHEN supplier_complaint_rate > 0.12 THEN 'complaints'
            ELSE 'ok' END AS quadrant
FROM period_abc WHERE seller_id IS NOT NULL AND order_items >= 20
