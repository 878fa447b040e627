SELECT seller_id, abc_class AS abc_segment,
       CASE otd_status WHEN 1 THEN 'Green' WHEN 2 THEN 'Amber' WHEN 3 THEN 'Red' END AS otd_segment
FROM period_abc WHERE seller_id IS NOT NULL
