, r AS (SELECT avg(CASE WHEN delivery_on_time = 0 THEN is_complaint END) AS complaint_rate_late,
              avg(CASE WHEN delivery_on_time = 1 THEN is_complaint END) AS complaint_rate_on_time FROM period_orders)
SELECT complaint_rate_late, complaint_rate_on_time, complaint_rate_late / nullif(complaint_rate_on_time, 0) AS lift FROM r
