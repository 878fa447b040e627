SELECT count(*) AS orders, avg(is_canceled) AS cancellation_rate, avg(delivery_on_time) AS customer_otd,
       count(*) FILTER (WHERE delivery_on_time = 0) AS late_orders, avg(lead_time_days) AS avg_lead_time,
       avg(CASE WHEN delivery_on_time = 0 THEN days_late END) AS avg_days_late, avg(is_complaint) AS complaint_rate,
       avg(CASE WHEN delivery_on_time = 0 THEN is_complaint END) AS complaint_rate_late,
       avg(CASE WHEN delivery_on_time = 1 THEN is_complaint END) AS complaint_rate_on_time
FROM period_orders
