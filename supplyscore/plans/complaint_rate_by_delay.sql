, banded AS (
    SELECT CASE WHEN days_late <= -1 THEN 'early'
                WHEN days_late = 0 THEN 'on the day'
                WHEN days_late BETWEEN 1 AND 3 THEN '1-3 days late'
                WHEN days_late BETWEEN 4 AND 7 THEN '4-7 days late'
                WHEN days_late BETWEEN 8 AND 14 THEN '8-14 days late'
                WHEN days_late >= 15 THEN '15+ days late' END AS delay_band,
           is_complaint
    FROM period_orders
)
SELECT delay_band, count(*) AS orders, count(is_complaint) AS reviewed_orders, avg(is_complaint) AS complaint_rate
FROM banded GROUP BY delay_band
ORDER BY CASE delay_band WHEN 'early' THEN 0 WHEN 'on the day' THEN 1 WHEN '1-3 days late' THEN 2
              WHEN '4-7 days late' THEN 3 WHEN '8-14 days late' THEN 4 WHEN '15+ days late' THEN 5 END NULLS LAST
