, l AS (
    SELECT seller_id, late_handovers,
           sum(late_handovers) OVER (ORDER BY late_handovers DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_late,
           sum(late_handovers) OVER () AS total_late
    FROM period_members WHERE late_handovers > 0
)
SELECT CAST(row_number() OVER (ORDER BY late_handovers DESC, seller_id ASC NULLS LAST) AS INTEGER) AS position, seller_id, late_handovers,
       CAST(cum_late AS DOUBLE) / total_late AS cumulative_share
FROM l ORDER BY position LIMIT 50
