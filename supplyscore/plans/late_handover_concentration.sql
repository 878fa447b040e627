, a AS (
    SELECT seller_id, late_handovers, row_number() OVER (ORDER BY late_handovers DESC, seller_id ASC NULLS LAST) AS pos,
           count(*) OVER () AS n
    FROM period_members WHERE order_items > 0
)
SELECT count(*) AS active_sellers, CAST(ceil(count(*) * 0.10) AS BIGINT) AS top_k,
       coalesce(sum(CASE WHEN pos <= ceil(n * 0.10) THEN late_handovers END), 0) AS late_top,
       coalesce(sum(late_handovers), 0) AS late_total,
       CAST(sum(CASE WHEN pos <= ceil(n * 0.10) THEN late_handovers END) AS DOUBLE) / nullif(sum(late_handovers), 0) AS share
FROM a
