, c AS (SELECT abc_class, count(*) AS sellers, sum(revenue) AS revenue FROM period_abc WHERE abc_class IS NOT NULL GROUP BY abc_class)
SELECT abc_class, sellers, revenue, CAST(sellers AS DOUBLE) / sum(sellers) OVER () AS seller_share,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share
FROM c ORDER BY abc_class
