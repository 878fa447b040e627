, order_categories AS (
    SELECT DISTINCT i.order_id, p.category FROM order_items i LEFT JOIN clean_products p USING (product_id)
), reviews AS (
    SELECT order_id, try_cast(review_score AS INTEGER) <= 2 AS complaint,
           list_distinct(regexp_extract_all(lower(concat_ws(chr(10), review_comment_title, review_comment_message)), '[\p{L}\p{M}]+')) AS words
    FROM order_reviews WHERE regexp_full_match(review_score, '[+-]?[0-9]+') AND try_cast(review_score AS INTEGER) IS NOT NULL
), placed AS (
    SELECT category, complaint, words FROM reviews LEFT JOIN order_categories USING (order_id) WHERE len(words) > 0
), totals AS (
    SELECT category, count(*) FILTER (complaint) AS bad, count(*) FILTER (NOT complaint) AS good FROM placed GROUP BY category
), counted AS (
    SELECT category, word, count(*) FILTER (complaint) AS complaints, count(*) FILTER (NOT complaint) AS others
    FROM (SELECT category, complaint, unnest(words) AS word FROM placed) GROUP BY category, word
)
SELECT c.category, word, complaints, others, (complaints / nullif(bad, 0)) / nullif(others / nullif(good, 0), 0) AS lift
FROM counted c JOIN totals t ON c.category IS NOT DISTINCT FROM t.category
