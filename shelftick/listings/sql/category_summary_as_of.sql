-- uses: valid_products
WITH shown AS (
    SELECT DISTINCT ON (sunday, item_id) *
    FROM generate_series(DATE '2025-07-27', DATE '2025-11-02', INTERVAL 7 DAY) AS sundays (sunday)
    JOIN valid_products ON partition_date <= sunday
    ORDER BY sunday, item_id, collected_at DESC, record_id DESC
)
SELECT sunday::DATE AS as_of_date, category, count(*) AS product_count, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT seller) AS unique_sellers,
       max(collected_at) AS last_updated
FROM shown
GROUP BY ALL
