-- uses: valid_products
WITH kept AS (
    SELECT DISTINCT ON (partition_date, item_id) *
    FROM valid_products
    ORDER BY partition_date, item_id, collected_at DESC, record_id DESC
),
smoothed AS (
    SELECT *, avg(price) OVER (PARTITION BY category ORDER BY partition_date
                               RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS week_mean
    FROM kept
)
SELECT category, partition_date, count(*) AS listings, avg(price) AS avg_price,
       median(price::DOUBLE) AS median_price, max(week_mean) AS avg_price_7d
FROM smoothed
GROUP BY category, partition_date
