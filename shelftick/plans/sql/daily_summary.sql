-- uses: valid_products, valid_quotes, batch_scores
WITH facts AS (
    SELECT partition_date, price FROM valid_products
    UNION ALL BY NAME
    SELECT partition_date, current_price, day_change_percent FROM valid_quotes
    UNION ALL BY NAME
    SELECT partition_date, source, 100 * valid_records / total_records AS score FROM batch_scores
)
SELECT partition_date,
       count(price) AS products_collected,
       coalesce(avg(price), 0) AS avg_product_price,
       coalesce(min(price), 0)::DECIMAL(10, 2) AS min_product_price,
       coalesce(max(price), 0)::DECIMAL(10, 2) AS max_product_price,
       count(current_price) AS stocks_collected,
       coalesce(avg(current_price), 0) AS avg_stock_price,
       coalesce(avg(day_change_percent), 0) AS avg_stock_change_percent,
       count(*) FILTER (day_change_percent > 0) AS positive_stock_movers,
       count(*) FILTER (day_change_percent < 0) AS negative_stock_movers,
       coalesce(max(score) FILTER (source = 'product_data'), 0) AS product_quality_score,
       coalesce(max(score) FILTER (source = 'stock_data'), 0) AS stock_quality_score,
       (product_quality_score + stock_quality_score) / 2 AS overall_quality
FROM facts
GROUP BY partition_date
