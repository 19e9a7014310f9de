-- The size and score of each source's batch of each day.
-- uses: valid_products, valid_quotes
WITH marked AS (
    SELECT 'product_data' AS source, partition_date, 'any' AS kind FROM raw_products
    UNION ALL SELECT 'product_data', partition_date, 'valid' FROM valid_products
    UNION ALL SELECT 'stock_data', partition_date, 'any' FROM raw_stock_data
    UNION ALL SELECT 'stock_data', partition_date, 'valid' FROM valid_quotes
)
SELECT source, partition_date,
       count(*) FILTER (kind = 'any') AS total_records,
       count(*) FILTER (kind = 'valid') AS valid_records,
       ((20000 * valid_records + total_records) // (2 * total_records) * 0.01)::DECIMAL(5, 2)
           AS quality_score
FROM marked
GROUP BY source, partition_date
