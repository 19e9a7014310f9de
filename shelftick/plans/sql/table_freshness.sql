WITH loads AS (
    SELECT 'raw_products' AS table_name, max(created_at) AS last_update FROM raw_products
    UNION ALL SELECT 'raw_stock_data', max(created_at) FROM raw_stock_data
    UNION ALL SELECT 'scraped_products', max(created_at) FROM scraped_products
    UNION ALL SELECT 'quality_log', max(created_at) FROM quality_log
),
aged AS (
    SELECT *, epoch_us(TIMESTAMP '2025-10-31') - epoch_us(last_update) AS micros
    FROM loads
    WHERE last_update IS NOT NULL
)
SELECT table_name, last_update,
       (sign(micros) * ((abs(micros) + 18000000) // 36000000) * 0.01)::DECIMAL(12, 2) AS hours_ago,
       micros < 86400000000 AS is_fresh, 'healthy' AS status
FROM aged
