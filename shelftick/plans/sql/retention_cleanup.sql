-- uses: daily_summary, price_history
WITH stored AS (
    SELECT 'raw_products' AS table_name, partition_date AS day FROM raw_products
    UNION ALL SELECT 'raw_stock_data', partition_date FROM raw_stock_data
    UNION ALL SELECT 'data_quality_metrics', partition_date FROM quality_log
    UNION ALL SELECT 'daily_summaries', partition_date FROM daily_summary
    UNION ALL SELECT 'price_history', partition_date FROM price_history
    UNION ALL SELECT unnest(['raw_products', 'raw_stock_data', 'data_quality_metrics',
                             'daily_summaries', 'price_history']), NULL
)
SELECT table_name, count(day) AS rows_before,
       count(*) FILTER (day < DATE '2025-10-01') AS rows_deleted,
       count(*) FILTER (day >= DATE '2025-10-01') AS rows_kept,
       min(day) FILTER (day >= DATE '2025-10-01') AS oldest_kept
FROM stored
GROUP BY table_name
