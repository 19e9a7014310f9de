WITH keys AS (
    SELECT 'raw_products' AS table_name, item_id AS key_text, partition_date,
           collected_at AS key_time
    FROM raw_products
    UNION ALL SELECT 'raw_stock_data', symbol, partition_date, collected_at FROM raw_stock_data
    UNION ALL SELECT 'quality_log', source, partition_date, generated_at FROM quality_log
)
SELECT *, count(*) AS row_count
FROM keys
WHERE key_text IS NOT NULL AND key_time IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
