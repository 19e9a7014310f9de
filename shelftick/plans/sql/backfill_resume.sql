WITH loaded AS (
    SELECT 'raw_products' AS table_name, partition_date, price, NULL AS change FROM raw_products
    UNION ALL
    SELECT 'raw_stock_data', partition_date, current_price, day_change_percent FROM raw_stock_data
)
SELECT table_name, partition_date,
       CASE WHEN partition_date <= DATE '2025-09-15' THEN 1 ELSE 2 END AS run_no,
       count(*) AS row_count, avg(price) AS avg_price, avg(change) AS avg_change_percent
FROM loaded
GROUP BY table_name, partition_date
