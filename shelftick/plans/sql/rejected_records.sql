-- uses: all_issues
WITH reasons AS (
    SELECT source, row_id, list_sort(list(DISTINCT field || ':' || rule)) AS reasons
    FROM all_issues
    WHERE severity IN ('critical', 'error')
    GROUP BY source, row_id
),
received AS (
    SELECT 'product_data' AS source, record_id AS row_id, partition_date, item_id AS entity
    FROM raw_products
    UNION ALL
    SELECT 'stock_data', quote_id, partition_date, symbol FROM raw_stock_data
)
SELECT * FROM received JOIN reasons USING (source, row_id)
