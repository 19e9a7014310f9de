-- uses: field_values
SELECT DISTINCT
       CASE source WHEN 'product_data' THEN 'raw_products' ELSE 'raw_stock_data' END AS table_name,
       row_id, field AS column_name, partition_date
FROM field_values
WHERE value IS NULL
  AND field IN ('item_id', 'title', 'price', 'symbol', 'current_price', 'collected_at')
