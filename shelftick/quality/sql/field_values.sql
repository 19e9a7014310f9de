-- Every checked field of every raw row as text, with the place at which its issues are reported.
SELECT 'product_data' AS source, record_id AS row_id, partition_date, created_at,
       unnest(range(8)) AS field_no,
       unnest(['item_id', 'title', 'price', 'currency', 'category', 'seller', 'location',
               'collected_at']) AS field,
       unnest([item_id, title, price::VARCHAR, currency, category, seller, location,
               collected_at::VARCHAR]) AS value
FROM raw_products
UNION ALL
SELECT 'stock_data', quote_id, partition_date, created_at,
       unnest(range(7)),
       unnest(['symbol', 'current_price', 'currency', 'day_change_percent', 'volume', 'market_cap',
               'collected_at']),
       unnest([symbol, current_price::VARCHAR, currency, day_change_percent::VARCHAR,
               volume::VARCHAR, market_cap::VARCHAR, collected_at::VARCHAR])
FROM raw_stock_data
