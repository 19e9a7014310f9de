-- uses: ingest_listings, ingest_stock_quotes
SELECT 'raw_products' AS table_name, partition_date, count(*) AS row_count, avg(price) AS avg_price,
       NULL::DOUBLE AS avg_change_percent
FROM ingest_listings
GROUP BY partition_date
UNION ALL
SELECT 'raw_stock_data', partition_date, count(*), avg(current_price), avg(day_change_percent)
FROM ingest_stock_quotes
GROUP BY partition_date
