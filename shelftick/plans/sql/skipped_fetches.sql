-- uses: readable_fetches, ingest_stock_quotes
SELECT DISTINCT fetch_id, symbol,
       CASE WHEN fetch_id IN (SELECT fetch_id FROM readable_fetches) THEN 'no_bars'
            ELSE 'malformed_info' END AS reason,
       partition_date
FROM company_info
WHERE fetch_id NOT IN (SELECT fetch_id FROM ingest_stock_quotes)
