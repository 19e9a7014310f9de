-- The parsed fetches as raw quotes that were loaded at the end of their day.
-- uses: ingest_stock_quotes
SELECT fetch_id AS quote_id, *, (partition_date + 1)::TIMESTAMP AS created_at
FROM ingest_stock_quotes
