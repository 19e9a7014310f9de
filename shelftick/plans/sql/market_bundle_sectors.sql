-- uses: ingest_stock_quotes
WITH quotes AS (
    SELECT * FROM ingest_stock_quotes
    WHERE symbol IN (SELECT symbol FROM tracked_symbols)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY collected_at DESC, fetch_id DESC) = 1
)
SELECT sector, list(symbol ORDER BY symbol) AS companies, count(*) AS company_count,
       avg(day_change_percent) AS avg_change,
       TRY_CAST(coalesce(sum(market_cap), 0) AS BIGINT) AS total_market_cap
FROM quotes
WHERE length(sector) > 0
GROUP BY sector
