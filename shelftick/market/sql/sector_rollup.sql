WITH latest AS (
    SELECT DISTINCT ON (symbol) *
    FROM raw_stock_data
    WHERE regexp_matches(symbol, '[^\t-\r\x{85}\p{Z}]')
    ORDER BY symbol, collected_at DESC NULLS LAST, quote_id DESC
)
SELECT sector, list(symbol ORDER BY symbol) AS companies, count(*) AS company_count,
       avg(day_change_percent) AS avg_change, coalesce(sum(market_cap), 0)::BIGINT AS total_market_cap
FROM latest
WHERE length(sector) > 0
GROUP BY sector
