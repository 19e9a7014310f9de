-- uses: valid_quotes
WITH closing AS (
    SELECT DISTINCT ON (partition_date, symbol) *
    FROM valid_quotes
    ORDER BY partition_date, symbol, collected_at DESC, quote_id DESC
)
SELECT partition_date, coalesce(watchlist, 'untracked') AS watchlist, count(*) AS company_count,
       avg(day_change_percent) AS avg_change_percent,
       count(*) FILTER (day_change_percent > 0) AS positive_movers,
       count(*) FILTER (day_change_percent < 0) AS negative_movers,
       sum(market_cap)::BIGINT AS total_market_cap, sum(volume)::BIGINT AS total_volume
FROM closing LEFT JOIN (SELECT DISTINCT symbol, watchlist FROM tracked_symbols) USING (symbol)
GROUP BY 1, 2
