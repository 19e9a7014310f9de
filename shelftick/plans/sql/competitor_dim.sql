-- uses: tracked_names, current_quotes
SELECT symbol, tracked_name AS company_name, sector AS category,
       CASE WHEN market_cap < 10000000000 THEN 'small'
            WHEN market_cap < 200000000000 THEN 'medium'
            WHEN market_cap IS NOT NULL THEN 'large' END AS market_cap_bucket,
       false AS is_direct_competitor, watchlist AS competitor_type
FROM tracked_names LEFT JOIN current_quotes USING (symbol)
