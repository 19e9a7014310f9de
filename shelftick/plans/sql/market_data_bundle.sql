-- uses: tracked_names, ingest_stock_quotes, earnings_calendar, latest_recommendations
-- uses: historical_bars
WITH quotes AS (
    SELECT * FROM ingest_stock_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY collected_at DESC, fetch_id DESC) = 1
),
bars AS (SELECT symbol, count(*) AS bars FROM historical_bars GROUP BY symbol)
SELECT symbol, tracked_name AS company_name, current_price, day_change_percent, earnings_date,
       eps_estimate, firm, to_grade, coalesce(bars, 0) AS bar_count
FROM tracked_names
LEFT JOIN quotes USING (symbol)
LEFT JOIN earnings_calendar USING (symbol)
LEFT JOIN latest_recommendations USING (symbol)
LEFT JOIN bars USING (symbol)
