-- uses: readable_fetches, corrected_bars, tracked_names
WITH closes AS (
    SELECT symbol, bar_time, volume, TRY_CAST(close_price::VARCHAR AS DECIMAL(24, 4)) AS last_close,
           TRY_CAST(lag(close_price::VARCHAR) OVER (PARTITION BY symbol ORDER BY bar_time)
                    AS DECIMAL(24, 4)) AS close_before
    FROM corrected_bars
    WHERE bar_interval = '1d' AND close_price IS NOT NULL
),
priced AS (
    SELECT f.*, volume, last_close,
           CASE WHEN numbers['previousClose'] IS NULL THEN coalesce(close_before, last_close)
                ELSE TRY_CAST(numbers['previousClose'] AS DECIMAL(24, 4)) END AS previous
    FROM readable_fetches f
    ASOF JOIN closes c ON f.symbol = c.symbol AND f.partition_date::TIMESTAMP > c.bar_time
),
changed AS (
    SELECT *, ((last_close - previous) * 10000)::HUGEINT AS step, (previous * 10000)::HUGEINT AS base
    FROM priced
)
SELECT fetch_id, symbol,
       coalesce(tracked_name, facts ->> 'longName', symbol) AS company_name,
       TRY_CAST(last_close AS DECIMAL(12, 4)) AS current_price,
       coalesce(facts ->> 'currency', 'USD') AS currency,
       TRY_CAST(TRY_CAST(numbers['marketCap'] AS DECIMAL(38, 0)) AS BIGINT) AS market_cap,
       TRY_CAST(TRY_CAST(numbers['trailingPE'] AS DECIMAL(38, 2)) AS DECIMAL(8, 2)) AS pe_ratio,
       TRY_CAST(last_close - previous AS DECIMAL(12, 4)) AS day_change,
       -- Beside a previous close too large for a decimal, any price is a fall of 100%.
       TRY_CAST(CASE WHEN base IS NULL THEN -1000000
                     WHEN base = 0 THEN 0
                     ELSE sign(step) * sign(base)
                          * ((2000000 * abs(step) + abs(base)) // (2 * abs(base)))
                END::DECIMAL(33, 0) * 0.0001 AS DECIMAL(8, 4)) AS day_change_percent,
       volume,
       TRY_CAST(TRY_CAST(numbers['averageVolume'] AS DECIMAL(38, 0)) AS BIGINT) AS avg_volume,
       TRY_CAST(TRY_CAST(numbers['fiftyTwoWeekHigh'] AS DECIMAL(38, 4)) AS DECIMAL(12, 4))
           AS fifty_two_week_high,
       TRY_CAST(TRY_CAST(numbers['fiftyTwoWeekLow'] AS DECIMAL(38, 4)) AS DECIMAL(12, 4))
           AS fifty_two_week_low,
       TRY_CAST(TRY_CAST(numbers['dividendYield'] AS DECIMAL(38, 4)) AS DECIMAL(6, 4))
           AS dividend_yield,
       TRY_CAST(TRY_CAST(numbers['beta'] AS DECIMAL(38, 4)) AS DECIMAL(6, 4)) AS beta,
       facts ->> 'sector' AS sector,
       facts ->> 'industry' AS industry,
       collected_at, partition_date
FROM changed LEFT JOIN tracked_names USING (symbol)
