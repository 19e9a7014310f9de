-- uses: ingest_listings, ingest_stock_quotes
WITH judged AS (
    SELECT partition_date, price,
           list_bool_and([regexp_matches(text, '[^\t-\r\x{85}\p{Z}]')
                          FOR text IN [item_id, title, currency, category]])
           AND price > 0 AS product_ok
    FROM ingest_listings
    UNION ALL BY NAME
    SELECT partition_date, current_price, day_change_percent,
           list_bool_and([regexp_matches(text, '[^\t-\r\x{85}\p{Z}]') FOR text IN [symbol, currency]])
           AND coalesce(current_price > 0, false)
           AND coalesce(market_cap > 0, true)
           AND coalesce(volume >= 0, true) AS stock_ok
    FROM ingest_stock_quotes
    UNION ALL BY NAME SELECT partition_date FROM search_responses
    UNION ALL BY NAME SELECT partition_date FROM company_info
)
SELECT partition_date,
       count(*) FILTER (product_ok) AS products_collected,
       count(*) FILTER (stock_ok) AS stocks_collected,
       coalesce(avg(price) FILTER (product_ok), 0) AS avg_product_price,
       coalesce(avg(current_price) FILTER (stock_ok), 0) AS avg_stock_price,
       coalesce(avg(day_change_percent) FILTER (stock_ok), 0) AS avg_stock_change_percent,
       count(*) FILTER (stock_ok AND day_change_percent > 0) AS positive_stock_movers,
       count(*) FILTER (stock_ok AND day_change_percent < 0) AS negative_stock_movers,
       coalesce(100 * avg(product_ok::INTEGER), 0) AS product_quality_score,
       coalesce(100 * avg(stock_ok::INTEGER), 0) AS stock_quality_score
FROM judged
GROUP BY partition_date
