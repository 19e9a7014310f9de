-- The raw quotes without errors or critical issues.
SELECT *
FROM raw_stock_data
WHERE regexp_matches(symbol, '[^\t-\r\x{85}\p{Z}]')
  AND regexp_matches(currency, '[^\t-\r\x{85}\p{Z}]')
  AND current_price > 0
  AND collected_at IS NOT NULL
  AND coalesce(market_cap > 0, true)
  AND coalesce(volume >= 0, true)
