-- The raw products without errors or critical issues.
SELECT *
FROM raw_products
WHERE regexp_matches(item_id, '[^\t-\r\x{85}\p{Z}]')
  AND regexp_matches(title, '[^\t-\r\x{85}\p{Z}]')
  AND regexp_matches(currency, '[^\t-\r\x{85}\p{Z}]')
  AND regexp_matches(category, '[^\t-\r\x{85}\p{Z}]')
  AND price > 0
  AND collected_at IS NOT NULL
