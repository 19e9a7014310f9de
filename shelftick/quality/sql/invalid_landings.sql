-- The landed records with a wrong type, an error or a critical issue.
-- uses: landed_values, record_type_issues
SELECT landing_id FROM record_type_issues
UNION
SELECT landing_id
FROM landed_values
WHERE field IN ('item_id', 'title', 'price', 'currency', 'category', 'collected_at', 'symbol',
                'current_price')
      AND NOT regexp_matches(coalesce(value, ''), '[^\t-\r\x{85}\p{Z}]')
   OR field IN ('price', 'current_price', 'market_cap') AND TRY_CAST(value AS DOUBLE) <= 0
   OR field = 'volume' AND trunc(TRY_CAST(value AS DOUBLE)) < 0
