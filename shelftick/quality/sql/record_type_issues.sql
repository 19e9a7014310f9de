-- uses: landed_values
WITH checked AS (
    SELECT *, CASE
        WHEN field IN ('item_id', 'title', 'seller', 'location') AND NOT is_text THEN 'string_type'
        WHEN field IN ('price', 'current_price', 'market_cap', 'day_change_percent')
         AND NOT is_number
         AND NOT regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN 'numeric_type'
        WHEN field = 'volume' AND NOT is_number AND NOT regexp_full_match(value, ' *[+-]?\d+ *')
        THEN 'integer_type'
        WHEN field = 'collected_at'
         AND NOT (regexp_full_match(
                      value, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
                  AND coalesce(year(TRY_CAST(value[:10] AS DATE)) > 0, false))
        THEN 'datetime_type' END AS rule
    FROM landed_values
    WHERE value IS NOT NULL
)
SELECT landing_id, data_type, field, rule, 'error' AS severity FROM checked WHERE rule IS NOT NULL
UNION ALL
SELECT landing_id, data_type, 'payload', 'malformed_record', 'error'
FROM landed_records
WHERE data_type IN ('product', 'stock')
  AND json_type(TRY_CAST(payload AS JSON)) IS DISTINCT FROM 'OBJECT'
