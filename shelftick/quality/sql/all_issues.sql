-- Every rule that a raw product or quote breaks.
-- uses: field_values
WITH measured AS (
    SELECT *,
           CASE WHEN field IN ('price', 'current_price', 'day_change_percent', 'volume', 'market_cap')
                THEN TRY_CAST(value AS DECIMAL(24, 4)) END AS number,
           CASE WHEN field = 'collected_at' THEN TRY_CAST(value AS TIMESTAMP) END AS moment,
           CASE WHEN field = 'location' THEN 0 ELSE 1 END AS shortest,
           CASE field WHEN 'item_id' THEN 50 WHEN 'title' THEN 200
                      WHEN 'seller' THEN 80 WHEN 'location' THEN 100 END AS longest
    FROM field_values
),
checked AS (
    SELECT *, unnest([
        CASE WHEN field IN ('item_id', 'title', 'price', 'currency', 'category', 'collected_at',
                            'symbol', 'current_price')
              AND NOT regexp_matches(coalesce(value, ''), '[^\t-\r\x{85}\p{Z}]') THEN 'required' END,
        CASE WHEN longest IS NOT NULL AND length(value) NOT BETWEEN shortest AND longest
             THEN 'string_length' END,
        CASE WHEN field = 'item_id' AND NOT regexp_full_match(value, '[A-Za-z0-9_\-]+\n?')
             THEN 'alphanumeric' END,
        CASE WHEN field = 'title' AND regexp_matches(value, '<[^>]+>') THEN 'no_html' END,
        CASE WHEN field IN ('price', 'current_price', 'market_cap') AND number <= 0
             THEN 'positive_number' END,
        CASE WHEN field = 'price' AND (number > 100000 OR number < 0.01) THEN 'reasonable_price' END,
        CASE WHEN field = 'currency'
              AND upper(value) NOT IN ('USD', 'EUR', 'GBP', 'CAD', 'AUD', 'JPY', 'CNY')
             THEN 'currency_code' END,
        CASE WHEN field = 'category'
              AND value NOT IN ('Electronics', 'Computers', 'Cell Phones', 'Video Games',
                                'Home & Garden', 'Fashion', 'Sports', 'Automotive')
             THEN 'known_category' END,
        CASE WHEN moment < created_at - INTERVAL 24 HOUR THEN 'recent_timestamp' END,
        CASE WHEN source = 'product_data' AND moment > created_at + INTERVAL 5 MINUTE
             THEN 'future_timestamp' END,
        CASE WHEN field = 'symbol' AND NOT regexp_full_match(value, '[A-Z]{1,5}\n?')
             THEN 'stock_symbol' END,
        CASE WHEN field = 'day_change_percent' AND abs(number) > 50 THEN 'reasonable_change' END,
        CASE WHEN field = 'volume' AND number < 0 THEN 'positive_integer' END
    ]) AS rule
    FROM measured
)
SELECT *,
       CASE WHEN rule = 'required' THEN 'critical'
            WHEN rule IN ('positive_number', 'positive_integer') THEN 'error'
            WHEN rule = 'known_category' THEN 'info'
            ELSE 'warning' END AS severity
FROM checked
WHERE rule IS NOT NULL
