-- Every issue with its message. Amounts have two decimals, halves to even.
-- uses: all_issues
WITH scaled AS (
    SELECT *, (abs(number)::DECIMAL(38, 4) * 10000)::HUGEINT AS units FROM all_issues
),
rounded AS (
    SELECT *, units // 100 + (units % 100 > 50 OR units % 200 = 150)::INTEGER AS cents,
           CASE WHEN number < 0 THEN '-' ELSE '' END AS minus
    FROM scaled
)
SELECT *, CASE rule
    WHEN 'required' THEN format('Required field ''{}'' is missing or empty', field)
    WHEN 'string_length' THEN format('Field ''{}'' length ({}) outside range {}-{}',
                                     field, length(value), shortest, longest)
    WHEN 'alphanumeric' THEN format(
        'Field ''{}'' should contain only alphanumeric characters, hyphens, and underscores', field)
    WHEN 'no_html' THEN format('Field ''{}'' contains HTML tags', field)
    WHEN 'positive_number' THEN format('Field ''{}'' must be a positive number', field)
    WHEN 'positive_integer' THEN format('Field ''{}'' must be a positive integer', field)
    WHEN 'currency_code' THEN 'Unknown currency code: ' || value
    WHEN 'known_category' THEN format('Category ''{}'' not in known categories list', value)
    WHEN 'recent_timestamp' THEN 'Timestamp is more than 24 hours old'
    WHEN 'future_timestamp' THEN 'Timestamp is in the future'
    WHEN 'stock_symbol' THEN format('Stock symbol ''{}'' format may be invalid', value)
    WHEN 'reasonable_change' THEN format('Daily change of {}{}.{:02d}% seems extreme',
                                         minus, cents::BIGINT // 100, cents::BIGINT % 100)
    WHEN 'reasonable_price' THEN CASE WHEN number > 100000
        THEN format('Price ${:,}.{:02d} seems unusually high',
                    cents::BIGINT // 100, cents::BIGINT % 100)
        ELSE format('Price ${}{}.{:02d} seems unusually low',
                    minus, cents::BIGINT // 100, cents::BIGINT % 100) END
    END AS message
FROM rounded
