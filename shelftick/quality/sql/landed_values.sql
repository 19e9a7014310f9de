-- Every checked key of every landed JSON object, with its JSON type and its text.
WITH keyed AS (
    SELECT landing_id, batch_id, data_type, landed_at, TRY_CAST(payload AS JSON) AS document,
           unnest(CASE data_type
               WHEN 'product' THEN ['item_id', 'title', 'price', 'currency', 'category', 'seller',
                                    'location', 'collected_at']
               WHEN 'stock' THEN ['symbol', 'current_price', 'currency', 'day_change_percent',
                                  'volume', 'market_cap', 'collected_at'] END) AS field
    FROM landed_records
    WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
)
SELECT * EXCLUDE (document),
       json_extract_string(document, field) AS value,
       json_type(document, field) = 'VARCHAR' AS is_text,
       json_type(document, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number
FROM keyed
