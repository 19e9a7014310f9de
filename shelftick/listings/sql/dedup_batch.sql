SELECT * EXCLUDE (created_at), count(*) OVER (PARTITION BY partition_date, item_id) AS copies
FROM raw_products
WHERE regexp_matches(item_id, '[^\t-\r\x{85}\p{Z}]')
QUALIFY row_number() OVER (
    PARTITION BY partition_date, item_id ORDER BY collected_at DESC NULLS LAST, record_id DESC) = 1
