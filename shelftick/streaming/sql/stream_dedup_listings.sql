-- Of copies that arrive in the same batch, the one recorded last is passed on.
SELECT DISTINCT ON (item_id, collected_at) item_id, collected_at, record_id, price, category, seller
FROM raw_products
WHERE regexp_matches(item_id, '[^\t-\r\x{85}\p{Z}]') AND collected_at IS NOT NULL
ORDER BY item_id, collected_at, record_id DESC
