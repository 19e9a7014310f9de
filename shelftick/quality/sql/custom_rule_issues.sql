SELECT record_id, 'shipping_cost' AS field, 'shipping_above_price' AS rule, 'warning' AS severity,
       false AS rule_failed
FROM raw_products
WHERE shipping_cost > price
UNION ALL
SELECT record_id, 'watch_count', 'watch_ratio', 'info', false
FROM raw_products
WHERE view_count != 0 AND watch_count / view_count > 0.25
UNION ALL
SELECT record_id, 'watch_count', 'watch_ratio', 'error', true
FROM raw_products
WHERE view_count = 0 AND watch_count IS NOT NULL
