-- uses: valid_products, valid_quotes
WITH kept AS (
    SELECT 'product' AS price_type, item_id AS entity, collected_at,
           arg_max(price, record_id)::DECIMAL(12, 4) AS price
    FROM valid_products
    GROUP BY ALL
    UNION ALL
    SELECT 'stock', symbol, collected_at, arg_max(current_price, quote_id)
    FROM valid_quotes
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(price) OVER (PARTITION BY price_type, entity ORDER BY collected_at) AS previous
    FROM kept
)
SELECT price_type, entity, count(*) AS observations,
       arg_min(price, collected_at) AS first_price, arg_max(price, collected_at) AS last_price,
       min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (price > previous) AS rises, count(*) FILTER (price < previous) AS falls,
       100 * (last_price - first_price)::DOUBLE / first_price::DOUBLE AS change_percent
FROM steps
GROUP BY price_type, entity
