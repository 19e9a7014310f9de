-- uses: valid_products
WITH kept AS (
    SELECT item_id, collected_at, arg_max(price, record_id) AS price FROM valid_products GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY collected_at)
              - row_number() OVER (PARTITION BY item_id, price ORDER BY collected_at) AS run
    FROM kept
),
periods AS (
    SELECT item_id, price, min(collected_at) AS valid_from, count(*) AS sightings
    FROM numbered
    GROUP BY item_id, price, run
)
SELECT item_id, valid_from, lead(valid_from) OVER in_order AS valid_to, price,
       lag(price) OVER in_order AS previous_price, sightings
FROM periods
WINDOW in_order AS (PARTITION BY item_id ORDER BY valid_from)
