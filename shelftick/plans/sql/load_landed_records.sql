-- uses: landed_values, invalid_landings, validate_landed_batches
WITH as_written AS (
    SELECT landing_id, field,
           CASE WHEN is_number AND contains(value, 'e')
                THEN regexp_extract(payload, '"' || field || '"\s*:\s*([^,}\s]+)', 1)
                ELSE value END AS value
    FROM landed_values JOIN landed_records USING (landing_id)
),
texts AS (
    SELECT landing_id, map(list(field), list(value)) AS text FROM as_written GROUP BY landing_id
),
typed AS (
    SELECT landing_id, text['item_id'] AS item_id, text['title'] AS title,
           TRY_CAST(TRY_CAST(text['price'] AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) AS price,
           text['category'] AS category, text['seller'] AS seller, text['location'] AS location,
           text['symbol'] AS symbol,
           TRY_CAST(TRY_CAST(text['current_price'] AS DECIMAL(38, 4)) AS DECIMAL(12, 4))
               AS current_price,
           TRY_CAST(TRY_CAST(text['day_change_percent'] AS DECIMAL(38, 4)) AS DECIMAL(8, 4))
               AS day_change_percent,
           TRY_CAST(trunc(TRY_CAST(text['volume'] AS DECIMAL(38, 18))) AS BIGINT) AS volume,
           TRY_CAST(TRY_CAST(text['market_cap'] AS DECIMAL(38, 0)) AS BIGINT) AS market_cap,
           text['currency'] AS currency,
           TRY_CAST(text['collected_at'][:26] AS TIMESTAMP) AS collected_at,
           list_count([text['price'], text['current_price'], text['day_change_percent'],
                       text['volume'], text['market_cap']])
           > list_count([price, current_price, day_change_percent, volume, market_cap]) AS misfit
    FROM texts
),
judged AS (
    SELECT landing_id, batch_id, data_type,
           CASE WHEN coalesce(data_type, '') NOT IN ('product', 'stock') THEN 'unknown_type'
                WHEN landing_id IN (SELECT landing_id FROM invalid_landings) THEN 'invalid'
                WHEN misfit THEN 'out_of_range'
                ELSE 'loaded' END AS outcome,
           landed_at::DATE AS partition_date
    FROM landed_records LEFT JOIN typed USING (landing_id)
),
loaded AS (
    SELECT typed.* EXCLUDE (misfit),
           ((20000 * valid_records + total_records) // (2 * total_records) * 0.01)::DECIMAL(5, 2)
               AS validation_score
    FROM typed JOIN judged USING (landing_id) JOIN validate_landed_batches USING (batch_id)
    WHERE outcome = 'loaded' AND source = data_type || '_data'
)
SELECT * FROM judged LEFT JOIN loaded USING (landing_id)
