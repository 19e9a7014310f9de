-- uses: invalid_landings
WITH judged AS (
    SELECT batch_id,
           CASE WHEN data_type IN ('product', 'stock') THEN data_type || '_data'
                ELSE 'unknown' END AS source,
           CASE WHEN data_type IN ('product', 'stock')
                THEN (invalid.landing_id IS NULL)::INTEGER END AS is_valid
    FROM landed_records LEFT JOIN invalid_landings AS invalid USING (landing_id)
)
SELECT batch_id, source, count(*) AS total_records, sum(is_valid)::BIGINT AS valid_records,
       total_records - valid_records AS invalid_records,
       100 * valid_records / total_records AS quality_score
FROM judged
GROUP BY batch_id, source
