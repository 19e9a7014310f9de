-- uses: ingest_listings
WITH judged AS (
    SELECT partition_date, price,
           list_bool_and([regexp_matches(text, '[^\t-\r\x{85}\p{Z}]')
                          FOR text IN [item_id, title, currency, category]])
           AND price > 0 AS is_valid
    FROM ingest_listings
    UNION ALL BY NAME
    SELECT DISTINCT partition_date, response_id FROM search_responses
)
SELECT partition_date, count(response_id) AS responses, count(is_valid) AS total_records,
       count(*) FILTER (is_valid) AS valid_records, count(*) FILTER (NOT is_valid) AS invalid_records,
       coalesce(100 * avg(is_valid::INTEGER), 0) AS quality_score,
       coalesce(sum(price) FILTER (is_valid), 0)::DECIMAL(20, 2) AS valid_price_sum
FROM judged
GROUP BY partition_date
