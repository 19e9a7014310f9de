-- Every element of every distinct search reply, with its price if that is usable.
WITH replies AS (
    SELECT *, TRY_CAST(body AS JSON) AS document FROM (SELECT DISTINCT * FROM search_responses)
),
elements AS (
    SELECT * EXCLUDE (body, document),
           unnest(json_extract(document, '$.itemSummaries[*]')) AS item,
           unnest(range(json_array_length(document, '$.itemSummaries')::BIGINT))::INTEGER AS position
    FROM replies
)
SELECT *, coalesce(item ->> '$.price.value', '0') AS price_text,
       CASE WHEN regexp_full_match(price_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND abs(round(TRY_CAST(price_text AS DECIMAL(38, 20)), 2)) < 100000000
            THEN TRY_CAST(round(TRY_CAST(price_text AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))
       END AS price
FROM elements
