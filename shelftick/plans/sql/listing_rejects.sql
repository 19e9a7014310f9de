-- uses: reply_elements
WITH replies AS (
    SELECT *, TRY_CAST(body AS JSON) AS document,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed_body'
                WHEN json_type(document, '$.errors') = 'ARRAY'
                 AND (document ->> '$.itemSummaries') IS NULL THEN 'service_error' END AS reason
    FROM (SELECT DISTINCT * FROM search_responses)
)
SELECT response_id, -1 AS position, reason, NULL AS item_id, category, search_term, partition_date
FROM replies
WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, position, 'bad_price', item ->> '$.itemId', category, search_term, partition_date
FROM reply_elements
WHERE price IS NULL
