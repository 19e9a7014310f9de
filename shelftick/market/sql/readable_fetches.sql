-- The distinct fetches that hold a JSON object; `numbers` has the text of its JSON numbers.
WITH documents AS (
    SELECT * EXCLUDE (info), TRY_CAST(info AS JSON) AS facts
    FROM (SELECT DISTINCT * FROM company_info)
    WHERE json_type(TRY_CAST(info AS JSON)) = 'OBJECT'
)
SELECT *, map_from_entries([
           (name, json_extract_string(facts, name))
           FOR name IN list_distinct(json_keys(facts))
           IF json_type(facts, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       ]) AS numbers
FROM documents
