-- uses: ingest_listings, listing_rejects
WITH counted AS (
    SELECT DISTINCT partition_date, response_id, 0 AS position, 'call' AS kind FROM search_responses
    UNION ALL SELECT partition_date, response_id, position, 'listing' FROM ingest_listings
    UNION ALL SELECT partition_date, response_id, position, reason FROM listing_rejects
)
SELECT partition_date,
       count(*) FILTER (kind = 'call') AS calls,
       count(*) FILTER (kind IN ('malformed_body', 'service_error')) AS failed_calls,
       count(*) FILTER (kind = 'listing') AS listings,
       greatest(5000 - calls, 0) AS calls_left
FROM counted
GROUP BY partition_date
