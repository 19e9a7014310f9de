-- The parsed listings as raw products that were loaded at the end of their day.
-- uses: ingest_listings
SELECT row_number() OVER (ORDER BY response_id, position) AS record_id, *,
       (partition_date + 1)::TIMESTAMP AS created_at
FROM ingest_listings
