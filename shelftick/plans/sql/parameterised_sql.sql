-- uses: valid_products
SELECT category, coalesce(listing_type, '') AS listing_type, count(*) AS sightings,
       count(DISTINCT item_id) AS listings, avg(price) AS avg_price
FROM valid_products SEMI JOIN search_terms USING (category)
WHERE price >= 20 AND partition_date BETWEEN DATE '2025-08-01' AND DATE '2025-10-30'
GROUP BY 1, 2
