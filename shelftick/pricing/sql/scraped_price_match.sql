-- uses: title_scores, current_listings
WITH candidates AS (
    SELECT title1 AS title, category, item_id, price AS listing_price, similarity
    FROM title_scores JOIN current_listings ON current_listings.title = title2
)
SELECT DISTINCT ON (id) id, source, price, item_id, listing_price, similarity,
       (price - listing_price)::DECIMAL(11, 2) AS price_gap
FROM scraped_products LEFT JOIN candidates USING (title, category)
ORDER BY id, similarity DESC, listing_price, item_id
