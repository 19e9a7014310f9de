-- Every two current listings of one category with similar titles, in both orders.
-- uses: title_scores, current_listings
WITH wanted AS (
    SELECT DISTINCT category, item_id AS item_id1, title AS product1, price AS price1,
           seller AS seller1, title2 AS title
    FROM current_listings JOIN title_scores ON current_listings.title = title1
)
SELECT wanted.* EXCLUDE (title), item_id AS item_id2, title AS product2, price AS price2,
       seller AS seller2
FROM wanted JOIN current_listings USING (category, title)
