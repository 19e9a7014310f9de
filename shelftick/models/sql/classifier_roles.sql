-- The part that each current listing plays for the category classifier.
-- uses: current_listings
SELECT item_id, category,
       CASE WHEN category NOT IN ('Electronics', 'Computers', 'Cell Phones', 'Video Games',
                                  'Home & Garden', 'Fashion', 'Sports', 'Automotive') THEN 'unknown'
            WHEN record_id % 5 = 0 THEN 'test'
            ELSE 'train' END AS role
FROM current_listings
