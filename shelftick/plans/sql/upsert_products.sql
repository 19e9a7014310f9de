-- uses: current_listings, valid_products
SELECT l.* EXCLUDE (record_id, created_at), record_id, first_load AS created_at,
       l.created_at AS updated_at
FROM current_listings l
JOIN (SELECT item_id, min(created_at) AS first_load FROM valid_products GROUP BY item_id)
     USING (item_id)
