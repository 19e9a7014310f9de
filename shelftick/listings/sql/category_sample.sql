-- uses: current_listings, valid_products
WITH searches AS (
    SELECT *, 100 // count(*) OVER (PARTITION BY category) AS wanted
    FROM (SELECT DISTINCT * FROM search_terms)
),
debuts AS (SELECT item_id, min(collected_at) AS first_seen FROM valid_products GROUP BY item_id)
SELECT category, term,
       (row_number() OVER (PARTITION BY category, term
                           ORDER BY first_seen DESC, item_id))::INTEGER AS rank,
       item_id, title, price, first_seen
FROM current_listings JOIN debuts USING (item_id) JOIN searches USING (category)
WHERE condition = 'New' AND contains(lower(title), lower(term))
QUALIFY rank <= wanted
