-- A group's smallest id has no smaller neighbour, so only such ids are passed along the links.
-- uses: current_listings, alike_listings
WITH RECURSIVE reached (item_id, origin) AS (
    SELECT item_id, item_id
    FROM current_listings
    WHERE item_id NOT IN (SELECT item_id2 FROM alike_listings WHERE item_id1 < item_id2)
    UNION
    SELECT item_id2, origin
    FROM reached JOIN alike_listings ON item_id1 = item_id
    WHERE origin < item_id2
),
labelled AS (SELECT item_id, min(origin) AS group_id FROM reached GROUP BY item_id)
SELECT item_id, group_id, count(*) OVER product AS group_size, min(price) OVER product AS min_price,
       max(price) OVER product AS max_price
FROM labelled JOIN current_listings USING (item_id)
WINDOW product AS (PARTITION BY group_id)
