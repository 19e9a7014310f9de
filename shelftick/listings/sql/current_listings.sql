-- Each listing's last valid sighting.
-- uses: valid_products
SELECT DISTINCT ON (item_id) *
FROM valid_products
ORDER BY item_id, collected_at DESC, record_id DESC
