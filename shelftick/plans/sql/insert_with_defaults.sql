SELECT id AS item_id, title, price, 'USD' AS currency, NULL::VARCHAR AS condition, category,
       source AS seller, NULL::VARCHAR AS location, NULL::DECIMAL(8, 2) AS shipping_cost,
       NULL::VARCHAR AS listing_type, NULL::TIMESTAMP AS end_time, NULL::VARCHAR AS image_url,
       NULL::VARCHAR AS description, NULL::INTEGER AS view_count, NULL::INTEGER AS watch_count,
       scraped_at AS collected_at, scraped_at::DATE AS partition_date,
       TIMESTAMP '2025-10-31' AS created_at, TIMESTAMP '2025-10-31' AS updated_at
FROM scraped_products
WHERE price IS NOT NULL AND scraped_at IS NOT NULL
