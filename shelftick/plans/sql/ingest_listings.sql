-- uses: reply_elements
WITH usable AS (
    SELECT *,
           coalesce(item ->> '$.shippingOptions[0].shippingCost.value',
                    CASE WHEN (item ->> '$.shippingOptions[0].shippingCost.currency') IS NOT NULL
                         THEN '0' END) AS shipping_text
    FROM reply_elements
    WHERE price IS NOT NULL
)
SELECT response_id, position,
       coalesce(item ->> '$.itemId', '') AS item_id,
       coalesce(item ->> '$.title', '') AS title,
       price,
       coalesce(item ->> '$.price.currency', 'USD') AS currency,
       coalesce(item ->> '$.condition', 'Unknown') AS condition,
       category,
       coalesce(item ->> '$.seller.username', '') AS seller,
       coalesce(item ->> '$.itemLocation.country', '') AS location,
       CASE WHEN regexp_full_match(shipping_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(round(TRY_CAST(shipping_text AS DECIMAL(38, 20)), 2) AS DECIMAL(8, 2))
       END AS shipping_cost,
       coalesce(item ->> '$.buyingOptions[0]', '') AS listing_type,
       timezone('UTC', TRY_CAST(
           regexp_replace(item ->> '$.itemEndDate', '([T ][\d:.]+)$', '\1Z') AS TIMESTAMPTZ
       )) AS end_time,
       item ->> '$.image.imageUrl' AS image_url,
       item ->> '$.shortDescription' AS description,
       collected_at, partition_date
FROM usable
