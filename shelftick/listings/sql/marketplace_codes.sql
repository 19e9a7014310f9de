-- uses: current_listings
SELECT item_id, category,
       CASE category WHEN 'Cell Phones' THEN '15032' WHEN 'Video Games' THEN '1249'
                     WHEN 'Home & Garden' THEN '11700' WHEN 'Fashion' THEN '11450'
                     WHEN 'Sports' THEN '888' WHEN 'Automotive' THEN '6000'
                     ELSE '58058' END AS category_id,
       condition,
       CASE condition WHEN 'Used' THEN '3000' WHEN 'Refurbished' THEN '2000'
                      WHEN 'For parts or not working' THEN '7000' ELSE '1000' END AS condition_id
FROM current_listings
