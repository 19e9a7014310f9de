-- uses: valid_products
WITH named AS (
    SELECT partition_date, 'category' AS dimension, category AS name FROM valid_products
    UNION ALL
    SELECT partition_date, 'seller', seller FROM valid_products WHERE seller IS NOT NULL
)
SELECT partition_date, dimension,
       (row_number() OVER (PARTITION BY partition_date, dimension
                           ORDER BY count(*) DESC, name))::INTEGER AS rank,
       name, count(*) AS row_count
FROM named
GROUP BY partition_date, dimension, name
QUALIFY rank <= 5
