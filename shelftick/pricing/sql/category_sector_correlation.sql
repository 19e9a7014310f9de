-- uses: valid_products, valid_quotes
WITH prices AS (
    SELECT partition_date, category, sum((price * 100)::BIGINT) / count(*) AS x
    FROM valid_products
    GROUP BY ALL
),
changes AS (
    SELECT partition_date, sector, sum((day_change_percent * 10000)::BIGINT) / count(*) AS y
    FROM valid_quotes
    WHERE sector IS NOT NULL AND day_change_percent IS NOT NULL
    GROUP BY ALL
)
SELECT category, sector, count(*) AS days,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM prices JOIN changes USING (partition_date)
GROUP BY category, sector
HAVING count(*) >= 3
