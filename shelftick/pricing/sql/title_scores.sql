-- The trigram similarity of every two titles above 0.7, in both orders and each with itself.
-- uses: current_listings
WITH padded AS (
    SELECT title, '  ' || unnest(regexp_extract_all(lower(title), '[a-z0-9]+')) || ' ' AS word
    FROM (SELECT title FROM current_listings UNION SELECT title FROM scraped_products)
),
sets AS MATERIALIZED (
    SELECT row_number() OVER () AS title_no, title,
           list_distinct(flatten(list([word[i:i + 2] FOR i IN range(1, length(word) - 1)]))) AS pieces
    FROM padded
    GROUP BY title
),
pieces AS (SELECT title_no, len(pieces) AS size, unnest(pieces) AS piece FROM sets),
overlaps_found AS (
    SELECT a.title_no AS no1, b.title_no AS no2, count(*) AS shared,
           a.size + b.size - count(*) AS either
    FROM pieces a JOIN pieces b USING (piece)
    GROUP BY a.title_no, b.title_no, a.size, b.size
    HAVING 10 * shared > 7 * either
)
SELECT a.title AS title1, b.title AS title2, shared / either AS similarity
FROM overlaps_found JOIN sets a ON a.title_no = no1 JOIN sets b ON b.title_no = no2
