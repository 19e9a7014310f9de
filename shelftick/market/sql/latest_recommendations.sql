-- uses: completed_ratings, tracked_names
SELECT DISTINCT ON (symbol) symbol, coalesce(tracked_name, symbol) AS company_name, rated_at, firm,
       action, from_grade, to_grade
FROM completed_ratings LEFT JOIN tracked_names USING (symbol)
ORDER BY symbol, rated_at DESC NULLS LAST, firm, action, from_grade, to_grade
