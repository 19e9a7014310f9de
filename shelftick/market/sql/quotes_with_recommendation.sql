-- uses: valid_quotes, completed_ratings
SELECT DISTINCT ON (quote_id) quote_id, q.symbol, collected_at, current_price, rated_at, firm,
       action, to_grade
FROM valid_quotes q LEFT JOIN completed_ratings r ON r.symbol = q.symbol AND rated_at <= collected_at
ORDER BY quote_id, rated_at DESC, firm, action, from_grade, to_grade
