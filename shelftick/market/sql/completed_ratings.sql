-- The analyst ratings with stand-ins for their missing parts.
SELECT symbol, rated_at, coalesce(firm, 'Unknown') AS firm, coalesce(action, 'Unknown') AS action,
       coalesce(from_grade, '') AS from_grade, coalesce(to_grade, '') AS to_grade
FROM analyst_ratings
