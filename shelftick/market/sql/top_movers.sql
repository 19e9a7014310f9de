-- uses: valid_quotes
SELECT partition_date, direction,
       (row_number() OVER (PARTITION BY partition_date, direction
                           ORDER BY factor * day_change_percent, symbol))::INTEGER AS rank,
       symbol, day_change_percent
FROM valid_quotes, (VALUES ('gainer', -1), ('loser', 1)) AS directions (direction, factor)
WHERE day_change_percent IS NOT NULL
QUALIFY rank <= 3
