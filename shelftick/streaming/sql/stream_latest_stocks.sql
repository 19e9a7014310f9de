-- uses: current_quotes
SELECT * EXCLUDE (created_at) FROM current_quotes
