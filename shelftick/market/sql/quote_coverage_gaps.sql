-- uses: valid_quotes
WITH missed AS (
    SELECT symbol,
           unnest(generate_series(DATE '2025-07-23', DATE '2025-10-30', INTERVAL 1 DAY))::DATE AS day
    FROM tracked_symbols
    EXCEPT
    SELECT symbol, partition_date FROM valid_quotes
),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY symbol ORDER BY day))::INTEGER AS run
    FROM missed
)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missed_days
FROM runs
GROUP BY symbol, run
