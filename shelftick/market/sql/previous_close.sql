-- uses: corrected_bars
WITH paired AS (
    SELECT symbol, bar_time, close_price,
           lag(close_price, 1, close_price) OVER (PARTITION BY symbol ORDER BY bar_time)
               AS previous_close
    FROM corrected_bars
    WHERE bar_interval = '1d' AND close_price IS NOT NULL
)
SELECT *, close_price - previous_close AS day_change,
       CASE WHEN previous_close = 0 THEN 0 ELSE 100 * day_change / previous_close END
           AS day_change_percent
FROM paired
