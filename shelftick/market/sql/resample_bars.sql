-- uses: corrected_bars
SELECT symbol, target_interval, time_bucket(width, bar_time) AS period_start,
       first(open_price ORDER BY bar_time) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY bar_time) AS close_price,
       last(adj_close ORDER BY bar_time) AS adj_close,
       sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM corrected_bars
JOIN (VALUES ('5m', '15m', INTERVAL 15 MINUTE), ('5m', '1h', INTERVAL 1 HOUR),
             ('1d', '1wk', INTERVAL 1 WEEK), ('1d', '1mo', INTERVAL 1 MONTH),
             ('1d', '3mo', INTERVAL 3 MONTH))
     AS targets (bar_interval, target_interval, width) USING (bar_interval)
WHERE close_price IS NOT NULL
GROUP BY 1, 2, 3
