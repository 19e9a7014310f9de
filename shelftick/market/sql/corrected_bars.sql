-- Each bar as its latest fetch gave it, with only finite prices.
SELECT symbol, bar_interval, bar_time,
       CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
       CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
       CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
       CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
       volume
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, bar_time ORDER BY fetched_at DESC) = 1
