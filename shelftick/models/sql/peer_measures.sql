-- The measures by which each company is put in a peer group.
-- uses: readable_fetches
SELECT DISTINCT ON (symbol) symbol,
       numbers['profitMargins']::DOUBLE AS profit_margin,
       numbers['revenueGrowth']::DOUBLE AS revenue_growth,
       numbers['debtToEquity']::DOUBLE AS debt_to_equity
FROM readable_fetches
WHERE isfinite(profit_margin) AND isfinite(revenue_growth) AND isfinite(debt_to_equity)
ORDER BY symbol, collected_at DESC, fetch_id DESC
