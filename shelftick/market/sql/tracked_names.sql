-- One row per tracked symbol; the tech list wins.
SELECT symbol, watchlist, company_name AS tracked_name
FROM tracked_symbols
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY watchlist = 'tech' DESC) = 1
