-- uses: readable_fetches, tracked_names
WITH newest AS (
    SELECT DISTINCT ON (symbol) symbol, facts ->> 'longName' AS long_name, collected_at,
           map_from_entries([(e.key, e.value::DOUBLE) FOR e IN map_entries(numbers)
                             IF isfinite(TRY_CAST(e.value AS DOUBLE))]) AS reals,
           map_from_entries([(e.key, TRY_CAST(e.value AS BIGINT)) FOR e IN map_entries(numbers)
                             IF TRY_CAST(e.value AS DOUBLE) % 1 = 0]) AS wholes
    FROM readable_fetches
    ORDER BY symbol, collected_at DESC, fetch_id DESC
)
SELECT symbol, coalesce(tracked_name, long_name, symbol) AS company_name,
       {market_cap: wholes['marketCap'], enterprise_value: wholes['enterpriseValue'],
        pe_ratio: reals['trailingPE'], forward_pe: reals['forwardPE'], peg_ratio: reals['pegRatio'],
        price_to_book: reals['priceToBook'], price_to_sales: reals['priceToSalesTrailing12Months']}
           AS valuation_metrics,
       {profit_margin: reals['profitMargins'], operating_margin: reals['operatingMargins'],
        return_on_equity: reals['returnOnEquity'], return_on_assets: reals['returnOnAssets']}
           AS profitability_metrics,
       {revenue_growth: reals['revenueGrowth'], earnings_growth: reals['earningsGrowth'],
        revenue_per_share: reals['revenuePerShare'], book_value_per_share: reals['bookValue']}
           AS growth_metrics,
       {total_cash: wholes['totalCash'], total_debt: wholes['totalDebt'],
        debt_to_equity: reals['debtToEquity'], current_ratio: reals['currentRatio'],
        quick_ratio: reals['quickRatio']} AS financial_health,
       {dividend_yield: reals['dividendYield'], payout_ratio: reals['payoutRatio'],
        dividend_rate: reals['dividendRate'], ex_dividend_date: wholes['exDividendDate']}
           AS dividend_info,
       collected_at
FROM newest LEFT JOIN tracked_names USING (symbol)
