-- uses: daily_summary, top_categories_and_sellers, top_movers
WITH names AS (
    SELECT partition_date,
           list(struct_pack(name, row_count) ORDER BY rank) FILTER (dimension = 'category')
               AS top_categories,
           list(struct_pack(name, row_count) ORDER BY rank) FILTER (dimension = 'seller')
               AS top_sellers
    FROM top_categories_and_sellers
    GROUP BY partition_date
),
moves AS (
    SELECT partition_date,
           list(struct_pack(symbol, day_change_percent) ORDER BY rank) FILTER (direction = 'gainer')
               AS top_gainers,
           list(struct_pack(symbol, day_change_percent) ORDER BY rank) FILTER (direction = 'loser')
               AS top_losers
    FROM top_movers
    GROUP BY partition_date
)
SELECT partition_date,
       {total_collected: products_collected,
        avg_price: avg_product_price,
        price_range: {min: min_product_price, max: max_product_price},
        top_categories: coalesce(top_categories, []),
        top_sellers: coalesce(top_sellers, [])} AS products,
       {total_collected: stocks_collected,
        avg_price: avg_stock_price,
        avg_change_percent: avg_stock_change_percent,
        positive_movers: positive_stock_movers,
        negative_movers: negative_stock_movers,
        top_gainers: coalesce(top_gainers, []),
        top_losers: coalesce(top_losers, [])} AS stocks,
       struct_pack(product_quality_score, stock_quality_score) AS data_quality
FROM daily_summary LEFT JOIN names USING (partition_date) LEFT JOIN moves USING (partition_date)
