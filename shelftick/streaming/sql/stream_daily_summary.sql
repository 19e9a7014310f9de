-- uses: daily_summary
SELECT partition_date, products_collected, stocks_collected, avg_product_price, avg_stock_price,
       avg_stock_change_percent, product_quality_score, stock_quality_score
FROM daily_summary
