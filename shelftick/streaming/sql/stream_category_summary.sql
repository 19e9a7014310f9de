-- uses: product_category_summary
SELECT * FROM product_category_summary
