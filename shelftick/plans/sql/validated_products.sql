-- uses: valid_products, batch_scores
SELECT p.*, quality_score AS validation_score
FROM valid_products p JOIN batch_scores USING (partition_date)
WHERE source = 'product_data'
