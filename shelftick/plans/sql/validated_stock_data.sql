-- uses: valid_quotes, batch_scores
SELECT q.*, quality_score AS validation_score
FROM valid_quotes q JOIN batch_scores USING (partition_date)
WHERE source = 'stock_data'
