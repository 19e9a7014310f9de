-- uses: all_issues
SELECT row_id AS quote_id, partition_date, field, rule, severity
FROM all_issues
WHERE source = 'stock_data'
