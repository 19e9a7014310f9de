-- uses: all_issues
SELECT row_id AS record_id, partition_date, field, rule, severity
FROM all_issues
WHERE source = 'product_data'
