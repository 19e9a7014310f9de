-- uses: placed_issues
SELECT source, partition_date, severity, position, row_id, field, rule, issue_count,
       greatest(issue_count - 10, 0) AS more_count
FROM placed_issues
WHERE position <= 10
