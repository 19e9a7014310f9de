-- uses: all_issues, batch_scores
SELECT source, partition_date, field, rule, severity, count(*) AS issue_count, total_records,
       100 * count(*) / total_records AS failure_percent
FROM all_issues JOIN batch_scores USING (source, partition_date)
GROUP BY source, partition_date, field, rule, severity, total_records
